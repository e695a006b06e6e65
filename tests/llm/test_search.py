"""Lexical search against scores of every document, on small rows made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, top=10):
    """The result by the definition: every document is scored for every item."""
    bags = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    n_docs, total = len(bags), sum(sum(b.values()) for _, b in bags)
    held, out = Counter(t for _, b in bags for t in b), {}
    for item, text in items:
        found = []
        for doc_id, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if bag[t])
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out |= {(item, rank): (doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("tree, block_bytes", [(20_000, 20_000_000), (7, 200)])
def test_results_equal_scores_of_every_document(spark, monkeypatch, tree, block_bytes):
    monkeypatch.setattr(search, "TREE", tree)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Größe", "naïve", "İx", "THE"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, weights, k=n))

    docs = [(i, text(rng.randint(1, 80))) for i in range(300)]
    docs += [(300 + i, docs[5][1]) for i in range(15)]  # ties
    docs += [(400, None), (401, ""), (402, "--"), (None, docs[5][1]), (403, "the w3 " * 30_000)]
    items = [(i, text(rng.randint(1, 30))) for i in range(12)]
    items += [(20, docs[5][1]), (21, None), (22, ""), (23, "unheard of")]
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in docs],
                               "doc_id long, text string, score string, id int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = search.search(df, asked, block_bytes=block_bytes).collect()
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in got} == plain(docs, items)


def test_branches_that_cannot_win_are_left_out(monkeypatch):
    import numpy as np
    scored = []
    value = search.term_value
    n = 2000
    tree = search.DocumentTree(list(range(n)), np.full(n, 100), [np.array([i % 50, 60 + i % 7]) for i in range(n)],
                               [np.array([1 + i // 1000, 1]) for i in range(n)])
    monkeypatch.setattr(search, "term_value", lambda t, m: scored.append(1) or value(t, m))
    best = []
    tree.search({3: 900, 61: 10}, 5, best)
    assert len(best) == 5 and len(scored) < 200


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert search.search(none, one).count() == search.search(one, none).count() == 0
