"""Resampling against a version in plain Python, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from tillroll.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def features(text):
    words = WORD.findall(lower(text))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain(docs, target, percent=25, min_words=20):
    """All columns of the result, by the definition."""
    bucket = {f: crc32(f.encode()) % 10000 for _, t in docs + target for f in features(t)[1]}
    s = Counter(bucket[f] for _, t in docs for f in features(t)[1])
    t = Counter(bucket[f] for _, x in target for f in features(x)[1])
    big_s, big_t, rows, drawn = sum(s.values()), sum(t.values()), {}, []
    for doc_id, text in docs:
        words, own = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000))))
                 for b in map(bucket.get, own)]
        weight = sum(gains) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(own), weight, score, None]
        if len(words) >= min_words:
            drawn.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(drawn)[:percent * len(drawn) // 100], 1):
        rows[doc_id][3] = rank
    return {k: tuple(v) for k, v in rows.items()}


def test_resampling_equals_the_definition(spark):
    base = "Größe İ K ſ the quick-brown FOX_jumps over 12 lazy dogs again and ten more words here in all "
    docs = [(i, " ".join([base[i % 7:], f"w{i % 9} x{i}"] * (1 + i % 3))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, " -- "), (203, "one"), (204, "many words " * 9000)]
    target = [(0, "quick brown dogs W1 w1"), (1, None), (2, "again and ten more")]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in docs],
                               "doc_id long, text string, score string, id int").repartition(5)
    got = resampling.resample(df, spark.createDataFrame(target, "item_id int, text string")).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == plain(docs, target)


@pytest.mark.parametrize("width", [1, 2, 3])
def test_blocks_of_a_text_lose_no_feature(width):
    text = ("one two three four five six " * 5).encode()
    whole = Counter(b for _, found in resampling.feature_buckets(text, width, 997) for b in found.tolist())
    cut = list(resampling.feature_buckets(text, width, 997, block=3))
    assert len(cut) > 10 and sum(n for n, _ in cut) == 30
    assert Counter(b for _, found in cut for b in found.tolist()) == whole


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u"
    rows = [(1, text)] * 5 + [(None, text)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(df, df, percent=100).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 9))
    assert resampling.resample(df.limit(0), df.limit(0)).count() == 0
