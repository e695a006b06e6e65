"""The corpus operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import PandasCogroupedOps
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (components, fingerprints, licences, mixing, near_duplicates, neighbours,
                          pieces, preferences, pseudonyms, token_counts, toxicity)

# Null, empty, repeated, very long and unusual texts; "found" and "id" clash with inner names.
TEXTS = [None, "", " ", "  a  b ", "naïve café 日本 \x00\n\t", "▁x ▁ y", "word " * 20_000, "x" * 9000,
         "the cat sat on the mat", "the cat sat on the mat"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, found string, id string")


def test_encoding_and_counts_equal_the_library(docs):
    own = pieces.PieceEncoder(open(pieces.default_model(), "rb").read()).library
    want = [own.encode(t or "") for t in TEXTS]
    got = pieces.encode_documents(docs, pieces.default_model()).orderBy("doc_id").collect()
    assert [np.frombuffer(r["ids"], "<u4").tolist()[1:-1] for r in got] == want
    assert [r["decoded"] for r in got] == [own.decode(ids) for ids in want]
    counts = token_counts.count_tokens(docs, pieces.default_model()).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in counts] == [len(ids) for ids in want]
    assert [r["n_bytes"] for r in counts] == [len((t or "").encode()) for t in TEXTS]


def test_pseudonyms_keep_form_and_link_equal_values(spark):
    card, address, day = "4736962573099581", "233.254.104.120", "2024-02-29"
    rows = [f"a {card} b {address} c {day}", f"{card}!", "1234567890123456 999.1.1.1 2024-02-30",
            None, "", "jo.1@mail.example.com +1 (017) 555-7713"]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(rows)],
                               "id int, text string, found string")
    got = [r["text"] for r in pseudonyms.pseudonymise(df, "k").orderBy("id").collect()]
    moved = got[0].split()[1]
    assert moved != card and got[1] == f"{moved}!"
    digits = [int(c) for c in moved[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert all(int(p) < 256 for p in got[0].split()[3].split("."))
    assert got[2:5] == rows[2:5]  # nothing valid in them
    assert re.fullmatch(r"[a-z]{2}\.\d@[a-z]{4}\.[a-z]{7}\.[a-z]{3} \+1 \(\d{3}\) \d{3}-\d{4}", got[5])
    assert "mail.example" not in got[5] and "555-7713" not in got[5]


def test_number_permutation_is_one_to_one(spark):
    moved = spark.range(35).select(pseudonyms.permute_number(F.col("id"), 5, 7, "k").alias("n"))
    assert sorted(r["n"] for r in moved.collect()) == list(range(35))


def test_mix_stays_within_a_block_of_the_weights(spark):
    weights = {"a": 5, "b": 3, None: 2}
    rows = [(i, s) for s, w in weights.items() for i in range(w * 8)]
    df = spark.createDataFrame(rows, "doc_id int, source string")
    given = spark.createDataFrame(list(weights.items()), "source string, weight int")
    order = [r["source"] for r in mixing.mix(df, given, block=2).orderBy("position").collect()]
    assert len(order) == len(rows)
    for n in range(0, len(order), 2):
        for source, weight in weights.items():
            assert abs(order[:n].count(source) - n * weight / 10) < 2
    assert mixing.mix(df.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    random = np.random.default_rng(1)
    base = [" ".join(random.choice(list("abcdefghijklmnop"), 3).tolist()) for _ in range(60)]
    texts = [None, "", "!!", "!!", "one two"]
    for _ in range(8):
        own = random.choice(base, 70).tolist()
        for edits in (0, 0, 1, 3, 12):
            copy = list(own)
            for at in random.choice(70, edits, replace=False):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(near_duplicates.near_duplicates(df).collect())
    number, shingle, count, _ = near_duplicates.bags(texts)
    bags = [np.repeat(shingle[number == i], count[number == i]).astype("<u4").tobytes()
            for i in range(len(texts))]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "")
            if same or near_duplicates.overlap(bags[i], bags[j]) >= 0.8:
                a, b = sorted((want[i], want[j]))
                want = [a if c == b else c for c in want]
    assert got == dict(enumerate(want))
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_near_duplicates_are_found_among_many_variants_of_a_template(spark):
    # Variants overlap by 0.75, but each has one partner with which it shares three more words.
    template = " ".join(f"t{i}" for i in range(64))
    texts = [f"{template} " + " ".join([f"p{i // 2}x{k}" for k in range(3)] + [f"v{i}x{k}" for k in range(7)])
             for i in range(160)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(near_duplicates.near_duplicates(df).collect())
    assert got == {i: i // 2 * 2 for i in range(160)}


def test_near_duplicates_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (7, text), (5, f"{text} more"), (None, "a b c"), (None, f"{text} else"), (5, f"{text} more")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == [(5, 5), (7, 5), (None, 5), (None, 5), (None, None)]


def test_one_document_of_each_class_is_kept(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (7, text), (7, text), (None, "a b c"), (None, "a b c"), (None, "d e f"), (8, "g h")]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    got = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(path), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(7, text), (None, "a b c"), (None, "d e f"), (8, "g h")], key=str)


def test_components_shuffle_links_twice_a_pass(spark, monkeypatch):
    plans = []

    def durable(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.localCheckpoint()

    monkeypatch.setattr(components, "durable", durable)
    # A chain in mixed order, a star whose middle is not its least member, repeats and a loop.
    links = [(i * 7 % 20, (i * 7 + 1) % 20) for i in range(19)] + [(50, i) for i in range(40, 60)] * 2
    got = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    want = [(i, 0) for i in range(1, 20)] + [(i, 40) for i in range(41, 60)]
    assert sorted((r["id"], r["root"]) for r in got) == want
    assert max(plan.count("Exchange") for plan in plans) <= 2


def test_neighbours_match_brute_force(spark):
    data = np.random.default_rng(2).normal(size=(300, 8))
    data[7] = data[8]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [
        (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=5).collect()
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in got}
    scores = data @ data.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, n + 1): int(i) for q in range(0, 300, 20)
            for n, i in enumerate(np.argsort(-scores[q], kind="stable")[:5])}
    assert sum(found.get(k) == v for k, v in want.items()) >= 0.9 * len(want)
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_leaves_return_only_vectors_near_enough_to_count(spark, monkeypatch):
    returned, plain = spark.sparkContext.accumulator(0), PandasCogroupedOps.applyInPandas

    def counting(self, function, schema):
        def counted(block, waiting):
            found = function(block, waiting)
            returned.add(len(found))
            return found
        return plain(self, counted, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", counting)
    data = np.random.default_rng(4).normal(size=(20_000, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)],
                               "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 200 = 0"), k=10).collect()
    scores = data[::200] @ data.T
    scores[np.arange(100), np.arange(0, 20_000, 200)] = -np.inf
    want = {(200 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert len(want & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(want)
    assert returned.value <= 8 * len(want)


def test_toxicity_is_learned_for_unseen_documents(spark):
    random = np.random.default_rng(3)
    words = ["lamp", "garden", "river", "paper", "window", "music", "bread", "stone"]
    rows = []
    for i in range(160):
        text = random.choice(words, 60).tolist()
        if i % 4 == 0:
            text[random.integers(60)] = str(random.choice(["dolt", "nitwit"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = toxicity.learn(df, df.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0)], df.schema)
    got = toxicity.score(df.where(toxicity.held_out(F.col("doc_id"))).union(odd), scorer).collect()
    assert np.mean([(r["score"] >= 0.7) == bool(r["toxic"]) for r in got]) > 0.95
    clean, toxic = scorer.scores(["lamp" * 50, "lamp" * 25 + "nitwit" + "lamp" * 25])
    assert toxic > clean


def test_long_words_are_read_whole():
    word = "".join(chr(0x4E00 + i) for i in range(1000))
    parts = toxicity.words_of(f"Short {word}")
    assert parts[0] == "short" and max(map(len, parts)) <= 40
    assert all(any(word[i:i + 20] in p for p in parts) for i in range(981))


def test_licences_are_found_and_mentions_are_not(spark):
    rows = [(1, "x\nReleased under the MIT License."), (2, "he lost his driving license"), (3, None)]
    got = licences.find_licences(spark.createDataFrame(rows, "id int, text string"))
    assert {r["id"]: [x["family"] for x in r["licences"]] for r in got.collect()} == {
        1: ["mit"], 2: [], 3: []}


def test_fingerprints_react_to_an_edit(docs):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert got[8]["fingerprint"] == got[9]["fingerprint"] and got[9]["near_next"] == 1
    assert got[0]["fingerprint"] == got[1]["fingerprint"] == ""
    assert 0 < got[8]["near_edited"] <= 1 and len(got) == len(TEXTS)


def test_preferences_share_the_common_turns(spark):
    # Chat turns made up for this test.
    rows = [(1, c, t, r, x) for c in (True, False) for t, r, x in (
        (0, "user", "hi"), (1, "assistant", "good" if c else "bad"))] + [(2, True, 0, None, None)]
    df = spark.createDataFrame(rows * 2, "pair_id int, chosen boolean, turn int, role string, text string")
    got = {r["pair_id"]: r for r in preferences.preference_pairs(df).collect()}
    assert got[1]["prompt"] == "<|user|>\nhi<|end|>\n" and got[1]["shared_turns"] == 1
    start, end = got[1]["rejected_learned"][0]
    assert got[1]["rejected"][start:end] == "bad<|end|>"
    assert got[2]["rejected"] == "" and got[2]["shared_turns"] == 0
