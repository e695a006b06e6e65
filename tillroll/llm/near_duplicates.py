"""Near-duplicate documents by weighted MinHash of their word shingles.

Texts count as near duplicates if their bags of five-word shingles overlap by 80 percent: the
shared number of shingles, repeats included, over the number in either (weighted Jaccard).

Signatures.  Each shingle sends out random points in time, a Poisson process whose rate is the
shingle's count, and each point strikes one register; a register keeps its first point.  Two
texts agree in a register with a chance equal to their overlap.  Counts are covered by a
hierarchy of intervals (0,1], (1,2], (2,4], ..., each with its own process; of the last one only
the points up to the count are kept.  So a shingle's points are the same in every text up to the
smaller count, and a large count takes few processes.  Points are made only until all registers
are struck, which bounds the work for long texts.

Candidates.  Registers are taken together in bands; texts that agree in a whole band meet in a
group.  From each group goes the spanning tree that joins the most similar signatures, which has
one link less than members but joins all that any links above a given likeness would join.  Members
that are alike beyond doubt hang on the first of them, so the trees of a group's bands share their
links.
Large groups are taken as pairs of blocks, whose trees together hold the tree of the whole.
Links are then verified on the shingles themselves, and linked texts form classes.

Between classes.  Links that fail may have crowded out true ones, as among many variants of one
template.  Texts that the links join, verified or not, are a family, which holds all pairs with
similar signatures.  In families of several classes all texts are compared on their shingles; each
text goes there once, or once for each pair of blocks, and only links that join classes come out.

Texts with the same words are one text from the start, however many there are.  Null counts as
empty; texts without words are duplicates only of equal texts.  Rows that share an id are one
document, which belongs to the class of each of its texts; rows without an id are documents of
their own, and their class has a null id if no other is in it.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.shingles import mixed, pieces_of, shingles
from tillroll.session import durable
from tillroll.sources.tables import table_path

SIMILAR = 0.8
BANDS, ROWS = 24, 4  # a pair of overlap 0.8 misses every band in 3 of a million cases
REGISTERS = BANDS * ROWS
FLOOR = 0.62  # agreement of signatures below which a pair is hardly similar (over four deviations)
SURE = 0.86  # agreement from which one link is as good as another
MARKS = 1 << 26  # bits of the bitmap that marks linked documents
GROUP_BLOCK = 2048  # members of a group handled at once, or twice as many from two blocks
BLOCK = 512  # the same for families, whose members come with their shingles


def bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[str]]]:
    """Text number, 32-bit shingle hash and count of each distinct shingle, in this order."""
    number, hashes, words = shingles(texts)
    packed = (number.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32))
    packed, counts = np.unique(packed, return_counts=True)
    return (packed >> np.uint64(32)).astype(int), packed & np.uint64(0xFFFFFFFF), counts, words


def signatures(number: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int,
               margin: float = 3.0) -> np.ndarray:
    """Registers (hashes of first points) of each of ``texts`` bags; 0 throughout without shingles."""
    weight = np.bincount(number, count, texts)
    horizon = REGISTERS * (np.log(REGISTERS) + margin) / np.maximum(weight, 1)
    first = np.full(texts * REGISTERS, np.inf)
    low, size = 0, 1
    while (alive := count > low).any():
        text, limit = number[alive], count[alive] - low
        seed = mixed(shingle[alive] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(low))
        time = np.zeros(len(text))
        while len(text):
            seed = mixed(seed + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((seed >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / size
            going = time <= horizon[text]
            text, limit, seed, time = text[going], limit[going], seed[going], time[going]
            more = mixed(seed ^ np.uint64(0xD6E8FEB86659FD93))
            hit = slice(None)
            if size > 1:  # the point's place in the interval decides whether the count reaches it
                hit = (more >> np.uint64(40)) % np.uint64(size) < limit
            register = (more & np.uint64(0xFFFFFF)) % np.uint64(REGISTERS)
            np.minimum.at(first, text[hit] * REGISTERS + register[hit].astype(int), time[hit])
        low, size = low + size, max(1, low + size)
    first = first.reshape(texts, REGISTERS)
    out = mixed(first.view(np.uint64))
    late = np.isinf(first).any(axis=1) & (weight > 0)
    if late.any():
        own = late[number]
        renumbered = late.cumsum() - 1
        out[late] = signatures(renumbered[number[own]], shingle[own], count[own], late.sum(),
                               margin * 3)
    out[weight == 0] = 0
    return out


def word_key(words: list[str], text: str | None) -> bytes:
    """Equal for texts with the same words, or for equal texts without words."""
    return hashlib.md5((" ".join(words) if words else f"\n{text or ''}").encode()).digest()


def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Key, number of shingles and signature of each text."""
    for batch in batches:
        for part in pieces_of(batch):
            texts = part["text"].tolist()
            number, shingle, count, words = bags(texts)
            registers = signatures(number, shingle, count, len(texts))
            yield pd.DataFrame({
                "id": part["id"].to_numpy(), "key": list(map(word_key, words, texts)),
                "n": np.bincount(number, count, len(texts)).astype(int),
                "signature": [r.astype(np.uint32).tobytes() for r in registers]})


def bag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Key and shingles, sorted and with repeats, of each text."""
    for batch in batches:
        for part in pieces_of(batch):
            texts = part["text"].tolist()
            number, shingle, count, words = bags(texts)
            ends = np.bincount(number, count, len(texts)).astype(int).cumsum()
            own = np.split(np.repeat(shingle.astype("<u4"), count), ends[:-1])
            yield pd.DataFrame({"id": part["id"].to_numpy(), "key": list(map(word_key, words, texts)),
                                "n": np.diff(ends, prepend=0), "bag": [b.tobytes() for b in own]})


def likely_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id is among ``ids``, and a few others.

    The ids are marked in a bitmap of fixed size (MARKS bits) that all workers get, so rows are
    dropped where they are read.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    marks = (ids.groupBy(F.bitmap_bucket_number(spot).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("marks")))
    place = F.bitmap_bit_position(spot).cast("int")
    byte = F.conv(F.hex(F.substr("marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (rows.withColumn("page", F.bitmap_bucket_number(spot)).join(F.broadcast(marks), "page")
            .where(F.getbit(byte.cast("long"), place % 8) == 1).select(rows.columns))


def spanning_tree(signatures: np.ndarray) -> list[tuple[int, int]]:
    """The links above FLOOR of the tree that joins the most similar signatures."""
    n = len(signatures)
    best, parent = np.full(n, -1.0), np.zeros(n, int)
    open_, at, links = np.ones(n, bool), 0, []
    for _ in range(n - 1):
        open_[at] = False
        like = np.minimum((signatures == signatures[at]).mean(axis=1), SURE)
        closer = open_ & (like > best)
        best[closer], parent[closer] = like[closer], at
        at = int(np.where(open_, best, -2).argmax())
        if best[at] >= FLOOR:
            links.append((int(parent[at]), at))
    return links


def join_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        a, b = [], []
        for members in batch["members"]:
            members = sorted(members, key=lambda m: m["key"])
            keys = [m["key"] for m in members]
            own = np.frombuffer(b"".join(m["short"] for m in members), np.uint8)
            for i, j in spanning_tree(own.reshape(len(keys), REGISTERS)):
                a.append(keys[i])
                b.append(keys[j])
        if a:
            yield pd.DataFrame({"a": a, "b": b})


def join_classes(keys: list[bytes], roots: list[bytes], bags: list[bytes],
                 similar: float) -> list[tuple[bytes, bytes]]:
    """Links between similar texts that join their classes, found by comparing all texts."""
    _, classes = np.unique([r.hex() for r in roots], return_inverse=True)
    sizes = np.array([len(b) // 4 for b in bags])
    ends = sizes.cumsum()
    flat, text = np.frombuffer(b"".join(bags), "<u4").astype(np.uint64), np.repeat(np.arange(len(bags)), sizes)
    # Repeats of a shingle count as different ones, so bags are compared as sets.
    place = np.arange(len(flat))
    first = np.append(True, (flat[1:] != flat[:-1]) | (text[1:] != text[:-1]))
    repeat = place - np.maximum.accumulate(np.where(first, place, 0))
    _, shingle = np.unique((flat << np.uint64(32)) | repeat.astype(np.uint64), return_inverse=True)
    there, links = np.zeros(len(flat), np.uint8), []
    for at in range(len(bags) - 1):
        if (classes[at + 1:] == classes[at]).all():
            continue
        own = shingle[ends[at] - sizes[at]:ends[at]]
        there[own] = 1
        shared = np.add.reduceat(there[shingle[ends[at]:]], ends[at:-1] - ends[at], dtype=np.int64)
        there[own] = 0
        for other in np.flatnonzero(shared / (sizes[at] + sizes[at + 1:] - shared) >= similar) + at + 1:
            if classes[other] != classes[at]:
                links.append((keys[at], keys[other]))
                classes[classes == classes[other]] = classes[at]
    return links


def in_blocks(key: str, count: str, size: int) -> Column:
    """The pairs of blocks, among those of ``count`` members, that a member is in."""
    blocks = F.ceil(F.col(count) / size).cast("int")
    own = F.pmod(F.xxhash64(key), blocks).cast("int")
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))


def overlap(a: bytes, b: bytes) -> float:
    """Weighted Jaccard of two bags, each a sorted list of shingles with repeats."""
    both = np.sort(np.concatenate([np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")]))
    if not len(both):
        return 0.0
    values, counts = np.unique(np.frombuffer(a, "<u4"), return_counts=True)
    others, other_counts = np.unique(np.frombuffer(b, "<u4"), return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    shared = np.minimum(counts[i], other_counts[j]).sum()
    return shared / (len(both) - shared)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    similar: float = SIMILAR) -> DataFrame:
    """The class of each document: ``id_column`` and class_id, the least id of the class."""
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    signed = durable(rows.mapInPandas(sign, f"id {kind}, key binary, n long, signature binary"))
    # One document stands for all with the same words, one with an id if there is any.
    distinct = durable(signed.groupBy("key")
                       .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "n", "signature"))
                            .alias("first"))
                       .select("key", "first.*"))
    nodes = distinct.select("key", F.struct("unnamed", "id", "key").alias("node"))
    texts = distinct.where("n > 0")

    # The last byte of a register is enough to compare two texts; a band's key takes all.
    bands = texts.select("key", F.posexplode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("signature", 16 * i + 1, 16)) for i in range(BANDS)])))
    met = bands.groupBy("pos", "col").count().where("count > 1")
    short = F.unhex(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS - 1)), lambda i: F.hex(
        F.substr("signature", i * 4 + 1, F.lit(1)))), ""))
    groups = (bands.join(met, ["pos", "col"])
              .select("key", "pos", "col", F.explode(in_blocks("key", "count", GROUP_BLOCK)).alias("pair"))
              .join(texts.select("key", short.alias("short")), "key")
              .groupBy("pos", "col", "pair").agg(F.collect_list(F.struct("key", "short")).alias("members")))
    links = groups.mapInPandas(join_groups, "a binary, b binary")
    links = durable(links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct())

    @F.pandas_udf("double")
    def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([overlap(x, y) for x, y in zip(a, b)], dtype=float)

    linked = durable(links.select("a").union(links.select("b")).distinct().withColumnRenamed("a", "key"))
    chosen = distinct.join(linked, "key", "left_semi").select(F.col("id").alias("first"), "key")
    held = likely_in(rows, chosen.select(F.col("first").alias("id"))).mapInPandas(
        bag, f"id {kind}, key binary, n long, bag binary")
    held = durable(held.join(chosen.withColumnRenamed("key", "own"),
                             F.col("id").eqNullSafe(F.col("first")) & (F.col("key") == F.col("own")),
                             "left_semi").dropDuplicates(["key"]))

    node = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")

    def side(name: str) -> DataFrame:
        """The shingles of one end of the links."""
        return held.select(F.col("key").alias(name), F.col("n").alias(f"n_{name}"),
                           F.col("bag").alias(f"bag_{name}"))

    verified = durable(links.join(side("a"), "a").join(side("b"), "b")
                       .where(F.least("n_a", "n_b") >= similar * F.greatest("n_a", "n_b"))
                       .where(likeness("bag_a", "bag_b") >= similar).select("a", "b"))

    def join_family(members: pd.DataFrame) -> pd.DataFrame:
        own = members["key"].tolist()
        found = join_classes(own, members["root"].tolist(), members["bag"].tolist(), similar)
        return pd.DataFrame([(own[0], own[0]), *found], columns=["a", "b"])  # never without rows

    families = (components(links).withColumnRenamed("root", "family")
                .join(components(verified), "id", "left")
                .select(F.col("id").alias("key"), "family", F.coalesce("root", "id").alias("root")))
    several = (families.groupBy("family").agg(F.count("*").alias("count"), F.min("root").alias("low"),
                                              F.max("root").alias("high"))
               .where("count > 2 AND low < high").select("family", "count"))
    between = durable(families.join(several, "family")
               .select("key", "root", "family", F.explode(in_blocks("key", "count", BLOCK)).alias("pair"))
               .join(held.select("key", "bag"), "key")
               .groupBy("family", "pair").applyInPandas(join_family, "a binary, b binary"))
    ends = held.select("key", node.alias("node"))

    def as_nodes(links: DataFrame) -> DataFrame:
        return durable(links.join(ends.toDF("a", "node_a"), "a").join(ends.toDF("b", "node_b"), "b")
                       .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))

    similar_texts = as_nodes(verified).union(as_nodes(between.where("a <> b")))

    # Ids with several texts link those texts.
    named = signed.where("id IS NOT NULL").select("id", "key").distinct()
    shared = (named.join(named.groupBy("id").count().where("count > 1"), "id").join(nodes, "key")
              .select("id", "node"))
    shared = shared.join(shared.groupBy("id").agg(F.min("node").alias("a")), "id").selectExpr("a", "node AS b")
    classes = components(similar_texts.union(shared)).select(F.col("id.key").alias("key"), "root")
    classes = (distinct.select("key", "id").join(classes, "key", "left")
               .select("key", F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("root.id"))
                       .alias("class_id")))
    return (named.groupBy("id").agg(F.min("key").alias("key"))
            .union(signed.where("id IS NULL").select("id", "key"))
            .join(classes, "key").select(F.col("id").alias(id_column), "class_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
