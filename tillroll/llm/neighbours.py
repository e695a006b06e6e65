"""Nearest neighbours by inner product, through a kd-tree over projected vectors.

Vectors are projected to a few dimensions with normally distributed weights.  The squared
projected distance of two vectors, divided by their true squared distance, then follows a
chi-square distribution.  A kd-tree, whose splits come from a sample, cuts the projected space
into leaves that hold every vector.  A query visits leaves from the nearest outwards and ranks
their vectors by the true measure; it ends when a vector nearer than the best ones so far would,
by the chi-square test, almost surely have been in a leaf already visited.  From later leaves it
takes only vectors at least as near as the last of its best ones, so what leaves return hardly
grows with their number.

Vectors that fill their space evenly in many dimensions leave little to skip: queries then visit
most leaves, and the comparisons, though not the rows, are as many as queries times vectors.

Largest inner product is turned into least distance by one more coordinate that gives all
vectors the same length.

Vectors that are null, zero, of another length than most, or hold null or non-finite numbers
take no part, neither as queries nor as candidates.  Repeated ids count as separate vectors.
Equal scores go to the smaller id.  Without vectors the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.session import durable
from tillroll.sources.tables import table_path

PROJECTED = 8  # dimensions of the projection; even, for the closed form of the test
SURE = 0.98  # chance that a nearer vector would have been seen
SAMPLE = 20_000  # vectors from which the tree's splits are taken
LEAF = 1024  # vectors in a leaf at least; leaves grow with the root of the number of vectors
MAX_DEPTH = 12  # bounds the leaves' boxes, which all workers get
BLOCK = 1 << 21  # numbers in the vectors of a leaf that are handled together
QUERIES = 20_000  # queries that one task takes for a block
VISITS = (1, 8, 64, 1 << MAX_DEPTH)  # leaves visited at most by the end of each pass


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function with PROJECTED degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(PROJECTED // 2))


class Tree:
    """Splits of a complete kd-tree, its node n having the children 2n + 1 and 2n + 2."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros(2 ** depth, int)
        self.value = np.zeros(2 ** depth)
        parts = {0: sample}
        for node in range(2 ** depth - 1):
            own = parts.pop(node)
            if len(own):
                self.axis[node] = np.ptp(own, axis=0).argmax()
                self.value[node] = np.median(own[:, self.axis[node]])
            low = own[:, self.axis[node]] <= self.value[node]
            parts[2 * node + 1], parts[2 * node + 2] = own[low], own[~low]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            high = points[np.arange(len(points)), self.axis[node]] > self.value[node]
            node = 2 * node + 1 + high
        return node - (2 ** self.depth - 1)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Columns id and vector of the vectors that take part."""
    own = vectors.select(F.col(f"`{id_column}`").alias("id"),
                         F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    own = own.where("id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x != 0) AND forall("
                    "vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    size = own.agg(F.mode(F.size("vector"))).first()[0]
    return own.where(F.size("vector") == F.lit(size or 0))


def stretched(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors of length 1 whose distances to a query fall as the inner product grows."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
    return np.column_stack([scaled, rest])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, the query's own aside.

    Returns query_id, rank (from 1), ``id_column`` and score.
    """
    rows = usable(vectors, id_column, vector_column)
    asked = usable(queries, id_column, vector_column)
    kind = vectors.schema[id_column].dataType.simpleString()
    size, total, longest = rows.agg(
        F.max(F.size("vector")), F.count("*"),
        F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()
    normal = np.random.default_rng(7).standard_normal(((size or 0) + 1, PROJECTED))
    names = [f"p{i}" for i in range(PROJECTED)]

    def points(batch: pd.DataFrame) -> np.ndarray:
        return stretched(np.stack(batch["vector"].to_numpy()), longest) @ normal

    def to_points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame(points(batch), columns=names)

    fraction = min(1.0, SAMPLE / max(total, 1))
    sample = (rows.sample(fraction, seed=7).limit(2 * SAMPLE)
              .mapInPandas(to_points, ", ".join(f"{n} double" for n in names)).toPandas())
    leaf_size = max(LEAF, 16 * math.sqrt(total))
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(total, 1) / leaf_size))))
    tree = Tree(sample.to_numpy(), depth)

    def to_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = points(batch)
                yield batch.assign(leaf=tree.leaves(found)).join(
                    pd.DataFrame(found, columns=names, index=batch.index))

    placed = durable(rows.mapInPandas(
        to_leaves, f"id {kind}, vector array<double>, leaf int, "
        + ", ".join(f"{n} double" for n in names)))
    boxes = placed.groupBy("leaf").agg(F.count("*").alias("n"), *[
        f(n).alias(f"{n}_{f.__name__}") for f in (F.min, F.max) for n in names]).toPandas()
    low, high = (boxes[[f"{n}_{f}" for n in names]].to_numpy() for f in ("min", "max"))
    leaf_ids, parts = boxes["leaf"].to_numpy(), -(-boxes["n"].to_numpy() * (size or 0) // BLOCK)
    turns = asked.count() // QUERIES + 1  # groups of queries, each with a copy of a block
    part_count = dict(zip(leaf_ids.tolist(), parts.tolist()))
    split = F.create_map(*[F.lit(x) for leaf, n in part_count.items() if n > 1
                           for x in (leaf, n)] or [F.lit(-1), F.lit(1)])
    blocks = placed.select("id", "vector", "leaf", F.pmod(
        F.xxhash64("id"), F.coalesce(split[F.col("leaf")], F.lit(1))).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))

    def visits(start: int, end: int):
        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    own = batch.iloc[at:at + 256]
                    unit = np.stack(own["vector"].to_numpy())
                    length = np.sqrt((unit ** 2).sum(axis=1))
                    unit = np.column_stack([unit / length[:, None], np.zeros(len(own))]) @ normal
                    gap = np.maximum(0, np.maximum(low - unit[:, None], unit[:, None] - high))
                    far = (gap ** 2).sum(axis=2)
                    order = far.argsort(axis=1, kind="stable")[:, start:end]
                    reach = 2 - 2 * own["worst"].fillna(-np.inf).to_numpy() / length / longest
                    test = np.take_along_axis(far, order, 1) / np.maximum(reach, 1e-12)[:, None]
                    q, nth = np.nonzero(chi_square(test) < SURE)
                    leaf = order[q, nth]
                    again = parts[leaf]
                    chosen = own.iloc[np.repeat(q, again)]
                    yield pd.DataFrame({
                        "query_id": chosen["id"].to_numpy(), "vector": chosen["vector"].to_numpy(),
                        "leaf": np.repeat(leaf_ids[leaf], again), "turn": chosen["turn"].to_numpy(),
                        "worst": chosen["worst"].to_numpy(float),
                        "part": np.concatenate([np.arange(n) for n in again] or [again])})
        return choose

    def rank(block: pd.DataFrame, waiting: pd.DataFrame) -> pd.DataFrame:
        """The k nearest of a block for each query, without those behind its ``worst`` so far."""
        query_ids, found, scored = [], [], []
        if len(block) and len(waiting):
            ids, data = block["id"].to_numpy(), np.stack(block["vector"].to_numpy())
            for at in range(0, len(waiting), 256):
                own = waiting.iloc[at:at + 256]
                scores = np.stack(own["vector"].to_numpy()) @ data.T
                scores[own["query_id"].to_numpy()[:, None] == ids] = -np.inf
                worst = own["worst"].fillna(-np.inf).to_numpy(float)
                least, new = worst.copy(), np.isinf(worst)
                if new.any():
                    nth = -min(k, len(ids))
                    least[new] = np.partition(scores[new], nth, axis=1)[:, nth]
                for q, query in enumerate(own.itertuples()):
                    # Sums in a fixed order, so that equal vectors get equal scores.
                    near = np.nonzero((scores[q] >= least[q] - 1e-9 * abs(least[q]) - 1e-12)
                                      & np.isfinite(scores[q]))[0]
                    exact = (data[near] * query.vector).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    best = best[exact[best] >= worst[q]]
                    query_ids += [query.query_id] * len(best)
                    found += ids[near[best]].tolist()
                    scored += exact[best].tolist()
        return pd.DataFrame({"query_id": query_ids, "id": found, "score": scored})

    asked = asked.withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int"))
    result = f"query_id {kind}, id {kind}, score double"
    best = vectors.sparkSession.createDataFrame([], result)
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    start = 0
    for end in VISITS:
        if start >= len(boxes):
            break
        reached = best.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("worst"))
        chosen = (asked.join(reached, F.col("id") == F.col("query_id"), "left").drop("query_id")
                  .mapInPandas(visits(start, end), f"query_id {kind}, vector array<double>, "
                               "leaf int, turn int, worst double, part int"))
        keys = ["leaf", "part", "turn"]
        found = (blocks.groupBy(*keys).cogroup(chosen.groupBy(*keys))
                 .applyInPandas(lambda block, waiting: rank(block, waiting), result))
        best = durable(best.union(found).withColumn("rank", F.row_number().over(first))
                       .where(F.col("rank") <= k).drop("rank"))
        start = end
    return best.select("query_id", F.row_number().over(first).alias("rank"),
                       F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest embeddings of each embedding whose id ``every`` divides."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
