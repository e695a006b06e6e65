"""Interleaving of sources so that every stretch of a corpus has its target mix.

Each source is cut into blocks of documents.  A source with weight w owes its j-th block within
a window of block positions: not before floor((j - 1) / w), not after ceil(j / w).  Of the
blocks whose window has opened, the one whose window closes first goes next.  At every position
each source is then less than one block away from its share.

Weights are whole numbers, so the schedule repeats after as many positions as their sum.  It is
worked out for one such period and joined to the blocks.  When a source is used up its positions
stay empty and the others go on in their proportions: every document is kept, once.

A null source is a source of its own, and so is each source without a weight given (it gets 1).
Repeated rows are ordered among themselves in any way.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.session import durable
from tillroll.sources.tables import table_path

BLOCK = 32  # documents
PERIOD = 1000  # about the sum of the weights derived from source sizes
BIN = 20_000  # documents numbered together


def smoothed_weights(docs: DataFrame, source_column: str = "source", power: float = 0.5,
                     period: int = PERIOD) -> DataFrame:
    """Whole-number weights in proportion to a power of each source's size.

    A power below 1 lifts small sources over their share, as is usual in training mixes.
    """
    sizes = (docs.groupBy(F.col(f"`{source_column}`").alias("source")).count()
             .withColumn("size", F.pow("count", F.lit(power))))
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    return sizes.select("source", F.greatest(F.round(F.col("size") / total * period), F.lit(1))
                        .cast("long").alias("weight"))


def schedule(weights: DataFrame) -> DataFrame:
    """One period of positions: source, block (from 0) and position of the block.

    ``weights`` has one row per source (source, weight).
    """
    tasks = F.sort_array(F.collect_list(F.struct("weight", "source")))
    one = weights.agg(tasks.alias("tasks"), F.sum("weight").cast("int").alias("period"))
    period = F.col("period")

    def state(done: Column, order: Column) -> Column:
        return F.struct(done.alias("done"), order.alias("order"))

    def step(s: Column, at: Column) -> Column:
        # The next block of source k opens at done * period / weight and is due one block later.
        due = F.zip_with(F.transform(F.col("tasks"), lambda t, k: F.struct(
            t["weight"].alias("weight"), k.alias("k"))), s["done"], lambda t, n: F.when(
                F.floor(n * period / t["weight"]) <= at,
                F.struct(F.ceil((n + 1) * period / t["weight"]).alias("due"),
                         t["k"].alias("k"))))
        first = F.array_min(F.filter(due, lambda d: d.isNotNull()))["k"]
        return F.struct(
            F.transform(s["done"], lambda n, k: n + F.when(k == first, 1).otherwise(0)).alias("done"),
            F.concat(s["order"], F.array(first)).alias("order"))

    start = state(F.transform(F.col("tasks"), lambda t: F.lit(0)), F.array().cast("array<int>"))
    order = F.aggregate(F.sequence(F.lit(0), period - 1), start, step, lambda s: s["order"])
    placed = (one.where("period > 0").select("tasks", "period", F.posexplode(order))
              .select(F.col("tasks")[F.col("col")].alias("task"), F.col("pos").alias("place"),
                      "period"))
    nth = Window.partitionBy("task").orderBy("place")
    return placed.select("task.source", "task.weight", "period", "place",
                         (F.row_number().over(nth) - 1).alias("turn"))


def numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``source`` from 0, in the order of their ``hash``.

    A source is numbered in bins of bounded size; each bin starts after the sum of those
    before it, so a source of any size is spread over many tasks.
    """
    bins = rows.count() // BIN + 1
    binned = rows.withColumn("bin", F.pmod("hash", F.lit(bins)))
    before = (Window.partitionBy("source").orderBy("bin")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (binned.groupBy("source", "bin").count()
              .select(F.col("source").alias("of"), F.col("bin").alias("in"),
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("source", "bin").orderBy("hash")
    return (binned.withColumn("number", F.row_number().over(within) - 1)
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("in")))
            .withColumn("number", F.col("number") + F.col("start")).drop("bin", "of", "in", "start"))


def mix(docs: DataFrame, weights: DataFrame | None = None, id_column: str = "doc_id",
        source_column: str = "source", block: int = BLOCK) -> DataFrame:
    """The documents with their place in the mixed corpus.

    Returns ``doc`` (the whole row), ``source``, ``weight``, ``block`` (its number within the
    source) and ``position``, which is different for each document; reading them in that order
    gives the mix.  ``weights`` has columns source and weight (whole numbers); left out, they
    follow the sources' sizes.
    """
    own = F.col(f"`{source_column}`")
    sources = docs.select(own.alias("source")).distinct()
    given = smoothed_weights(docs, source_column) if weights is None else weights
    targets = (sources.join(given.selectExpr("source AS of", "weight"),
                            F.col("source").eqNullSafe(F.col("of")), "left")
               .select("source", F.greatest(F.coalesce("weight", F.lit(1)), F.lit(1))
                       .cast("long").alias("weight")))
    plan = durable(schedule(targets)).withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("doc"), own.alias("source"),
                       F.xxhash64(F.col(f"`{id_column}`")).alias("hash"))
    placed = (numbered(rows).withColumn("block", F.floor(F.col("number") / block))
              .join(targets.selectExpr("source AS of", "weight"),
                    F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("in_period", F.col("block") % F.col("weight")))
    position = ((F.floor(F.col("block") / F.col("weight")) * F.col("period") + F.col("place"))
                * block + F.col("number") % block)
    return (placed.join(plan.drop("weight"), F.col("source").eqNullSafe(F.col("of"))
                        & (F.col("in_period") == F.col("turn")))
            .select("doc", "source", "weight", "block", position.alias("position")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source")
    return mix(docs).select("doc.doc_id", "source", "weight", "block", "position")
