"""Ranks: of groups by the mean of a target, of the first rows, and of whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import durable


def order_clusters(df: DataFrame, cluster: str, target: str, ascending: bool = True,
                   output: str | None = None) -> DataFrame:
    """Replace group ids by their rank (0 up) in the mean of ``target``.

    Equal means are ordered by the group value itself.  The rank table has one
    row per group, which adaptive execution broadcasts when it is small, so a
    group holding most rows does not become one hot partition.
    """
    means = df.filter(F.col(cluster).isNotNull()).groupBy(cluster).agg(
        F.avg(target).alias("_mean"))
    order = F.col("_mean").asc_nulls_last() if ascending else F.col("_mean").desc_nulls_last()
    ranks = means.select(cluster, (F.row_number().over(
        Window.orderBy(order, F.col(cluster).asc())) - 1).cast("int").alias("_rank"))
    out = output or cluster
    joined = df.join(ranks, cluster)
    if out == cluster:
        return joined.drop(cluster).withColumnRenamed("_rank", cluster)
    return joined.withColumnRenamed("_rank", out)


def top_rows(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k report).

    Spark plans this as a take-ordered operator: each task keeps its own top
    ``n`` and only those rows are merged, so no task sorts the whole input.
    """
    return df.orderBy(*order).limit(n)


def running_totals(df: DataFrame, order: list[Column], position: str,
                   totals: dict[str, str] | None = None) -> DataFrame:
    """Number all rows from 1 in the given order, and add running sums along it.

    ``totals`` maps each new column to the column it sums.  Rows are dealt in order into ranges;
    each is numbered by itself and moved on by the sums of the ranges before it.  So no task holds
    all rows.  The order must leave no ties.
    """
    sums = {position: F.lit(1)} | {new: F.col(old) for new, old in (totals or {}).items()}
    # Kept, so that both uses see the same ranges.
    dealt = durable(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = (dealt.groupBy("_range").agg(*[F.sum(value).alias(f"_{new}") for new, value in sums.items()])
              .select("_range", *[F.sum(f"_{new}").over(before).alias(f"_{new}") for new in sums]))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return dealt.join(begins, "_range").withColumns({
        new: F.sum(value).over(inside) + F.coalesce(F.col(f"_{new}"), F.lit(0)) for new, value in sums.items()
    }).drop("_range", *[f"_{new}" for new in sums])
