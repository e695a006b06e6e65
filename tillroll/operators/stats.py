"""Statistical operators: histograms, exact and approximate quantiles,
grouped summaries and Pearson correlation matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import bin_start
from tillroll.session import durable


def histogram(df: DataFrame, column: str, width: float, below: float | None = None,
              integral: bool = True) -> DataFrame:
    """Counts per fixed-width bin ``[bin_start, bin_start + width)``; only non-empty bins.

    Values at or above ``below`` are left out when it is given.
    """
    rows = df.filter(F.col(column).isNotNull())
    if below is not None:
        rows = rows.filter(F.col(column) < F.lit(below))
    start = bin_start(column, width)
    start = start.cast("bigint") if integral else start.cast("double")
    return rows.groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("customers"))


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float],
                    group: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Exact quantiles (linear interpolation between order statistics) per group.

    For sorted values ``x0..x(n-1)``, quantile ``q`` lies between ranks ``floor(q*(n-1))`` and
    ``ceil(q*(n-1))``.  Values are counted per ``(group, value)`` and dealt in sorted order into
    ranges of about equal size, which cut large groups and join small ones.  Running sums over
    one row per group and range tell which range holds a rank, and only there are values ranked.
    So no task is given more than one range, however large a group is.

    ``ranges`` fixes their number; by default it follows the size of the data.  Returns the group
    columns and ``_q``, the quantiles in the order of ``qs``.
    """
    keys = list(group)
    counted = (df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
               .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_w")))
    dealt = counted.repartitionByRange(*([ranges] if ranges else []), *keys, "_v")
    # Kept, so that both uses see the same ranges.
    dealt = durable(dealt.withColumn("_range", F.spark_partition_id()))
    so_far, whole = Window.partitionBy(*keys).orderBy("_range"), Window.partitionBy(*keys)
    held = dealt.groupBy(*keys, "_range").agg(F.sum("_w").alias("_n")).withColumns({
        "_begin": F.sum("_n").over(so_far) - F.col("_n"), "_last": F.sum("_n").over(whole) - 1})
    position = [F.lit(float(q)) * F.col("_last") for q in qs]
    ranks = F.array(*[F.struct(F.lit(i).alias("qi"), pos.alias("pos"), rank(pos).alias("rank"))
                      for i, pos in enumerate(position) for rank in (F.floor, F.ceil)])
    held = held.select(*keys, "_range", "_begin", F.filter(ranks, lambda r: r["rank"].between(
        F.col("_begin"), F.col("_begin") + F.col("_n") - 1)).alias("_ranks")).filter(F.size("_ranks") > 0)
    running = Window.partitionBy(*keys, "_range").orderBy("_v")
    ranked = (dealt.join(held, [*keys, "_range"])
              .withColumn("_end", F.col("_begin") + F.sum("_w").over(running)))
    found = ranked.select(*keys, "_v", F.explode(F.filter("_ranks", lambda r: r["rank"].between(
        F.col("_end") - F.col("_w"), F.col("_end") - 1))).alias("r"))
    low, high = F.min("_v"), F.max("_v")
    per_q = found.groupBy(*keys, "r.qi").agg(
        (low + (high - low) * (F.max("r.pos") - F.min("r.rank"))).alias("q"))
    return per_q.groupBy(*keys).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("qi", "q"))), lambda x: x["q"]).alias("_q"))


def grouped_summary(df: DataFrame, group: str | Sequence[str], value: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of ``value`` per group.

    Moments come from one partially aggregated pass; quartiles from
    :func:`exact_quantiles`; the two small results are joined by group.
    """
    keys = [group] if isinstance(group, str) else list(group)
    v = F.col(value).cast("double")
    moments = df.groupBy(*keys).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    quarts = exact_quantiles(df, value, [0.25, 0.5, 0.75], keys)
    return moments.join(quarts, keys, "left").select(
        *keys, "count", "mean", "std", "min", F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def _pearson(a: str, b: str) -> Column:
    """Sample covariance over the product of sample deviations; null if either is 0."""
    ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
    sd = F.stddev_samp(ca) * F.stddev_samp(cb)
    if a == b:
        return F.when(sd > 0, F.lit(1.0))
    return F.when(sd > 0, F.try_divide(F.covar_samp(ca, cb), sd))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, in one aggregate.

    Null when either column is constant or there are fewer than two rows.
    Returned long: ``(feature_a, feature_b, corr)``.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(_pearson(a, b).alias(f"{i}_{cols.index(b)}"))
    row = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{min(i, j)}_{max(i, j)}"
            pairs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                  F.col(key).cast("double").alias("corr")))
    return row.select(F.explode(F.array(*pairs)).alias("x")).select("x.*")


def correlations_with(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Pearson correlation of each column with ``label``: ``(feature, corr)``."""
    row = df.agg(*[_pearson(c, label).alias(f"c{i}") for i, c in enumerate(columns)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"c{i}").cast("double").alias("corr"))
        for i, c in enumerate(columns)])).alias("x")).select("x.*")
