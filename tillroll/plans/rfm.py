"""Recency, frequency and monetary (RFM) features, tiers, scores and segments.

All three features come from one ``groupBy(customer)`` over the lines: a
single shuffle whose map side pre-aggregates, so a customer holding a large
share of all lines sends one partial row per map task.  The recency anchor
is a one-row aggregate of that customer table joined back as a broadcast --
its size is one row by construction.

Tiers are 1-D k-means clusterings (``tillroll.operators.kmeans``) of each
feature, fitted in shared passes over the distinct feature values; the tier
of a customer is then a projection with literal midpoints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (HOME_MARKET, in_window, is_market, line_revenue,
                                        segment_label, whole_days, ts_value)
from tillroll.operators.kmeans import Clustering, elbow, fit_kmeans_1d
from tillroll.operators.ranking import top_rows
from tillroll.operators.stats import grouped_summary, histogram
from tillroll.session import durable

RFM_FEATURES = ("recency", "frequency", "revenue")
# Tier order: recency tiers descend (3 = most recent), the others ascend.
TIER_ASCENDING = {"recency": False, "frequency": True, "revenue": True}
TIERS_PER_FEATURE = 4
SEGMENT_CUTS = (2, 4)


def customer_lines(lines: DataFrame, market: str | None = HOME_MARKET,
                   start: str | None = None, end: str | None = None) -> DataFrame:
    """Lines of known customers in one market (all markets if None) and time window."""
    cond = F.col("customer_id").isNotNull()
    if market is not None:
        cond = cond & is_market(market)
    if start is not None:
        cond = cond & in_window("invoice_ts", start, end)
    return lines.filter(cond)


def with_recency(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``recency``: whole days from last purchase to the latest one (per ``by``).

    The customer table is materialised first, so the anchor aggregate reads
    that small table instead of scanning the lines a second time.  A single
    anchor comes back as one value and enters the plan as a literal.
    """
    customers = durable(customers)
    if by:
        anchors = customers.groupBy(*by).agg(F.max("last_purchase_ts").alias("_anchor"))
        joined = customers.join(anchors, list(by))
    else:
        anchor = customers.agg(F.max("last_purchase_ts")).first()[0]
        joined = customers.withColumn("_anchor", ts_value(anchor))
    return joined.withColumn("recency", whole_days("last_purchase_ts", "_anchor")).drop("_anchor")


def customer_aggregate(lines: DataFrame, market: str | None = HOME_MARKET,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Last purchase, line count and net revenue per customer, in one aggregate."""
    return customer_lines(lines, market, start, end).groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(line_revenue()).alias("revenue"))


def rfm_features(lines: DataFrame, market: str | None = HOME_MARKET,
                 start: str | None = None, end: str | None = None) -> DataFrame:
    """One row per customer: last purchase, recency, frequency (lines) and net revenue."""
    customers = customer_aggregate(lines, market, start, end)
    return with_recency(customers).select(
        "customer_id", "last_purchase_ts", "recency", "frequency", "revenue")


def customer_recency(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    customers = customer_lines(lines, market).groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase_ts"))
    return with_recency(customers).select("customer_id", "last_purchase_ts", "recency")


def customer_frequency(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    return customer_lines(lines, market).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"))


def customer_monetary(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    return customer_lines(lines, market).groupBy("customer_id").agg(
        F.sum(line_revenue()).alias("revenue"))


def rfm_by_market(lines: DataFrame) -> DataFrame:
    """RFM per (market, customer), each market anchored at its own latest purchase.

    The per-market anchor table has one row per market; it is broadcast after a
    size check, so a market holding most customers is not one hot partition.
    """
    customers = customer_lines(lines, None).groupBy("country", "customer_id").agg(
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(line_revenue()).alias("revenue"))
    return with_recency(customers, ["country"]).select(
        "country", "customer_id", "recency", "frequency", "revenue")


def recency_histogram(features: DataFrame, width: int = 10) -> DataFrame:
    return histogram(features, "recency", width)


def frequency_histogram(features: DataFrame, width: int = 10, below: int = 1000) -> DataFrame:
    return histogram(features, "frequency", width, below)


def monetary_histogram(features: DataFrame, width: float = 100.0,
                       below: float = 10000.0) -> DataFrame:
    return histogram(features, "revenue", width, below, integral=False)


def fit_rfm_tiers(features: DataFrame, k: int = TIERS_PER_FEATURE,
                  max_iter: int = 300) -> dict[str, Clustering]:
    """Fit one k-means clustering per RFM feature, all in the same passes."""
    fits = fit_kmeans_1d(features, [(f, k) for f in RFM_FEATURES], max_iter)
    return {c.feature: c for c in fits}


def tier_column(fit: Clustering, column: str, ascending: bool) -> F.Column:
    """Tier of ``column``: cluster rank by centre, ascending or descending."""
    cluster = fit.assign(column)
    if ascending:
        return cluster
    return (F.lit(len(fit.centres) - 1) - cluster).cast("int")


def assign_rfm_tiers(features: DataFrame, fits: dict[str, Clustering],
                     cuts: Sequence[int] = SEGMENT_CUTS) -> DataFrame:
    """Add the three tiers, the 0-9 overall score and the value segment."""
    tiers = {f"{f}_cluster": tier_column(fits[f], f, TIER_ASCENDING[f]) for f in RFM_FEATURES}
    scored = features.withColumns(tiers)
    score = (F.col("recency_cluster") + F.col("frequency_cluster")
             + F.col("revenue_cluster")).cast("int")
    return scored.withColumn("overall_score", score).withColumn(
        "segment", segment_label("overall_score", cuts))


def tier_stage(fits: dict[str, Clustering], cuts: Sequence[int] = SEGMENT_CUTS) -> SQLTransformer:
    """The fitted tiers as a pipeline stage, to be saved with the model that learned from them.

    Adds the three tiers, the overall score and the segment indicators to a feature table, as
    :func:`assign_rfm_tiers` and one-hot encoding do.
    """
    def tier(feature: str) -> str:
        above = "".join(f" + IF({feature} > {float(b)!r}D, 1, 0)" for b in fits[feature].boundaries)
        top = len(fits[feature].centres) - 1
        place = f"0{above}" if TIER_ASCENDING[feature] else f"{top} - (0{above})"
        return f"IF({feature} IS NULL, NULL, CAST({place} AS INT)) AS {feature}_cluster"

    score = " + ".join(f"{f}_cluster" for f in RFM_FEATURES)
    low, mid = cuts
    return SQLTransformer(statement=f"""
        SELECT *, IF(overall_score > {mid}, 1, 0) AS segment_high,
               IF(overall_score <= {low}, 1, 0) AS segment_low,
               IF(overall_score > {low} AND overall_score <= {mid}, 1, 0) AS segment_mid
        FROM (SELECT *, {score} AS overall_score
              FROM (SELECT *, {", ".join(map(tier, RFM_FEATURES))} FROM __THIS__))""")


def current_window(lines: DataFrame, months: int, market: str = HOME_MARKET) -> tuple[str, str]:
    """The last ``months`` calendar months up to the market's latest purchase day (as dates).

    The second date is the day after that day and not part of the window.
    """
    end = F.date_add(F.to_date(F.max("invoice_ts")), 1)
    return tuple(customer_lines(lines, market).agg(
        F.add_months(end, -months).cast("string"), end.cast("string")).first())


def segment_customers(features: DataFrame, k: int = TIERS_PER_FEATURE,
                      cuts: Sequence[int] = SEGMENT_CUTS, max_iter: int = 300) -> DataFrame:
    """Tiers, score and segment for a customer feature table."""
    return assign_rfm_tiers(features, fit_rfm_tiers(features, k, max_iter), cuts)


def customer_segmentation(features: DataFrame, k: int = TIERS_PER_FEATURE,
                          cuts: Sequence[int] = SEGMENT_CUTS, max_iter: int = 300) -> DataFrame:
    return segment_customers(features, k, cuts, max_iter).select(
        "customer_id", "recency", "frequency", "revenue", "recency_cluster",
        "frequency_cluster", "revenue_cluster", "overall_score", "segment")


def rfm_tiers(features: DataFrame, k: int = TIERS_PER_FEATURE, max_iter: int = 300) -> DataFrame:
    fits = fit_rfm_tiers(features, k, max_iter)
    return features.select("customer_id", *[
        tier_column(fits[f], f, TIER_ASCENDING[f]).alias(f"{f}_cluster") for f in RFM_FEATURES])


def fit_tiers_and_elbow(features: DataFrame, k: int = TIERS_PER_FEATURE,
                        ks: Sequence[int] = range(1, 10),
                        max_iter: int = 300) -> tuple[dict[str, Clustering], list[Clustering]]:
    """The RFM tier fits and the recency elbow sweep, solved in the same passes.

    The elbow's clustering for ``k`` is the recency tier fit itself (the
    method is deterministic), so it is not fitted twice.
    """
    problems = [("recency", kk) for kk in ks] + [(f, k) for f in RFM_FEATURES
                                                  if f != "recency" or k not in ks]
    fits = fit_kmeans_1d(features, problems, max_iter)
    sweep = fits[:len(ks)]
    tiers = {c.feature: c for c in fits[len(ks):]}
    tiers.setdefault("recency", next(c for c in sweep if c.k == k) if k in ks else None)
    return tiers, sweep


def elbow_table(spark, fits: Sequence[Clustering]) -> DataFrame:
    """One row per (k, cluster): centre, size and squared error."""
    rows = [(c.k, i, float(c.centres[i]), int(c.sizes[i]), float(c.sse[i]))
            for c in fits for i in range(len(c.centres))]
    return spark.createDataFrame(rows, "k int, cluster int, centre double, size bigint, sse double")


def recency_elbow(features: DataFrame, ks: Sequence[int] = range(1, 10),
                  max_iter: int = 300) -> DataFrame:
    """Elbow curve data: a clustering of recency for each k with its squared error.

    Only the fitted centres (at most ``sum(ks)`` numbers) come back to the
    Spark driver; they form the small result table.
    """
    return elbow_table(features.sparkSession, elbow(features, "recency", ks, max_iter))


def tier_profiles(segments: DataFrame, features: Sequence[str] = RFM_FEATURES) -> DataFrame:
    """Summary statistics of each feature per its tier: one row per (feature, cluster).

    The features are stacked into one long ``(feature, cluster, value)`` table,
    so all of them are summarised in the same passes.
    """
    long = segments.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}_cluster").cast("int").alias("cluster"),
                 F.col(f).cast("double").alias("value"))
        for f in features])).alias("x")).select("x.*")
    return grouped_summary(long, ["feature", "cluster"], "value").select(
        "feature", "cluster", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def score_profile(segments: DataFrame) -> DataFrame:
    """Mean recency, frequency, revenue and customer count per overall score."""
    return segments.groupBy("overall_score").agg(
        F.avg("recency").alias("mean_recency"), F.avg("frequency").alias("mean_frequency"),
        F.avg("revenue").alias("mean_revenue"), F.count(F.lit(1)).alias("customers"))


# The same queries in SQL (DuckDB dialect) over ``invoice_lines``, used by the tests as oracles.
RFM_FEATURES_SQL = """
WITH c AS (
  SELECT customer_id, MAX(invoice_ts) AS last_purchase_ts, COUNT(*) AS frequency,
         SUM(quantity * unit_price) AS revenue
  FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL
  GROUP BY 1)
SELECT customer_id, last_purchase_ts,
       CAST((epoch_us((SELECT MAX(last_purchase_ts) FROM c)) - epoch_us(last_purchase_ts))
            // 86400000000 AS BIGINT) AS recency,
       frequency, revenue
FROM c
"""

CUSTOMER_RECENCY_SQL = """
WITH c AS (
  SELECT customer_id, MAX(invoice_ts) AS last_purchase_ts
  FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL
  GROUP BY 1)
SELECT customer_id, last_purchase_ts,
       CAST((epoch_us((SELECT MAX(last_purchase_ts) FROM c)) - epoch_us(last_purchase_ts))
            // 86400000000 AS BIGINT) AS recency
FROM c
"""

CUSTOMER_FREQUENCY_SQL = """
SELECT customer_id, COUNT(*) AS frequency
FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL GROUP BY 1
"""

CUSTOMER_MONETARY_SQL = """
SELECT customer_id, SUM(quantity * unit_price) AS revenue
FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL GROUP BY 1
"""

RFM_BY_MARKET_SQL = """
WITH c AS (
  SELECT country, customer_id, MAX(invoice_ts) AS last_ts, COUNT(*) AS frequency,
         SUM(quantity * unit_price) AS revenue
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT country, customer_id,
       CAST((epoch_us(MAX(last_ts) OVER (PARTITION BY country)) - epoch_us(last_ts))
            // 86400000000 AS BIGINT) AS recency,
       frequency, revenue
FROM c
"""

RECENCY_HISTOGRAM_SQL = """
WITH c AS (
  SELECT customer_id, MAX(invoice_ts) AS last_ts
  FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT (epoch_us((SELECT MAX(last_ts) FROM c)) - epoch_us(last_ts)) // 86400000000 AS recency
  FROM c)
SELECT CAST(10 * (recency // 10) AS BIGINT) AS bin_start, COUNT(*) AS customers FROM r GROUP BY 1
"""

FREQUENCY_HISTOGRAM_SQL = """
WITH c AS (
  SELECT customer_id, COUNT(*) AS frequency
  FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(10 * (frequency // 10) AS BIGINT) AS bin_start, COUNT(*) AS customers
FROM c WHERE frequency < 1000 GROUP BY 1
"""

MONETARY_HISTOGRAM_SQL = """
WITH c AS (
  SELECT customer_id, SUM(quantity * unit_price) AS revenue
  FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(100 * floor(revenue / 100) AS DOUBLE) AS bin_start, COUNT(*) AS customers
FROM c WHERE revenue < 10000 GROUP BY 1
"""


def top_customers(features: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest net revenue; ties go to the lower id."""
    return top_rows(features, [F.col("revenue").desc(), F.col("customer_id").asc()], n).select(
        "customer_id", "revenue", "frequency", "recency", "last_purchase_ts")


TOP_CUSTOMERS_SQL = """
WITH c AS (
  SELECT customer_id, MAX(invoice_ts) AS last_purchase_ts, COUNT(*) AS frequency,
         SUM(quantity * unit_price) AS revenue
  FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL
  GROUP BY 1)
SELECT customer_id, revenue, frequency,
       CAST((epoch_us((SELECT MAX(last_purchase_ts) FROM c)) - epoch_us(last_purchase_ts))
            // 86400000000 AS BIGINT) AS recency,
       last_purchase_ts
FROM c ORDER BY revenue DESC, customer_id LIMIT 10
"""
