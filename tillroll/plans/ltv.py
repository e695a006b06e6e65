"""Lifetime value: what will a customer be worth over the next six months?

Features come from a three-month history window and the target
(``future_revenue``) from the six-month horizon that follows.  Both come
out of one conditional aggregate per customer over the two windows, so the
lines are scanned and shuffled once; the horizon only ever feeds the
``future_revenue`` column.  Customers at or above the 99th percentile of
future revenue are trimmed before the three value tiers are fitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (HOME_MARKET, in_window, is_market, line_revenue,
                                        ts_literal, year_month)
from tillroll.operators.kmeans import Clustering, fit_kmeans_1d
from tillroll.operators.models import HoldoutResult, holdout_fit, predict
from tillroll.operators.stats import (correlation_matrix, correlations_with, exact_quantiles,
                                     grouped_summary, histogram)
from tillroll.plans import rfm
from tillroll.plans.next_purchase import segment_indicators, spanning_window

HISTORY = ("2011-03-01", "2011-06-01")
HORIZON = ("2011-06-01", "2011-12-01")
TRIM_QUANTILE = 0.99
LTV_TIERS = 3
SEGMENT_CAP = 30000.0
TEST_SIZE = 0.05
SPLIT_SEED = 56
MODEL_COLUMNS = ["customer_id", "recency", "recency_cluster", "frequency", "frequency_cluster",
                 "revenue", "revenue_cluster", "overall_score", "future_revenue",
                 "segment_high", "segment_low", "segment_mid"]
CORRELATION_FEATURES = ["recency", "frequency", "revenue", "future_revenue"]


def future_revenue(lines: DataFrame, horizon: Sequence[str] = HORIZON,
                   market: str = HOME_MARKET) -> DataFrame:
    """Net revenue per known home-market customer inside the horizon."""
    return (lines.filter(is_market(market) & F.col("customer_id").isNotNull()
                         & in_window("invoice_ts", *horizon))
            .groupBy("customer_id").agg(F.sum(line_revenue()).alias("future_revenue")))


def ltv_base(lines: DataFrame, history: Sequence[str] = HISTORY,
             horizon: Sequence[str] = HORIZON, market: str = HOME_MARKET) -> DataFrame:
    """History RFM and horizon revenue (0 if none) for every history customer.

    One aggregate over both windows; recency is anchored at the latest history
    purchase.  The result is materialised, as every LTV step reads it.
    """
    ts = F.col("invoice_ts")
    in_hist = in_window(ts, *history)
    in_hor = in_window(ts, *horizon)
    rev = line_revenue()
    per = (lines.filter(is_market(market) & F.col("customer_id").isNotNull()
                        & spanning_window(ts, history, horizon) & (in_hist | in_hor))
           .groupBy("customer_id").agg(
               F.max(F.when(in_hist, ts)).alias("last_purchase_ts"),
               F.count(F.when(in_hist, F.lit(1))).alias("frequency"),
               F.sum(F.when(in_hist, rev)).alias("revenue"),
               F.coalesce(F.sum(F.when(in_hor, rev)), F.lit(0.0)).alias("future_revenue")))
    customers = rfm.with_recency(per.filter(F.col("last_purchase_ts").isNotNull()))
    return customers.select("customer_id", "last_purchase_ts", "recency", "frequency",
                            "revenue", "future_revenue")


def ltv_by_cohort(lines: DataFrame, history: Sequence[str] = HISTORY,
                  horizon: Sequence[str] = HORIZON, market: str = HOME_MARKET) -> DataFrame:
    """Future revenue of history customers by the month of their first purchase.

    A customer's cohort is the month of their first home-market purchase
    before the horizon.  Per cohort: history customers, those who bought again
    in the horizon, and the total and mean horizon revenue (0 for customers
    who did not return).  One conditional aggregate per customer, then a small
    aggregate per cohort month.
    """
    ts = F.col("invoice_ts")
    before = ts < ts_literal(horizon[0])
    in_hist = in_window(ts, *history)
    in_hor = in_window(ts, *horizon)
    per = (lines.filter(is_market(market) & F.col("customer_id").isNotNull()
                        & (ts < ts_literal(horizon[1])))
           .groupBy("customer_id").agg(
               F.min(F.when(before, ts)).alias("first_ts"),
               F.count(F.when(in_hist, 1)).alias("history_lines"),
               F.count(F.when(in_hor, 1)).alias("horizon_lines"),
               F.coalesce(F.sum(F.when(in_hor, line_revenue())), F.lit(0.0)).alias("future_revenue")))
    return (per.filter(F.col("history_lines") > 0)
            .groupBy(year_month("first_ts").alias("cohort_month")).agg(
                F.count(F.lit(1)).alias("customers"),
                F.count(F.when(F.col("horizon_lines") > 0, 1)).alias("returning_customers"),
                F.sum("future_revenue").alias("future_revenue"),
                F.avg("future_revenue").alias("mean_future_revenue")))


def future_revenue_histogram(base: DataFrame, width: float = 100.0,
                             below: float = 10000.0) -> DataFrame:
    return histogram(base, "future_revenue", width, below, integral=False)


def ltv_dataset(base: DataFrame, fits: dict[str, Clustering] | None = None) -> DataFrame:
    """History features with RFM tiers (fitted here unless given), score, segment, future revenue."""
    seg = rfm.assign_rfm_tiers(base, fits or rfm.fit_rfm_tiers(base))
    return seg.select("customer_id", "recency", "frequency", "revenue", "recency_cluster",
                      "frequency_cluster", "revenue_cluster", "overall_score", "segment",
                      "future_revenue")


def ltv_by_segment(dataset: DataFrame, cap: float = SEGMENT_CAP) -> DataFrame:
    return dataset.filter(F.col("future_revenue") < cap).select(
        "customer_id", "segment", "overall_score", "future_revenue")


def trim_outliers(df: DataFrame, column: str = "future_revenue",
                  q: float = TRIM_QUANTILE) -> DataFrame:
    """Rows strictly below the exact ``q`` quantile (linear interpolation) of ``column``.

    The quantile comes back as one value and filters as a literal.  If every
    value is equal, no row remains.
    """
    row = exact_quantiles(df, column, [q]).first()
    cut = row["_q"][0] if row is not None and row["_q"] else None
    return df.filter(F.col(column) < F.lit(cut).cast("double"))


def approx_future_revenue_p99(base: DataFrame, q: float = TRIM_QUANTILE,
                              accuracy: int = 10_000) -> DataFrame:
    """Sketch-based ``q`` quantile, the exact customer count and how many fall below it."""
    est = base.agg(F.count(F.lit(1)).alias("customers"),
                   F.percentile_approx("future_revenue", q, accuracy).alias("p99_est")).first()
    p99 = F.lit(est.p99_est).cast("double")
    return base.agg(
        F.lit(est.customers).cast("bigint").alias("customers"), p99.alias("p99_est"),
        F.count(F.when(F.col("future_revenue") < p99, 1)).alias("kept"))


def fit_ltv_tiers(trimmed: DataFrame, k: int = LTV_TIERS, max_iter: int = 300) -> Clustering:
    (fit,) = fit_kmeans_1d(trimmed, [("future_revenue", k)], max_iter)
    return fit


def ltv_tiers(trimmed: DataFrame, k: int = LTV_TIERS, max_iter: int = 300) -> DataFrame:
    """Ascending k-means tiers of future revenue over the trimmed customers."""
    fit = fit_ltv_tiers(trimmed, k, max_iter)
    return trimmed.withColumn("ltv_cluster", fit.assign("future_revenue"))


def ltv_tier_summary(tiered: DataFrame) -> DataFrame:
    return grouped_summary(tiered, "ltv_cluster", "future_revenue")


def ltv_feature_correlations(trimmed: DataFrame) -> DataFrame:
    return correlation_matrix(trimmed, CORRELATION_FEATURES)


def model_table(dataset: DataFrame, max_iter: int = 300) -> DataFrame:
    """Trimmed, tiered LTV table with segment indicators: the model's input."""
    tiered = ltv_tiers(trim_outliers(dataset), max_iter=max_iter)
    return segment_indicators(tiered).select(*MODEL_COLUMNS, "ltv_cluster")


def label_correlations(table: DataFrame, label: str = "ltv_cluster") -> DataFrame:
    """Correlation of each model column with the tier, ranked strongest first."""
    cors = correlations_with(table, MODEL_COLUMNS + [label], label)
    rank = F.row_number().over(Window.orderBy(F.col("corr").desc_nulls_last(), F.col("feature")))
    return cors.withColumn("rank", rank.cast("int"))


# The same queries in SQL (DuckDB dialect) over ``invoice_lines``, used by the tests as oracles.
_HOME = "country = 'United Kingdom' AND customer_id IS NOT NULL"

FUTURE_REVENUE_SQL = f"""
SELECT customer_id, SUM(quantity * unit_price) AS future_revenue FROM invoice_lines
WHERE {_HOME} AND invoice_ts >= '2011-06-01' AND invoice_ts < '2011-12-01' GROUP BY 1
"""

_BASE_SQL = f"""
SELECT h.customer_id, COALESCE(f.future_revenue, 0) AS future_revenue
FROM (SELECT DISTINCT customer_id FROM invoice_lines
      WHERE {_HOME} AND invoice_ts >= '2011-03-01' AND invoice_ts < '2011-06-01') h
LEFT JOIN ({FUTURE_REVENUE_SQL}) f USING (customer_id)
"""

FUTURE_REVENUE_HISTOGRAM_SQL = f"""
SELECT CAST(100 * floor(future_revenue / 100) AS DOUBLE) AS bin_start, COUNT(*) AS customers
FROM ({_BASE_SQL}) WHERE future_revenue < 10000 GROUP BY 1
"""

TRIM_OUTLIERS_SQL = f"""
WITH b AS ({_BASE_SQL})
SELECT customer_id, future_revenue FROM b
WHERE future_revenue < (SELECT QUANTILE_CONT(future_revenue, 0.99) FROM b)
"""

LTV_FEATURE_CORRELATIONS_SQL = f"""
WITH t AS ({TRIM_OUTLIERS_SQL}),
h AS (
  SELECT customer_id, MAX(invoice_ts) AS last_ts, COUNT(*) AS frequency,
         SUM(quantity * unit_price) AS revenue
  FROM invoice_lines
  WHERE {_HOME} AND invoice_ts >= '2011-03-01' AND invoice_ts < '2011-06-01' GROUP BY 1),
x AS (
  SELECT CAST((epoch_us((SELECT MAX(last_ts) FROM h)) - epoch_us(last_ts)) // 86400000000 AS DOUBLE)
           AS recency,
         CAST(frequency AS DOUBLE) AS frequency, revenue, t.future_revenue
  FROM h JOIN t USING (customer_id)),
p AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, a.v AS va, b.v AS vb
  FROM (SELECT *, ROW_NUMBER() OVER () AS rid FROM x) r
  CROSS JOIN LATERAL (VALUES ('recency', r.recency), ('frequency', r.frequency),
                             ('revenue', r.revenue), ('future_revenue', r.future_revenue)) a(feature, v)
  CROSS JOIN LATERAL (VALUES ('recency', r.recency), ('frequency', r.frequency),
                             ('revenue', r.revenue), ('future_revenue', r.future_revenue)) b(feature, v))
SELECT feature_a, feature_b,
       CASE WHEN STDDEV_SAMP(va) > 0 AND STDDEV_SAMP(vb) > 0
            THEN CASE WHEN feature_a = feature_b THEN 1.0
                      ELSE COVAR_SAMP(va, vb) / (STDDEV_SAMP(va) * STDDEV_SAMP(vb)) END
       END AS corr
FROM p GROUP BY 1, 2
"""

# Model inputs: every model column except the target itself.
PREDICTORS = [c for c in MODEL_COLUMNS if c != "future_revenue"]


def lifetime_value_prediction(table: DataFrame, test_size: float = TEST_SIZE,
                              seed: int = SPLIT_SEED, max_iter: int = 20) -> HoldoutResult:
    """Boosted trees (depth 5, rate 0.1) predicting the value tier from history features.

    ``table`` is :func:`model_table`'s output.  The model never sees
    ``future_revenue``.
    """
    return holdout_fit(table, "customer_id", PREDICTORS, "ltv_cluster", "predicted_cluster",
                       test_size, seed, max_depth=5, step_size=0.1, max_iter=max_iter)


def score_current_customers(lines: DataFrame, model: PipelineModel, months: int = 3) -> DataFrame:
    """Predicted value tier of today's customers, best tier first.

    Features cover the latest ``months`` months.  ``model`` brings the tiers that it was trained
    with.  ``priority`` is 1 for the top predicted tier.
    """
    start, end = rfm.current_window(lines, months)
    scored = predict(model, rfm.rfm_features(lines, HOME_MARKET, start, end), "predicted_cluster")
    return scored.select(
        "customer_id", "recency", "frequency", "revenue", "overall_score",
        F.lit(start).cast("date").alias("window_start"),
        F.date_sub(F.lit(end).cast("date"), 1).alias("window_end"),
        "predicted_cluster",
        (F.lit(LTV_TIERS) - F.col("predicted_cluster")).alias("priority"),
    ).orderBy(F.col("predicted_cluster").desc(), F.col("revenue").desc(), "customer_id")


LTV_BY_COHORT_SQL = f"""
WITH c AS (
  SELECT customer_id,
         MIN(invoice_ts) FILTER (WHERE invoice_ts < '2011-06-01') AS first_ts,
         COUNT(*) FILTER (WHERE invoice_ts >= '2011-03-01' AND invoice_ts < '2011-06-01') AS h,
         COUNT(*) FILTER (WHERE invoice_ts >= '2011-06-01' AND invoice_ts < '2011-12-01') AS f,
         COALESCE(SUM(quantity * unit_price) FILTER (WHERE invoice_ts >= '2011-06-01'
                                                     AND invoice_ts < '2011-12-01'), 0) AS fr
  FROM invoice_lines WHERE {_HOME} AND invoice_ts < '2011-12-01' GROUP BY 1)
SELECT CAST(year(first_ts) * 100 + month(first_ts) AS INTEGER) AS cohort_month,
       COUNT(*) AS customers, COUNT(*) FILTER (WHERE f > 0) AS returning_customers,
       SUM(fr) AS future_revenue, AVG(fr) AS mean_future_revenue
FROM c WHERE h > 0 GROUP BY 1
"""
