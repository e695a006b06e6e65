"""Next-purchase analysis: when will a customer buy again?

The target is the gap from a customer's last purchase in a history window
to their first purchase in the following horizon, computed by one
conditional aggregate per customer over both windows.  Cadence features
come from distinct purchase days per customer and ``lag`` windows
partitioned by customer; a customer contributes at most one row per
calendar day, so even the busiest customer's window partition is bounded by
the number of days in the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (HIGH_VALUE, HOME_MARKET, LOW_VALUE, MID_VALUE,
                                        gap_class, in_window, is_market, line_revenue, whole_days)
from tillroll.operators.encoding import one_hot
from tillroll.operators.evaluation import accuracy, classification_report
from tillroll.operators.kmeans import Clustering
from tillroll.operators.models import HoldoutResult, fit_classifier, holdout_fit, predict
from tillroll.operators.split import train_test_split
from tillroll.plans import rfm
from tillroll.session import durable

HISTORY = ("2011-03-01", "2011-09-01")
HORIZON = ("2011-09-01", "2011-12-01")
# History and horizon of the period before, to train a model that is tested on the ones above.
TRAINING_WINDOWS = (("2010-12-01", "2011-06-01"), ("2011-06-01", "2011-09-01"))
CLASS_CUTS = (20, 50)
NOT_RETURNED_DAYS = 999
TEST_SIZE = 0.2
SPLIT_SEED = 44
FEATURE_COLUMNS = ["customer_id", "recency", "recency_cluster", "frequency", "frequency_cluster",
                   "revenue", "revenue_cluster", "overall_score", "segment_high", "segment_low",
                   "segment_mid", "day_diff", "day_diff2", "day_diff3", "day_diff_mean",
                   "day_diff_std"]


def spanning_window(ts: F.Column, *windows: Sequence[str]) -> F.Column:
    """One range from the earliest start to the latest end of ``windows``.

    A plain range reaches the Parquet scan as two pushed comparisons, which
    skip row groups by their min/max statistics.
    """
    return in_window(ts, min(w[0] for w in windows), max(w[1] for w in windows))


def _home(lines: DataFrame, market: str) -> DataFrame:
    return lines.filter(is_market(market) & F.col("customer_id").isNotNull())


def next_purchase_days(lines: DataFrame, history: Sequence[str] = HISTORY,
                       horizon: Sequence[str] = HORIZON, market: str = HOME_MARKET,
                       not_returned: int = NOT_RETURNED_DAYS) -> DataFrame:
    """Whole days from the last history purchase to the first horizon purchase, or 999."""
    ts = F.col("invoice_ts")
    in_hist = in_window(ts, *history)
    in_hor = in_window(ts, *horizon)
    scoped = _home(lines, market).filter(spanning_window(ts, history, horizon) & (in_hist | in_hor))
    per_customer = scoped.groupBy("customer_id").agg(
        F.max(F.when(in_hist, ts)).alias("last_purchase_ts"),
        F.min(F.when(in_hor, ts)).alias("next_purchase_ts"))
    returned = F.col("next_purchase_ts").isNotNull()
    return per_customer.filter(F.col("last_purchase_ts").isNotNull()).select(
        "customer_id", "last_purchase_ts", "next_purchase_ts", returned.alias("returned"),
        F.when(returned, whole_days("last_purchase_ts", "next_purchase_ts"))
        .otherwise(F.lit(not_returned)).cast("bigint").alias("next_purchase_days"))


def next_purchase_class(days: DataFrame, cuts: Sequence[int] = CLASS_CUTS) -> DataFrame:
    """2 if back within ``cuts[0]`` days, 1 within ``cuts[1]``, else (or never) 0."""
    return days.select("customer_id", "next_purchase_days",
                       gap_class("next_purchase_days", cuts, F.col("returned"))
                       .alias("next_purchase_class"))


def purchase_day_lags(lines: DataFrame, history: Sequence[str] = HISTORY,
                      market: str = HOME_MARKET) -> DataFrame:
    """Per (customer, purchase day): the three previous purchase days and days back to each."""
    days = (_home(lines, market).filter(in_window("invoice_ts", *history))
            .select("customer_id", F.to_date("invoice_ts").alias("purchase_day")).distinct())
    w = Window.partitionBy("customer_id").orderBy("purchase_day")
    lagged = days.select(
        "customer_id", "purchase_day",
        *[F.lag("purchase_day", i).over(w).alias(name)
          for i, name in [(1, "prev_day"), (2, "prev2_day"), (3, "prev3_day")]])
    return lagged.withColumns({
        "day_diff": F.datediff("purchase_day", "prev_day"),
        "day_diff2": F.datediff("purchase_day", "prev2_day"),
        "day_diff3": F.datediff("purchase_day", "prev3_day"),
    })


def purchase_gap_stats(lags: DataFrame) -> DataFrame:
    """Purchase days, mean and sample deviation of consecutive gaps per customer."""
    return lags.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.avg("day_diff").alias("day_diff_mean"),
        F.stddev_samp("day_diff").alias("day_diff_std"))


def purchase_cadence(lags: DataFrame, min_days: int = 4) -> DataFrame:
    """Latest day distances and gap statistics, for customers with ``min_days`` purchase days."""
    latest = F.max_by(F.struct("day_diff", "day_diff2", "day_diff3"), F.col("purchase_day"))
    per = lags.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"), latest.alias("last"),
        F.avg("day_diff").alias("day_diff_mean"),
        F.stddev_samp("day_diff").alias("day_diff_std"))
    return per.filter(F.col("purchase_days") >= min_days).select(
        "customer_id", "last.day_diff", "last.day_diff2", "last.day_diff3",
        "day_diff_mean", "day_diff_std")


def history_features(lines: DataFrame, history: Sequence[str] = HISTORY,
                     market: str = HOME_MARKET) -> DataFrame:
    """RFM over the history window, anchored at the latest history purchase."""
    return rfm.rfm_features(lines, market, history[0], history[1])


def segment_indicators(segments: DataFrame) -> DataFrame:
    return one_hot(segments, "segment", [HIGH_VALUE, LOW_VALUE, MID_VALUE],
                   ["segment_high", "segment_low", "segment_mid"])


def next_purchase_dataset(features: DataFrame, cadence: DataFrame, classes: DataFrame,
                          fits: dict[str, Clustering] | None = None) -> DataFrame:
    """RFM tiers fitted on every history customer, then cadence and the class label.

    Tiers are fitted, unless given, before customers with few purchase days are
    dropped by the inner join with the cadence table.
    """
    fits = fits or rfm.fit_rfm_tiers(features)
    segments = segment_indicators(rfm.assign_rfm_tiers(features, fits))
    return (segments.join(cadence, "customer_id").join(classes, "customer_id")
            .select(*FEATURE_COLUMNS, "next_purchase_days", "next_purchase_class"))


def customer_split(days: DataFrame, test_size: float = TEST_SIZE,
                   seed: int = SPLIT_SEED) -> DataFrame:
    return train_test_split(days.select("customer_id"), "customer_id", test_size, seed)


def baseline_predictions(cadence: DataFrame, classes: DataFrame,
                         cuts: Sequence[int] = CLASS_CUTS) -> DataFrame:
    """Rule baseline: predict the class of the customer's latest gap."""
    return cadence.join(classes, "customer_id").select(
        "customer_id", F.col("next_purchase_class").alias("actual"),
        gap_class("day_diff", cuts).alias("predicted"))


def baseline_accuracy(cadence: DataFrame, classes: DataFrame) -> DataFrame:
    return accuracy(baseline_predictions(cadence, classes), "actual", "predicted")


def baseline_report(cadence: DataFrame, classes: DataFrame) -> DataFrame:
    return classification_report(baseline_predictions(cadence, classes), "actual", "predicted")


def score_current_customers(lines: DataFrame, model: PipelineModel, months: int = 6) -> DataFrame:
    """When today's regular customers should buy again, by a fitted model.

    Features cover the latest ``months`` months; regular customers bought on at least four days
    of these.  ``model`` brings the tiers that it was trained with.
    """
    window = rfm.current_window(lines, months)
    cadence = purchase_cadence(purchase_day_lags(lines, window))
    table = history_features(lines, window).join(cadence, "customer_id")
    return predict(model, table, "predicted_class").select(
        "customer_id", "recency", "frequency", "revenue", "day_diff", "day_diff2", "day_diff3",
        "day_diff_mean", "day_diff_std", "predicted_class")


def customer_days(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    """One row per customer and purchase day: first and last purchase, lines and net revenue.

    Datasets for any window of whole days can be made from it without reading lines again.
    """
    return _home(lines, market).groupBy("customer_id", "country", F.to_date("invoice_ts")).agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("lines"), F.sum(line_revenue()).alias("revenue"))


def dataset_from_days(days: DataFrame, history: Sequence[str], horizon: Sequence[str]) -> DataFrame:
    """The next-purchase dataset of any two windows, from :func:`customer_days`."""
    customers = days.filter(in_window("last_ts", *history)).groupBy("customer_id").agg(
        F.max("last_ts").alias("last_purchase_ts"), F.sum("lines").alias("frequency"),
        F.sum("revenue").alias("revenue"))
    purchases = days.select("customer_id", "country", F.explode(F.array("first_ts", "last_ts"))
                            .alias("invoice_ts"))
    return next_purchase_dataset(rfm.with_recency(customers),
                                 purchase_cadence(purchase_day_lags(purchases, history)),
                                 next_purchase_class(next_purchase_days(purchases, history, horizon)))


def backtest(lines: DataFrame, trained_on: Sequence[Sequence[str]] = TRAINING_WINDOWS,
             tested_on: Sequence[Sequence[str]] = (HISTORY, HORIZON)) -> DataFrame:
    """Train on an earlier period and predict a later one, beside the rule baseline.

    Both arguments hold a history and a horizon.  Nothing after the tested history reaches a
    prediction.  The customer number is no feature, since new customers follow.
    """
    days = durable(customer_days(lines))
    features = [c for c in FEATURE_COLUMNS if c != "customer_id"]
    model = fit_classifier(durable(dataset_from_days(days, *trained_on)), features, "next_purchase_class")
    return predict(model, dataset_from_days(days, *tested_on), "predicted_class").select(
        "customer_id", "next_purchase_class", gap_class("day_diff", CLASS_CUTS).alias("baseline_class"),
        "predicted_class")


# The same queries in SQL (DuckDB dialect) over ``invoice_lines``, used by the tests as oracles.
_HOME = "country = 'United Kingdom' AND customer_id IS NOT NULL"

NEXT_PURCHASE_DAYS_SQL = f"""
WITH h AS (SELECT customer_id, MAX(invoice_ts) AS last_purchase_ts FROM invoice_lines
           WHERE {_HOME} AND invoice_ts >= '2011-03-01' AND invoice_ts < '2011-09-01' GROUP BY 1),
f AS (SELECT customer_id, MIN(invoice_ts) AS next_purchase_ts FROM invoice_lines
      WHERE {_HOME} AND invoice_ts >= '2011-09-01' AND invoice_ts < '2011-12-01' GROUP BY 1)
SELECT h.customer_id, last_purchase_ts, next_purchase_ts,
       next_purchase_ts IS NOT NULL AS returned,
       CAST(COALESCE((epoch_us(next_purchase_ts) - epoch_us(last_purchase_ts)) // 86400000000, 999)
            AS BIGINT) AS next_purchase_days
FROM h LEFT JOIN f USING (customer_id)
"""

NEXT_PURCHASE_CLASS_SQL = f"""
WITH d AS ({NEXT_PURCHASE_DAYS_SQL})
SELECT customer_id, next_purchase_days,
       CAST(CASE WHEN NOT returned THEN 0 WHEN next_purchase_days <= 20 THEN 2
                 WHEN next_purchase_days <= 50 THEN 1 ELSE 0 END AS INTEGER) AS next_purchase_class
FROM d
"""

PURCHASE_DAY_LAGS_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS purchase_day FROM invoice_lines
           WHERE {_HOME} AND invoice_ts >= '2011-03-01' AND invoice_ts < '2011-09-01'),
l AS (SELECT customer_id, purchase_day,
             LAG(purchase_day, 1) OVER w AS prev_day, LAG(purchase_day, 2) OVER w AS prev2_day,
             LAG(purchase_day, 3) OVER w AS prev3_day
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_day))
SELECT *, CAST(purchase_day - prev_day AS INTEGER) AS day_diff,
       CAST(purchase_day - prev2_day AS INTEGER) AS day_diff2,
       CAST(purchase_day - prev3_day AS INTEGER) AS day_diff3
FROM l
"""

PURCHASE_GAP_STATS_SQL = f"""
WITH l AS ({PURCHASE_DAY_LAGS_SQL})
SELECT customer_id, COUNT(*) AS purchase_days, AVG(day_diff) AS day_diff_mean,
       STDDEV_SAMP(day_diff) AS day_diff_std
FROM l GROUP BY 1
"""

PURCHASE_CADENCE_SQL = f"""
WITH l AS ({PURCHASE_DAY_LAGS_SQL}),
s AS (SELECT customer_id, COUNT(*) AS n, MAX(purchase_day) AS last_day,
             AVG(day_diff) AS day_diff_mean, STDDEV_SAMP(day_diff) AS day_diff_std
      FROM l GROUP BY 1)
SELECT l.customer_id, l.day_diff, l.day_diff2, l.day_diff3, s.day_diff_mean, s.day_diff_std
FROM l JOIN s ON l.customer_id = s.customer_id AND l.purchase_day = s.last_day
WHERE s.n >= 4
"""

BASELINE_PREDICTIONS_SQL = f"""
WITH c AS ({PURCHASE_CADENCE_SQL}), k AS ({NEXT_PURCHASE_CLASS_SQL})
SELECT k.next_purchase_class AS actual,
       CASE WHEN c.day_diff <= 20 THEN 2 WHEN c.day_diff <= 50 THEN 1 ELSE 0 END AS predicted
FROM c JOIN k USING (customer_id)
"""

BASELINE_NEXT_PURCHASE_ACCURACY_SQL = f"""
WITH p AS ({BASELINE_PREDICTIONS_SQL})
SELECT COUNT(*) AS customers, CAST(COALESCE(SUM(CAST(actual = predicted AS INTEGER)), 0) AS BIGINT) AS correct,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE SUM(CAST(actual = predicted AS INTEGER))::DOUBLE / COUNT(*) END AS accuracy
FROM p
"""

BASELINE_NEXT_PURCHASE_REPORT_SQL = f"""
WITH p AS ({BASELINE_PREDICTIONS_SQL}),
cls AS (SELECT actual AS c FROM p UNION SELECT predicted FROM p),
m AS (
  SELECT c, (SELECT COUNT(*) FROM p WHERE actual = c AND predicted = c) AS tp,
         (SELECT COUNT(*) FROM p WHERE predicted = c) AS np,
         (SELECT COUNT(*) FROM p WHERE actual = c) AS na
  FROM cls),
r AS (
  SELECT CAST(c AS VARCHAR) AS label,
         CASE WHEN np = 0 THEN 0 ELSE tp::DOUBLE / np END AS precision,
         CASE WHEN na = 0 THEN 0 ELSE tp::DOUBLE / na END AS recall, na AS support, tp
  FROM m),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r),
t AS (SELECT SUM(support) AS n, SUM(tp) AS tp FROM f)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'accuracy', tp::DOUBLE / n, tp::DOUBLE / n, tp::DOUBLE / n, CAST(n AS BIGINT) FROM t
UNION ALL
SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), CAST(SUM(support) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', SUM(precision * support) / SUM(support), SUM(recall * support) / SUM(support),
       SUM(f1 * support) / SUM(support), CAST(SUM(support) AS BIGINT) FROM f
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT customer_id,
       CASE WHEN ('0x' || substr(md5('44:' || CAST(customer_id AS VARCHAR)), 1, 8))::UBIGINT
                 < 858993459 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT customer_id FROM invoice_lines
      WHERE {_HOME} AND invoice_ts >= '2011-03-01' AND invoice_ts < '2011-09-01')
"""


def next_purchase_prediction(dataset: DataFrame, test_size: float = TEST_SIZE,
                             seed: int = SPLIT_SEED) -> HoldoutResult:
    """Boosted trees with default settings predicting the next-purchase class.

    Features are the dataset's RFM, tier, segment and cadence columns
    (customer id included); the gap in days and any horizon value are not.
    """
    return holdout_fit(dataset, "customer_id", FEATURE_COLUMNS, "next_purchase_class",
                       "predicted_class", test_size, seed)
