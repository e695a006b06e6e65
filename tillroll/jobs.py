"""Job entry points: one function per analysis, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the invoice tables as ``<name>.parquet``
(``invoice_lines``, ``invoice_feed``, ``feed_loads``, ``customer_profiles``).
Each job reads what it needs with explicit schemas, runs the analysis with
its documented default parameters and returns the result DataFrame.  Jobs
whose purpose is to produce a table also publish it (see
``tillroll.sources.sinks``) and return the published table.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.evaluation import accuracy, classification_report
from tillroll.operators.models import save_model
from tillroll.plans import feed as feed_plan
from tillroll.plans import (activity, forecast, ltv, monthly, next_purchase, products, profiles,
                            recommendations, rfm)
from tillroll.session import durable, listed
from tillroll.sources.sinks import DATABASE, output_base, publish_table, published
from tillroll.sources.csv_feed import incomplete_headers, rejected_lines, typed_lines
from tillroll.sources.export_files import read_export_files
from tillroll.sources.line_table import LineTable
from tillroll.sources.tables import (INVOICE_LINE_COLUMNS, read_customer_profiles,
                                     read_feed_loads, read_invoice_feed, read_invoice_lines)

# Period in which recommendations made before it are tested.
RECOMMENDATION_TEST = ("2011-09-01", "2011-12-01")


# ---------------------------------------------------------------- monthly metrics

def typed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded invoice line with its month key and line revenue; nothing filtered."""
    return monthly.typed_transactions(read_invoice_lines(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month over all markets (returns and anonymous lines included)."""
    return monthly.monthly_revenue(read_invoice_lines(spark, tables_dir))


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month revenue growth over all markets, for months before December 2011."""
    return monthly.monthly_growth(read_invoice_lines(spark, tables_dir))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known customers per month in the home market ('United Kingdom', exact)."""
    return monthly.monthly_active_customers(read_invoice_lines(spark, tables_dir))


def monthly_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net units per month in the home market; returns subtract."""
    return monthly.monthly_quantity(read_invoice_lines(spark, tables_dir))


def monthly_avg_line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean revenue per invoice line per month in the home market."""
    return monthly.monthly_avg_line_revenue(read_invoice_lines(spark, tables_dir))


def monthly_business_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly overview, published as table ``monthly_business_report``."""
    report = monthly.monthly_business_report(read_invoice_lines(spark, tables_dir))
    return publish_table(spark, report, "monthly_business_report")


def monthly_report_from_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The monthly business report straight from a folder of CSV export files.

    Columns are found by the names in each file's header.  Publishes ``export_header_problems``
    (files whose header lacks a column; they add no lines) and ``export_quarantine`` (lines that
    don't parse, with reasons).
    """
    raw = read_export_files(spark, exports_dir)
    publish_table(spark, incomplete_headers(raw), "export_header_problems")
    parsed = durable(feed_plan.parse_feed(raw, by_header=True))
    publish_table(spark, rejected_lines(parsed), "export_quarantine")
    return monthly.monthly_business_report(typed_lines(parsed))


def forecast_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue expected for each day of the incomplete month, with the month before as a test.

    Publishes ``daily_forecast_error``: the error over the tested month beside that of the plain mean.
    """
    lines = read_invoice_lines(spark, tables_dir)
    found = durable(forecast.forecast_daily_revenue(lines))
    publish_table(spark, forecast.forecast_error(found, lines), "daily_forecast_error")
    return found


def monthly_metrics_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, growth, active customers, units and line mean for every market and month."""
    return monthly.monthly_metrics_by_market(read_invoice_lines(spark, tables_dir))


def returns_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue of cancellation invoices per month, with their share of lines."""
    return monthly.returns_by_month(read_invoice_lines(spark, tables_dir))


def monthly_customer_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the number of active home-market customers changed from month to month."""
    return monthly.monthly_customer_movements(read_invoice_lines(spark, tables_dir))


def match_returns_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon each returned product came back, and which returns have no purchase on record."""
    return products.match_returns_to_purchases(read_invoice_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products found together in at least one basket of a hundred."""
    return products.products_bought_together(read_invoice_lines(spark, tables_dir))


def products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All products ranked by revenue over all markets, with the share the best ones make together."""
    return products.products_by_revenue(read_invoice_lines(spark, tables_dir))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each home-market customer to buy next, none of them bought before.

    Publishes ``recommendation_test``: the share of recommendations made from the lines before
    ``RECOMMENDATION_TEST`` that were bought within it, beside that of the most popular products.
    """
    lines = read_invoice_lines(spark, tables_dir)
    publish_table(spark, recommendations.backtest_recommendations(lines, *RECOMMENDATION_TEST),
                  "recommendation_test")
    bought = durable(recommendations.customer_products(lines))
    return recommendations.recommend_products(bought, recommendations.popular_products(bought))


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-market customers active over the last 7 and 30 days, on every date.

    Publishes ``daily_active_customers``, one small summary per day, and answers from it alone.
    """
    summaries = activity.daily_summaries(read_invoice_lines(spark, tables_dir))
    return activity.rolling_active_customers(publish_table(spark, summaries, "daily_active_customers"))


def add_late_lines(spark: SparkSession, late: DataFrame) -> DataFrame:
    """Add late invoice lines to the published daily summaries; returns the new rolling counts."""
    activity.daily_summaries(late).write.insertInto(f"{DATABASE}.daily_active_customers")
    return activity.rolling_active_customers(published(spark, "daily_active_customers"))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-purchase-month cohort active in each later month (home market)."""
    return monthly.cohort_retention(read_invoice_lines(spark, tables_dir))


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct home-market customers per month."""
    return monthly.approx_monthly_active_customers(read_invoice_lines(spark, tables_dir))


# ---------------------------------------------------------------- RFM segmentation

def _home_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_features(read_invoice_lines(spark, tables_dir))


def customer_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from each home-market customer's last purchase to the latest one of all."""
    return rfm.customer_recency(read_invoice_lines(spark, tables_dir))


def customer_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines per home-market customer."""
    return rfm.customer_frequency(read_invoice_lines(spark, tables_dir))


def customer_monetary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per home-market customer."""
    return rfm.customer_monetary(read_invoice_lines(spark, tables_dir))


def rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and net revenue per home-market customer, the segmentation input."""
    return _home_features(spark, tables_dir)


def rfm_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM per (market, customer), each market anchored at its own latest purchase."""
    return rfm.rfm_by_market(read_invoice_lines(spark, tables_dir))


def recency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-market customers per 10-day recency bin."""
    return rfm.recency_histogram(_home_features(spark, tables_dir))


def frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-market customers per bin of 10 lines, for fewer than 1000 lines."""
    return rfm.frequency_histogram(_home_features(spark, tables_dir))


def monetary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-market customers per revenue bin of 100, for revenue below 10000."""
    return rfm.monetary_histogram(_home_features(spark, tables_dir))


def recency_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means clusterings of customer recency for k = 1..9 with their squared errors."""
    return rfm.recency_elbow(_home_features(spark, tables_dir))


def rfm_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four ordered k-means tiers per RFM feature for every home-market customer."""
    return rfm.rfm_tiers(durable(_home_features(spark, tables_dir)))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten home-market customers with the highest net revenue."""
    return rfm.top_customers(_home_features(spark, tables_dir))


def customer_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment home-market customers and publish the segment table and its reports.

    Besides ``customer_segments`` it publishes the recency elbow curve
    (``recency_elbow``), per-tier summaries (``rfm_tier_profiles``) and the
    per-score profile (``score_profile``) of the fresh segmentation.
    """
    features = durable(_home_features(spark, tables_dir))
    tiers, sweep = rfm.fit_tiers_and_elbow(features)
    publish_table(spark, rfm.elbow_table(spark, sweep), "recency_elbow")
    segments = durable(rfm.assign_rfm_tiers(features, tiers).select(
        "customer_id", "recency", "frequency", "revenue", "recency_cluster",
        "frequency_cluster", "revenue_cluster", "overall_score", "segment"))
    publish_table(spark, rfm.tier_profiles(segments), "rfm_tier_profiles")
    publish_table(spark, rfm.score_profile(segments), "score_profile")
    return publish_table(spark, segments, "customer_segments")


# ---------------------------------------------------------------- stored profiles

def order_segments_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profile segments ranked 0 up by their customers' mean revenue."""
    return profiles.order_segments_by_revenue(read_customer_profiles(spark, tables_dir))


def rfm_tier_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of each feature per stored tier."""
    return profiles.rfm_tier_profiles(read_customer_profiles(spark, tables_dir))


def score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recency, frequency, revenue and customer count per stored overall score."""
    return profiles.score_profile(read_customer_profiles(spark, tables_dir))


def score_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segment each stored score names, and whether the stored segment agrees."""
    return profiles.score_segments(read_customer_profiles(spark, tables_dir))


def one_hot_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator columns for the three value segments of the stored profiles."""
    return profiles.one_hot_segments(read_customer_profiles(spark, tables_dir))


def approx_tier_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based revenue quartiles per stored revenue tier, with exact counts."""
    return profiles.approx_tier_quartiles(read_customer_profiles(spark, tables_dir))


def refresh_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a fresh segmentation into the stored profiles; publish ``customer_profiles``.

    The fresh segmentation is made durable first, so the tiers are fitted once
    and the written table does not re-run the fit.
    """
    fresh = durable(profiles.fresh_profiles(durable(_home_features(spark, tables_dir))))
    merged = profiles.upsert_profiles(read_customer_profiles(spark, tables_dir), fresh)
    return publish_table(spark, merged, "customer_profiles")


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers moving between stored and freshly computed value segments."""
    return profiles.segment_migration(durable(_home_features(spark, tables_dir)),
                                      read_customer_profiles(spark, tables_dir))


# ---------------------------------------------------------------- next purchase

def next_purchase_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from the last history purchase to the next one in the horizon (999 if none)."""
    return next_purchase.next_purchase_days(read_invoice_lines(spark, tables_dir))


def next_purchase_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-purchase class per history customer: 2 within 20 days, 1 within 50, else 0."""
    return next_purchase.next_purchase_class(next_purchase_days(spark, tables_dir))


def purchase_day_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer purchase day: the three earlier purchase days and the days back to each."""
    return next_purchase.purchase_day_lags(read_invoice_lines(spark, tables_dir))


def purchase_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase days and the mean and sample deviation of consecutive gaps per customer."""
    return next_purchase.purchase_gap_stats(purchase_day_lags(spark, tables_dir))


def purchase_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest day distances and gap statistics for customers with four or more purchase days."""
    return next_purchase.purchase_cadence(purchase_day_lags(spark, tables_dir))


def next_purchase_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-purchase training table: RFM tiers, segments, cadence and the class label."""
    lines = read_invoice_lines(spark, tables_dir)
    features = next_purchase.history_features(lines)
    cadence = next_purchase.purchase_cadence(next_purchase.purchase_day_lags(lines))
    classes = next_purchase.next_purchase_class(next_purchase.next_purchase_days(lines))
    return next_purchase.next_purchase_dataset(features, cadence, classes)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 20% test assignment (seed 44) of next-purchase history customers."""
    return next_purchase.customer_split(next_purchase_days(spark, tables_dir))


def _baseline_inputs(spark: SparkSession, tables_dir: str):
    lines = read_invoice_lines(spark, tables_dir)
    cadence = next_purchase.purchase_cadence(next_purchase.purchase_day_lags(lines))
    classes = next_purchase.next_purchase_class(next_purchase.next_purchase_days(lines))
    return cadence, classes


def baseline_next_purchase_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of predicting the next-purchase class from the latest gap."""
    return next_purchase.baseline_accuracy(*_baseline_inputs(spark, tables_dir))


def baseline_next_purchase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of that rule baseline."""
    return next_purchase.baseline_report(*_baseline_inputs(spark, tables_dir))


# ---------------------------------------------------------------- lifetime value

def _ltv_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_base(read_invoice_lines(spark, tables_dir))


def future_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per home-market customer in the six-month horizon from 2011-06-01."""
    return ltv.future_revenue(read_invoice_lines(spark, tables_dir))


def ltv_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Future revenue and return rate of history customers by first-purchase month."""
    return ltv.ltv_by_cohort(read_invoice_lines(spark, tables_dir))


def future_revenue_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History customers per future-revenue bin of 100, below 10000."""
    return ltv.future_revenue_histogram(_ltv_base(spark, tables_dir))


def ltv_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month RFM features, tiers, score and segment with six-month future revenue."""
    return ltv.ltv_dataset(_ltv_base(spark, tables_dir))


def ltv_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment, score and future revenue of customers below 30000 of future revenue."""
    return ltv.ltv_by_segment(ltv_dataset(spark, tables_dir))


def trim_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History customers strictly below the exact 99th percentile of future revenue."""
    return ltv.trim_outliers(_ltv_base(spark, tables_dir)).select("customer_id", "future_revenue")


def ltv_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value tiers of the trimmed customers; publishes ``ltv_tier_summary`` too."""
    trimmed = durable(trim_outliers(spark, tables_dir))
    tiered = durable(ltv.ltv_tiers(trimmed))
    publish_table(spark, ltv.ltv_tier_summary(tiered), "ltv_tier_summary")
    return tiered


def ltv_feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of recency, frequency, revenue and future revenue, trimmed."""
    return ltv.ltv_feature_correlations(ltv.trim_outliers(_ltv_base(spark, tables_dir)))


def _ltv_model_table(base: DataFrame, tiers: dict | None = None) -> DataFrame:
    return durable(ltv.model_table(durable(ltv.ltv_dataset(base, tiers))))


def label_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each value-model column with the value tier, ranked strongest first."""
    return ltv.label_correlations(_ltv_model_table(_ltv_base(spark, tables_dir)))


def approx_future_revenue_p99(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based 99th percentile of future revenue with exact counts below it."""
    return ltv.approx_future_revenue_p99(_ltv_base(spark, tables_dir))


def lifetime_value_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the value-tier classifier, publish its metrics and predictions, save the model.

    Published tables: ``ltv_label_correlations``, ``ltv_accuracy`` (per split),
    ``ltv_report`` (per tier, test split) and ``ltv_predictions``; the model
    goes to ``<output base>/models/ltv_model/<run>``, with the feature tiers it was trained on.
    """
    base = _ltv_base(spark, tables_dir)
    tiers = rfm.fit_rfm_tiers(base)
    table = _ltv_model_table(base, tiers)
    result = ltv.lifetime_value_prediction(table)
    publish_table(spark, ltv.label_correlations(table), "ltv_label_correlations")
    publish_table(spark, result.accuracy, "ltv_accuracy")
    publish_table(spark, result.report, "ltv_report")
    _save_model(spark, result.model, tiers, "ltv_model", tables_dir)
    return publish_table(spark, result.predictions.select(
        "customer_id", "split", "ltv_cluster", "predicted_cluster"), "ltv_predictions")


def _save_model(spark: SparkSession, model: PipelineModel, tiers: dict, name: str,
                tables_dir: str) -> None:
    """Save a model behind its feature tiers and record it in table ``<name>s``, one row per fit."""
    whole = PipelineModel([rfm.tier_stage(tiers), *model.stages])
    entry = spark.range(1).select(
        F.lit(save_model(whole, output_base(spark), f"models/{name}")).alias("model_path"),
        F.lit(tables_dir).alias("trained_on"), F.localtimestamp().alias("fitted_at"))
    if spark.catalog.tableExists(f"{DATABASE}.{name}s"):
        entry = published(spark, f"{name}s").unionByName(entry)
    publish_table(spark, entry, f"{name}s")


def _latest_model(spark: SparkSession, name: str, tables_dir: str, fit) -> PipelineModel:
    """The newest recorded model for these tables; ``fit`` is run first if there is none."""
    def newest():
        if not spark.catalog.tableExists(f"{DATABASE}.{name}s"):
            return None
        return (published(spark, f"{name}s").filter(F.col("trained_on") == tables_dir)
                .orderBy(F.col("fitted_at").desc()).first())

    found = newest()
    if found is None:
        fit(spark, tables_dir)
        found = newest()
    return PipelineModel.load(found["model_path"])


def score_current_customers_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank today's customers by the value tier the latest fitted model predicts.

    Uses the newest model recorded for these tables in ``ltv_models``; when
    there is none, fits one first (as ``lifetime_value_prediction`` does).
    """
    model = _latest_model(spark, "ltv_model", tables_dir, lifetime_value_prediction)
    lines = read_invoice_lines(spark, tables_dir)
    return publish_table(spark, ltv.score_current_customers(lines, model), "ltv_current_scores")


def next_purchase_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the next-purchase classifier; publish accuracy and predictions, save the model."""
    features = next_purchase.history_features(read_invoice_lines(spark, tables_dir))
    tiers = rfm.fit_rfm_tiers(features)
    dataset = durable(next_purchase.next_purchase_dataset(
        features, *_baseline_inputs(spark, tables_dir), tiers))
    result = next_purchase.next_purchase_prediction(dataset)
    publish_table(spark, result.accuracy, "next_purchase_accuracy")
    _save_model(spark, result.model, tiers, "next_purchase_model", tables_dir)
    return publish_table(spark, result.predictions.select(
        "customer_id", "split", "next_purchase_class", "predicted_class"),
        "next_purchase_predictions")


def score_current_customers_next_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which regular customers should buy again within 20 days, within 50 days, or later.

    Uses the newest model recorded for these tables in ``next_purchase_models``; when there is
    none, fits one first.
    """
    model = _latest_model(spark, "next_purchase_model", tables_dir, next_purchase_prediction)
    lines = read_invoice_lines(spark, tables_dir)
    return publish_table(spark, next_purchase.score_current_customers(lines, model),
                         "next_purchase_current_scores")


def backtest_next_purchase_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the next-purchase model on an earlier period and test it on the following one.

    Publishes ``next_purchase_backtest_accuracy`` and ``next_purchase_backtest_report``, each with
    the rows of the model and of the rule baseline.
    """
    found = durable(next_purchase.backtest(read_invoice_lines(spark, tables_dir)))
    for name, metric in (("accuracy", accuracy), ("report", classification_report)):
        both = [metric(found, "next_purchase_class", column).withColumn("method", F.lit(method))
                for method, column in (("model", "predicted_class"), ("baseline", "baseline_class"))]
        publish_table(spark, both[0].unionByName(both[1]), f"next_purchase_backtest_{name}")
    return found


# ---------------------------------------------------------------- export feed loading

def _feed_inputs(spark: SparkSession, tables_dir: str):
    return (read_invoice_lines(spark, tables_dir), read_feed_loads(spark, tables_dir),
            read_invoice_feed(spark, tables_dir))


def _run_id() -> str:
    return "load-" + uuid.uuid4().hex[:12]


def ingest_invoice_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the delivered files and load the lines that the maintained table lacks.

    The table and its log (see ``tillroll.sources.line_table``) change only where lines are new:
    running the job again adds neither lines nor log entries.  Rejected lines are published as
    ``feed_quarantine``, with reasons.  Returns every parsed line.
    """
    target = LineTable(spark, tables_dir)
    parsed = durable(feed_plan.parse_feed(read_invoice_feed(spark, tables_dir)))
    typed = typed_lines(parsed).select(*INVOICE_LINE_COLUMNS)
    publish_table(spark, rejected_lines(parsed), "feed_quarantine")
    held = target.lines.join(listed(typed.select("file_name")), "file_name", "left_semi")
    new = durable(feed_plan.insert_new_lines(held, typed))
    entries = feed_plan.load_log_entries(typed, target.log, new.select("file_name"), _run_id())
    target.replace(new)
    target.add_log_entries(entries)
    return typed


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered data line that fails to parse, with the first failing check."""
    return feed_plan.quarantine_feed_rows(read_invoice_feed(spark, tables_dir))


def restart_interrupted_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload pending files whole, in place of their partial rows.

    Brings the maintained table and its log up to date, where only delivery dates of pending files
    are written, and publishes the quarantine.  Returns the given table as the restart leaves it.
    """
    target, feed = LineTable(spark, tables_dir), read_invoice_feed(spark, tables_dir)
    pending = durable(feed_plan.pending_files(feed, target.log).select("file_name"))
    parsed = durable(feed_plan.parse_feed(feed.join(pending, "file_name", "left_semi")))
    reloaded = typed_lines(parsed).select(*INVOICE_LINE_COLUMNS)
    publish_table(spark, rejected_lines(parsed), "feed_quarantine")
    entries = feed_plan.load_log_entries(reloaded, target.log, pending, _run_id())
    target.replace(reloaded, pending)
    target.add_log_entries(entries)
    return feed_plan.restart_interrupted_loads(*_feed_inputs(spark, tables_dir))


def upsert_feed_into_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the parsed feed into the invoice lines, by file and line.

    In the maintained table only delivery dates are written in which a line is new, different or
    there twice.  Returns the given table as the merge leaves it.
    """
    lines, _, feed = _feed_inputs(spark, tables_dir)
    target, parsed = LineTable(spark, tables_dir), durable(feed_plan.ingest_invoice_feed(feed))
    target.replace(feed_plan.changed_lines(target.lines.select(*INVOICE_LINE_COLUMNS), parsed))
    return feed_plan.merge_lines(lines, parsed)


def dedupe_double_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice lines with copies from double-loaded files removed."""
    return feed_plan.dedupe_double_loaded_files(read_invoice_lines(spark, tables_dir))


def feed_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files still waiting to be loaded, with arrivals, lines and rows already present."""
    lines, loads, feed = _feed_inputs(spark, tables_dir)
    return feed_plan.feed_backlog(feed, loads, lines)


def reconcile_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each successfully loaded file checked against the table: ok, duplicated or mismatch."""
    return feed_plan.reconcile_loaded_files(read_feed_loads(spark, tables_dir),
                                            read_invoice_lines(spark, tables_dir))


def late_lines_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, late lines and the largest lateness in days per delivery date."""
    return feed_plan.late_lines_by_delivery(read_invoice_lines(spark, tables_dir))
