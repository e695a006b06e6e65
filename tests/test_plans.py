"""Physical-plan properties: pushdown, pruning and no Python in the hot path."""

from __future__ import annotations

import pytest

from tillroll import jobs

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas")

PLAIN_JOBS = [
    "typed_transactions", "monthly_business_report", "monthly_metrics_by_market",
    "returns_by_month", "cohort_retention", "approx_monthly_active_customers", "rfm_features",
    "rfm_by_market", "recency_histogram", "rfm_tiers", "order_segments_by_revenue",
    "rfm_tier_profiles", "score_segments", "one_hot_segments", "approx_tier_quartiles",
    "segment_migration", "next_purchase_class", "purchase_cadence", "next_purchase_dataset",
    "train_test_split", "baseline_next_purchase_report", "future_revenue", "ltv_dataset",
    "trim_outliers", "ltv_feature_correlations", "label_correlations", "ltv_by_cohort",
    "approx_future_revenue_p99", "quarantine_feed_rows", "upsert_feed_into_lines",
    "dedupe_double_loaded_files", "feed_backlog", "reconcile_loaded_files",
    "late_lines_by_delivery",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_or_cross_products_in_plans(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name,start", [("next_purchase_days", "2011-03-01"),
                                        ("future_revenue", "2011-06-01"),
                                        ("purchase_day_lags", "2011-03-01")])
def test_time_windows_reach_the_scan(spark, sf001, name, start):
    plan = _formatted(getattr(jobs, name)(spark, sf001))
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")]
    assert pushed, plan
    assert any("EqualTo(country,United Kingdom)" in p and
               f"GreaterThanOrEqual(invoice_ts,{start}T00:00)" in p for p in pushed), pushed
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema")]
    assert all("description" not in line and "file_name" not in line for line in schemas)


def test_feed_parse_reads_only_feed_columns(spark, sf001):
    plan = _plan(jobs.quarantine_feed_rows(spark, sf001))
    assert "FileScan parquet" in plan and "invoice_lines" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_monthly_report_has_no_distinct_expansion(spark, sf001):
    plan = _plan(jobs.monthly_business_report(spark, sf001))
    assert "Expand" not in plan
