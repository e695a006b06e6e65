"""RFM features, tiers and segments: oracles, hand-made cases and tier laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck_rows
from tillroll import jobs
from tillroll.plans import rfm
from tillroll.sources.tables import INVOICE_LINES

ORACLES = [
    ("rfm_features", rfm.RFM_FEATURES_SQL, ["customer_id"]),
    ("customer_recency", rfm.CUSTOMER_RECENCY_SQL, ["customer_id"]),
    ("customer_frequency", rfm.CUSTOMER_FREQUENCY_SQL, ["customer_id"]),
    ("customer_monetary", rfm.CUSTOMER_MONETARY_SQL, ["customer_id"]),
    ("rfm_by_market", rfm.RFM_BY_MARKET_SQL, ["country", "customer_id"]),
    ("recency_histogram", rfm.RECENCY_HISTOGRAM_SQL, ["bin_start"]),
    ("frequency_histogram", rfm.FREQUENCY_HISTOGRAM_SQL, ["bin_start"]),
    ("monetary_histogram", rfm.MONETARY_HISTOGRAM_SQL, ["bin_start"]),
]


@pytest.mark.parametrize("name,sql,key", ORACLES, ids=[o[0] for o in ORACLES])
def test_rfm_oracles(spark, sf001, name, sql, key):
    assert assert_same(getattr(jobs, name)(spark, sf001), sf001, sql, key) > 0


@pytest.mark.parametrize("name,sql,key", ORACLES[:5], ids=[o[0] for o in ORACLES[:5]])
def test_rfm_oracles_odd(spark, odd_dir, name, sql, key):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql, key)


def fixture_lines(spark):
    """Hand-computed case (made up for the test): anchor 2020-03-30 01:00, whole 24-hour days."""
    t = dt.datetime
    rows = [
        (1, t(2020, 1, 1, 0), 2, 10.0, "A"), (1, t(2020, 1, 1, 15), 1, 5.0, "A"),
        (1, t(2020, 1, 11, 9), 1, 10.0, "A"), (1, t(2020, 1, 31, 9), -1, 10.0, "A"),
        (1, t(2020, 3, 1, 23), 3, 5.0, "A"), (2, t(2020, 3, 30, 1), 1, 100.0, "A"),
        (999, t(2020, 2, 10, 12), 4, 2.5, "A"), (None, t(2020, 3, 31, 12), 1, 7.0, "A"),
        (3, t(2020, 3, 31, 18), 1, 50.0, "B"),
    ]
    return spark.createDataFrame(
        [("1", "1", None, q, ts, p, c, m, "f", i + 2, ts) for i, (c, ts, q, p, m) in enumerate(rows)],
        INVOICE_LINES)


def test_hand_computed_rfm(spark):
    got = {r.customer_id: (r.recency, r.frequency, r.revenue)
           for r in rfm.rfm_features(fixture_lines(spark), market="A").collect()}
    assert got == {1: (28, 5, 40.0), 2: (0, 1, 100.0), 999: (48, 1, 10.0)}


def test_segmentation_laws(spark, sf001):
    seg = jobs.customer_segmentation(spark, sf001)
    rows = seg.collect()
    n_customers = duck_rows(sf001, rfm.CUSTOMER_FREQUENCY_SQL)[1]
    assert len(rows) == len(n_customers)
    for feat, asc in rfm.TIER_ASCENDING.items():
        pairs = sorted((getattr(r, feat), getattr(r, f"{feat}_cluster")) for r in rows)
        tiers = [t for _, t in pairs]
        assert tiers == sorted(tiers, reverse=not asc), feat
        assert sorted(set(tiers)) == list(range(len(set(tiers))))
        assert len(set(tiers)) == min(4, len({p[0] for p in pairs}))
        # each centre is the mean of its members and members are nearest their centre
        groups = {}
        for v, t in pairs:
            groups.setdefault(t, []).append(v)
        centres = {t: sum(vs) / len(vs) for t, vs in groups.items()}
        for v, t in pairs:
            d = abs(v - centres[t])
            assert all(d <= abs(v - c) + 1e-9 for c in centres.values())
    for r in rows:
        assert r.overall_score == r.recency_cluster + r.frequency_cluster + r.revenue_cluster
        want = "Low-Value" if r.overall_score <= 2 else "Mid-Value" if r.overall_score <= 4 else "High-Value"
        assert r.segment == want
    spark_tables = {t.name for t in spark.catalog.listTables("tillroll")}
    assert {"customer_segments", "recency_elbow", "rfm_tier_profiles", "score_profile"} <= spark_tables


def test_recency_elbow_rows(spark, sf0001):
    el = jobs.recency_elbow(spark, sf0001).collect()
    ks = sorted({r.k for r in el})
    assert ks == list(range(1, 10))
    for k in ks:
        rows = sorted((r for r in el if r.k == k), key=lambda r: r.cluster)
        assert [r.cluster for r in rows] == list(range(len(rows)))
        assert [r.centre for r in rows] == sorted(r.centre for r in rows)
        assert all(r.size > 0 for r in rows)
    total = {k: sum(r.sse for r in el if r.k == k) for k in ks}
    assert total[9] <= total[1]


def test_rfm_tiers_survive_repartitioning(spark, sf0001):
    a = {r.customer_id: tuple(r) for r in jobs.rfm_tiers(spark, sf0001).collect()}
    feats = rfm.rfm_features(spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
                             .repartition(13, "invoice_no"))
    b = {r.customer_id: tuple(r) for r in rfm.rfm_tiers(feats).collect()}
    assert a == b


def test_rfm_plan_single_line_shuffle(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/invoice_lines.parquet")
    plan = rfm.customer_aggregate(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
    assert "PushedFilters: [IsNotNull(country), IsNotNull(customer_id)" in plan
    assert "description" not in plan and "PythonUDF" not in plan
    final = jobs.rfm_features(spark, sf001)
    final_plan = final._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" not in final_plan
    assert final.filter(F.col("recency") < 0).count() == 0


def test_top_customers(spark, sf001):
    assert_same(jobs.top_customers(spark, sf001), sf001, rfm.TOP_CUSTOMERS_SQL, ["customer_id"])
    plan = jobs.top_customers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_recency_elbow_fixed_points_at_sf001(spark, sf001):
    recency = [r[2] for r in duck_rows(sf001, rfm.CUSTOMER_RECENCY_SQL)[1]]
    rows = jobs.recency_elbow(spark, sf001).collect()
    distinct = len(set(recency))
    for k in range(1, 10):
        fit = sorted((r for r in rows if r.k == k), key=lambda r: r.cluster)
        centres = [r.centre for r in fit]
        assert len(centres) == min(k, distinct) and centres == sorted(centres)
        members = {i: [] for i in range(len(centres))}
        for v in recency:
            best = min(range(len(centres)), key=lambda i: (abs(v - centres[i]), i))
            members[best].append(v)
        for i, r in enumerate(fit):
            assert members[i] and r.size == len(members[i])
            assert r.centre == pytest.approx(sum(members[i]) / len(members[i]), rel=1e-9)
            assert r.sse == pytest.approx(sum((v - r.centre) ** 2 for v in members[i]), rel=1e-6)
    assert [r.centre for r in rows if r.k == 1] == pytest.approx([sum(recency) / len(recency)])
