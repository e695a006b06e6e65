"""Lifetime-value features, trimming, tiers and correlations."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck_rows
from tillroll import jobs
from tillroll.plans import ltv

ORACLES = [
    ("future_revenue", ltv.FUTURE_REVENUE_SQL, ["customer_id"]),
    ("future_revenue_histogram", ltv.FUTURE_REVENUE_HISTOGRAM_SQL, ["bin_start"]),
    ("trim_outliers", ltv.TRIM_OUTLIERS_SQL, ["customer_id"]),
    ("ltv_feature_correlations", ltv.LTV_FEATURE_CORRELATIONS_SQL, ["feature_a", "feature_b"]),
    ("ltv_by_cohort", ltv.LTV_BY_COHORT_SQL, ["cohort_month"]),
]


@pytest.mark.parametrize("name,sql,key", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_ltv_oracles(spark, request, where, name, sql, key):
    tables = request.getfixturevalue(where)
    assert assert_same(getattr(jobs, name)(spark, tables), tables, sql, key, rel=1e-7) > 0


def test_trim_constant_column_keeps_nothing(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(10)], "customer_id long, future_revenue double")
    assert ltv.trim_outliers(df).count() == 0
    q = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0)], "customer_id long, future_revenue double")
    assert sorted(r.customer_id for r in ltv.trim_outliers(q).collect()) == [1, 2, 3]


def test_ltv_dataset_and_tiers_laws(spark, sf001):
    ds = {r.customer_id: r for r in jobs.ltv_dataset(spark, sf001).collect()}
    fr = dict(duck_rows(sf001, ltv._BASE_SQL)[1])
    assert ds.keys() == fr.keys()
    for cid, r in ds.items():
        assert r.future_revenue == pytest.approx(fr[cid], rel=1e-9, abs=1e-6)
        assert r.overall_score == r.recency_cluster + r.frequency_cluster + r.revenue_cluster
    tiers = jobs.ltv_tiers(spark, sf001).collect()
    trimmed = dict(duck_rows(sf001, ltv.TRIM_OUTLIERS_SQL)[1])
    assert {r.customer_id for r in tiers} == set(trimmed)
    pairs = sorted((r.future_revenue, r.ltv_cluster) for r in tiers)
    labels = [c for _, c in pairs]
    assert labels == sorted(labels)
    assert sorted(set(labels)) == list(range(min(3, len({v for v, _ in pairs}))))
    by = {}
    for v, c in pairs:
        by.setdefault(c, []).append(v)
    centres = {c: sum(vs) / len(vs) for c, vs in by.items()}
    for v, c in pairs:
        assert all(abs(v - centres[c]) <= abs(v - o) + 1e-9 for o in centres.values())
    segs = jobs.ltv_by_segment(spark, sf001).collect()
    assert all(r.future_revenue < 30000 for r in segs)


def test_label_correlations_rank(spark, sf001):
    rows = sorted(jobs.label_correlations(spark, sf001).collect(), key=lambda r: r.rank)
    assert len(rows) == 13
    assert [r.rank for r in rows] == list(range(1, 14))
    got = {r.feature: r.corr for r in rows}
    assert got["ltv_cluster"] == pytest.approx(1.0)
    nonnull = [r.corr for r in rows if r.corr is not None]
    assert nonnull == sorted(nonnull, reverse=True)


def test_approx_p99_bounds(spark, sf001):
    (r,) = jobs.approx_future_revenue_p99(spark, sf001).collect()
    vals = sorted(v for _, v in duck_rows(sf001, ltv._BASE_SQL)[1])
    n = len(vals)
    assert r.customers == n
    ranks = [i for i, v in enumerate(vals) if v == pytest.approx(r.p99_est, abs=1e-9)]
    assert ranks and min(abs(i - 0.99 * (n - 1)) for i in ranks) <= max(0.005 * n, 1)
    assert r.kept == sum(v < r.p99_est for v in vals)


def test_ltv_by_cohort_covers_every_history_customer(spark, sf001):
    rows = jobs.ltv_by_cohort(spark, sf001).collect()
    base = duck_rows(sf001, ltv._BASE_SQL)[1]
    assert sum(r.customers for r in rows) == len(base)
    assert sum(r.future_revenue for r in rows) == pytest.approx(sum(v for _, v in base), rel=1e-9)
    assert all(r.cohort_month < 201106 and r.returning_customers <= r.customers for r in rows)
