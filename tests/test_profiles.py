"""Stored-profile operations against DuckDB, plus the refresh upsert laws."""

from __future__ import annotations

import pytest

from tests.oracle import duck_rows
from tillroll import jobs
from tillroll.sources.tables import read_customer_profiles


def test_approx_tier_quartiles_rank_bounds(spark, sf001):
    got = {r.revenue_cluster: r for r in jobs.approx_tier_quartiles(spark, sf001).collect()}
    _, rows = duck_rows(sf001, "SELECT revenue_cluster, revenue FROM customer_profiles")
    by = {}
    for c, v in rows:
        by.setdefault(c, []).append(v)
    assert got.keys() == by.keys()
    for c, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[c].customers == n
        tol = max(0.01 * n, 1)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            est = getattr(got[c], name)
            ranks = [i for i, v in enumerate(vals) if v == est]
            assert ranks, (c, name, est)
            assert min(abs(i - p * (n - 1)) for i in ranks) <= tol


def test_refresh_profiles_upsert(spark, sf001):
    out = jobs.refresh_customer_profiles(spark, sf001)
    rows = {r.customer_id: r for r in out.collect()}
    stored = {r.customer_id: r for r in read_customer_profiles(spark, sf001).collect()}
    seg = {r.customer_id: r for r in jobs.rfm_tiers(spark, sf001).collect()}
    assert len(rows) == len(set(stored) | set(seg))
    for cid, r in rows.items():
        if cid in seg:
            assert r.updated_at != stored.get(cid, r).updated_at or cid not in stored
        else:
            assert tuple(r) == tuple(stored[cid])
    assert "customer_profiles" in {t.name for t in spark.catalog.listTables("tillroll")}


def test_segment_migration_counts(spark, sf001):
    rows = jobs.segment_migration(spark, sf001).collect()
    _, stored = duck_rows(sf001, "SELECT customer_id FROM customer_profiles")
    _, fresh = duck_rows(sf001, "SELECT DISTINCT customer_id FROM invoice_lines "
                                "WHERE country = 'United Kingdom' AND customer_id IS NOT NULL")
    assert sum(r.customers for r in rows) == len({r[0] for r in stored} | {r[0] for r in fresh})
    assert {r.old_segment for r in rows} <= {"Low-Value", "Mid-Value", "High-Value", "none"}


def test_refresh_is_repeatable_but_for_updated_at(spark, sf001):
    cols = ["customer_id", "as_of", "recency", "recency_cluster", "frequency",
            "frequency_cluster", "revenue", "revenue_cluster", "overall_score", "segment"]
    first = {tuple(r) for r in jobs.refresh_customer_profiles(spark, sf001).select(*cols).collect()}
    second = {tuple(r) for r in jobs.refresh_customer_profiles(spark, sf001).select(*cols).collect()}
    assert first == second
