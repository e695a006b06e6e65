"""Properties: no horizon row reaches a history feature; results ignore partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.functions.columns import in_window
from tillroll.plans import ltv, next_purchase
from tillroll.sources.tables import read_invoice_lines

HISTORY_COLUMNS = ["customer_id", "recency", "frequency", "revenue", "recency_cluster",
                   "frequency_cluster", "revenue_cluster", "overall_score", "segment"]


def _altered_horizon(lines, start, end):
    """The same lines with every horizon row's quantity tripled and one row added per customer."""
    hor = in_window("invoice_ts", start, end)
    kept = lines.filter(~hor)
    changed = lines.filter(hor).withColumn("quantity", F.col("quantity") * 3)
    extra = lines.filter(hor).dropDuplicates(["customer_id"]).withColumn("line_no", F.lit(-1))
    return kept.unionByName(changed).unionByName(extra)


def test_ltv_history_features_ignore_horizon(spark, sf001):
    lines = read_invoice_lines(spark, sf001)
    a = ltv.ltv_dataset(ltv.ltv_base(lines))
    b = ltv.ltv_dataset(ltv.ltv_base(_altered_horizon(lines, *ltv.HORIZON)))
    assert {tuple(r) for r in a.select(*HISTORY_COLUMNS).collect()} == \
        {tuple(r) for r in b.select(*HISTORY_COLUMNS).collect()}
    fa = {r.customer_id: r.future_revenue for r in a.collect()}
    fb = {r.customer_id: r.future_revenue for r in b.collect()}
    assert fa != fb


def test_next_purchase_features_ignore_horizon(spark, sf001):
    lines = read_invoice_lines(spark, sf001)
    altered = _altered_horizon(lines, *next_purchase.HORIZON)

    def features(src):
        feats = next_purchase.history_features(src)
        cad = next_purchase.purchase_cadence(next_purchase.purchase_day_lags(src))
        cls = next_purchase.next_purchase_class(next_purchase.next_purchase_days(src))
        ds = next_purchase.next_purchase_dataset(feats, cad, cls)
        return {tuple(r) for r in ds.select(*next_purchase.FEATURE_COLUMNS).collect()}

    assert features(lines) == features(altered)


def test_results_ignore_partitioning(spark, sf001):
    lines = read_invoice_lines(spark, sf001)
    shuffled = lines.repartition(11, "stock_code").sortWithinPartitions(F.rand(3))
    a = ltv.ltv_dataset(ltv.ltv_base(lines)).select(*HISTORY_COLUMNS, "future_revenue")
    b = ltv.ltv_dataset(ltv.ltv_base(shuffled)).select(*HISTORY_COLUMNS, "future_revenue")
    ra = {r.customer_id: r for r in a.collect()}
    rb = {r.customer_id: r for r in b.collect()}
    assert ra.keys() == rb.keys()
    money = ("revenue", "future_revenue")
    for k in ra:
        for c in HISTORY_COLUMNS + ["future_revenue"]:
            if c in money:  # double sums may differ in the last bits with the order of addition
                assert abs(ra[k][c] - rb[k][c]) <= 1e-9 * max(1.0, abs(ra[k][c]))
            else:
                assert ra[k][c] == rb[k][c], (k, c)
