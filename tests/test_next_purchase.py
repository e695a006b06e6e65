"""Next-purchase target, cadence and baseline metrics against DuckDB and by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.oracle import assert_same
from tests.test_rfm import fixture_lines
from tillroll import jobs
from tillroll.operators.evaluation import classification_report
from tillroll.plans import next_purchase as npd

ORACLES = [
    ("next_purchase_days", npd.NEXT_PURCHASE_DAYS_SQL, ["customer_id"]),
    ("next_purchase_class", npd.NEXT_PURCHASE_CLASS_SQL, ["customer_id"]),
    ("purchase_day_lags", npd.PURCHASE_DAY_LAGS_SQL, ["customer_id", "purchase_day"]),
    ("purchase_gap_stats", npd.PURCHASE_GAP_STATS_SQL, ["customer_id"]),
    ("purchase_cadence", npd.PURCHASE_CADENCE_SQL, ["customer_id"]),
    ("train_test_split", npd.TRAIN_TEST_SPLIT_SQL, ["customer_id"]),
    ("baseline_next_purchase_accuracy", npd.BASELINE_NEXT_PURCHASE_ACCURACY_SQL, None),
    ("baseline_next_purchase_report", npd.BASELINE_NEXT_PURCHASE_REPORT_SQL, ["label"]),
]


@pytest.mark.parametrize("name,sql,key", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_next_purchase_oracles(spark, request, where, name, sql, key):
    tables = request.getfixturevalue(where)
    assert assert_same(getattr(jobs, name)(spark, tables), tables, sql, key) > 0


def test_hand_computed_gap_and_cadence(spark):
    t = dt.datetime
    lines = fixture_lines(spark)
    # horizon lines made up for the test
    extra = spark.createDataFrame(
        [("1", "1", None, q, ts, p, c, "A", "f", 90 + i, ts)
         for i, (c, ts, q, p) in enumerate([
             (2, t(2020, 4, 1, 0), 1, 30.0), (1, t(2020, 4, 21, 22), 2, 10.0),
             (4, t(2020, 5, 5, 10), 1, 9.0), (999, t(2020, 7, 1, 0), 1, 1.0)])],
        lines.schema)
    all_lines = lines.unionByName(extra)
    hist, hor = ("2020-01-01", "2020-04-01"), ("2020-04-01", "2020-07-01")
    days = npd.next_purchase_days(all_lines, hist, hor, market="A")
    got = {r.customer_id: (r.next_purchase_days, r.returned) for r in days.collect()}
    assert got == {1: (50, True), 2: (1, True), 999: (999, False)}
    cls = {r.customer_id: r.next_purchase_class
           for r in npd.next_purchase_class(days).collect()}
    assert cls == {1: 1, 2: 2, 999: 0}
    cad = npd.purchase_cadence(npd.purchase_day_lags(all_lines, hist, market="A")).collect()
    assert len(cad) == 1
    r = cad[0]
    assert (r.customer_id, r.day_diff, r.day_diff2, r.day_diff3) == (1, 30, 50, 60)
    assert r.day_diff_mean == pytest.approx(20.0) and r.day_diff_std == pytest.approx(10.0)


def test_classification_report_by_hand(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 1)], "label int, prediction int")
    rows = {r.label: r for r in classification_report(df, "label", "prediction").collect()}
    assert rows["0"].precision == 1.0 and rows["0"].recall == 0.5
    assert rows["1"].precision == pytest.approx(1 / 3) and rows["1"].recall == 1.0
    assert rows["2"].precision == 0.0 and rows["2"].recall == 0.0 and rows["2"].f1 == 0.0
    assert rows["accuracy"].precision == 0.5 and rows["accuracy"].support == 4
    assert rows["macro avg"].recall == pytest.approx(0.5)
    assert rows["weighted avg"].precision == pytest.approx((2 * 1 + 1 / 3) / 4)


def test_split_share_and_stability(spark, sf001):
    a = {r.customer_id: r.split for r in jobs.train_test_split(spark, sf001).collect()}
    n = len(a)
    share = sum(v == "test" for v in a.values()) / n
    assert abs(share - 0.2) <= 0.02 + 3 * math.sqrt(0.16 / n)
    days = jobs.next_purchase_days(spark, sf001).repartition(7)
    b = {r.customer_id: r.split for r in npd.customer_split(days).collect()}
    assert a == b
    c = {r.customer_id: r.split for r in npd.customer_split(days, seed=45).collect()}
    assert c != a


def test_dataset_has_no_horizon_leak(spark, sf001):
    ds = jobs.next_purchase_dataset(spark, sf001)
    cad = {r.customer_id for r in jobs.purchase_cadence(spark, sf001).collect()}
    rows = ds.collect()
    assert {r.customer_id for r in rows} == cad
    for r in rows:
        assert r.segment_high + r.segment_low + r.segment_mid == 1
    assert ds.columns[-2:] == ["next_purchase_days", "next_purchase_class"]
