"""Monthly metrics against DuckDB oracles, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillroll import jobs
from tillroll.plans import monthly
from tillroll.sources.tables import INVOICE_LINES

ORACLES = [
    ("typed_transactions", monthly.TYPED_TRANSACTIONS_SQL, None),
    ("monthly_revenue", monthly.MONTHLY_REVENUE_SQL, ["year_month"]),
    ("monthly_growth", monthly.MONTHLY_GROWTH_SQL, ["year_month"]),
    ("monthly_active_customers", monthly.MONTHLY_ACTIVE_CUSTOMERS_SQL, ["year_month"]),
    ("monthly_quantity", monthly.MONTHLY_QUANTITY_SQL, ["year_month"]),
    ("monthly_avg_line_revenue", monthly.MONTHLY_AVG_LINE_REVENUE_SQL, ["year_month"]),
    ("monthly_business_report", monthly.MONTHLY_BUSINESS_REPORT_SQL, ["year_month"]),
    ("monthly_metrics_by_market", monthly.MONTHLY_METRICS_BY_MARKET_SQL, ["country", "year_month"]),
    ("returns_by_month", monthly.RETURNS_BY_MONTH_SQL, ["year_month"]),
    ("cohort_retention", monthly.COHORT_RETENTION_SQL, ["cohort_month", "year_month"]),
    ("monthly_customer_movements", monthly.MONTHLY_CUSTOMER_MOVEMENTS_SQL, ["year_month"]),
]


@pytest.mark.parametrize("name,sql,key", ORACLES, ids=[o[0] for o in ORACLES])
def test_monthly_oracles(spark, sf001, name, sql, key):
    n = assert_same(getattr(jobs, name)(spark, sf001), sf001, sql, key)
    assert n > 0


@pytest.mark.parametrize("name,sql,key", ORACLES[:4], ids=[o[0] for o in ORACLES[:4]])
def test_monthly_oracles_odd(spark, odd_dir, name, sql, key):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql, key)


def _lines(spark, rows):
    """Invoice lines made up for the test from (invoice, customer, time, qty, price, market)."""
    full = []
    for r in rows:
        inv, cust, ts, qty, price, country = r
        full.append((inv, "1", None, qty, ts, price, cust, country, "f.csv", 2, ts))
    return spark.createDataFrame(full, INVOICE_LINES)


def test_growth_zero_base_and_gaps(spark):
    t = dt.datetime
    lines = _lines(spark, [
        ("1", 1, t(2020, 1, 5), 0, 1.0, "A"),       # revenue 0 in 202001
        ("2", 1, t(2020, 2, 5), 5, 1.0, "A"),       # growth null: zero base
        ("3", 1, t(2020, 3, 5), 0, 1.0, "A"),       # growth -1
        ("4", 1, t(2020, 5, 5), 2, 1.0, "A"),       # 202004 missing: compares with 202003
    ])
    got = {r.year_month: r.growth for r in monthly.monthly_growth(lines, 999999).collect()}
    assert got == {202001: None, 202002: None, 202003: -1.0, 202005: None}


def test_business_report_nulls_without_home_rows(spark):
    t = dt.datetime
    lines = _lines(spark, [
        ("1", None, t(2020, 1, 5), 2, 1.0, "United Kingdom"),
        ("2", 7, t(2020, 2, 5), 5, 1.0, "united kingdom"),
        ("3", 7, t(2020, 2, 6), 1, 4.0, "United Kingdom "),
    ])
    rows = {r.year_month: r for r in monthly.monthly_business_report(lines).collect()}
    assert rows[202001].active_customers == 0
    assert rows[202001].quantity == 2
    assert rows[202002].active_customers is None
    assert rows[202002].quantity is None
    assert rows[202002].avg_line_revenue is None
    assert rows[202002].revenue == 9.0
    assert rows[202002].growth == pytest.approx(3.5)


def test_cohort_months_since_crosses_year(spark):
    t = dt.datetime
    lines = _lines(spark, [
        ("1", 1, t(2010, 12, 5), 1, 1.0, "United Kingdom"),
        ("2", 1, t(2011, 2, 5), 1, 1.0, "United Kingdom"),
        ("3", 2, t(2011, 2, 5), 1, 1.0, "United Kingdom"),
    ])
    rows = sorted(tuple(r) for r in monthly.cohort_retention(lines).collect())
    assert rows == [(201012, 201012, 0, 1, 1), (201012, 201102, 2, 1, 1),
                    (201102, 201102, 0, 1, 1)]


def test_approx_active_customers_within_bounds(spark, sf001):
    approx = {r.year_month: r.active_customers_est
              for r in jobs.approx_monthly_active_customers(spark, sf001).collect()}
    exact = {r.year_month: r.active_customers
             for r in jobs.monthly_active_customers(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(approx[k] - e) <= max(0.05 * e, 2 if e < 40 else 0), (k, approx[k], e)


def test_monthly_plan_prunes_columns(spark, sf001):
    df = jobs.monthly_quantity(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,United Kingdom)]" in plan
    assert "description" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert df.filter(F.col("quantity").isNull()).count() == 0


def test_customer_movements_over_a_gap(spark):
    t = dt.datetime
    rows = [("1", 1, t(2010, 12, 5), 1, 2.0, "United Kingdom"), ("2", 2, t(2010, 12, 6), 1, 3.0, "United Kingdom"),
            ("3", 1, t(2011, 2, 1), 1, 5.0, "United Kingdom"), ("4", 3, t(2011, 2, 1), 1, 7.0, "United Kingdom"),
            ("5", 9, t(2011, 5, 1), 1, 7.0, "France"), ("6", None, t(2011, 5, 1), 1, 7.0, "United Kingdom")]
    got = monthly.monthly_customer_movements(_lines(spark, rows)).orderBy("year_month").collect()
    assert [tuple(r) for r in got] == [(201012, 2, 2, 0, 0, 0, None, 5.0, 0.0),
                                       (201101, 0, 0, 0, 0, 2, 0.0, 0.0, 0.0),
                                       (201102, 2, 1, 0, 1, 0, None, 7.0, 5.0)]
    assert monthly.monthly_customer_movements(_lines(spark, rows[4:])).count() == 0
