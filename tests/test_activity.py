"""Rolling active customers from stored daily summaries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import duck_rows
from tillroll import jobs
from tillroll.plans import activity
from tillroll.sources.tables import INVOICE_LINES, read_invoice_lines


def _near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (exact == 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_near_the_exact_counts(spark, folder):
    tables = os.path.join(data_root(), folder)
    exact = {day: counts for day, *counts in duck_rows(tables, activity.ROLLING_ACTIVE_CUSTOMERS_SQL)[1]}
    rows = jobs.rolling_active_customers(spark, tables).collect()
    assert [r.invoice_date for r in rows] == sorted(exact)
    for day, week, month in rows:
        assert _near(week, exact[day][0]) and _near(month, exact[day][1]), (day, week, month, exact[day])


def test_estimates_do_not_depend_on_order(spark):
    # Made-up sales: many customers a day, so that sketches no longer hold each one.
    lines = spark.range(200_000).select(
        F.lit("United Kingdom").alias("country"), (F.col("id") % 90_001).alias("customer_id"),
        F.date_add(F.lit("2011-01-01").cast("date"), (F.col("id") % 5).cast("int"))
        .cast("timestamp_ntz").alias("invoice_ts"))
    found = {tuple(map(tuple, activity.rolling_active_customers(activity.daily_summaries(
        lines.orderBy(F.xxhash64("id", F.lit(seed))).repartition(parts))).collect()))
        for seed, parts in [(1, 1), (2, 5), (3, 11)]}
    assert len(found) == 1
    assert _near(found.pop()[-1][1], 90_001)


def test_late_lines_add_to_their_own_days(spark, sf0001):
    lines = read_invoice_lines(spark, sf0001)
    late = F.xxhash64("invoice_no") % 5 == 0
    whole = jobs.rolling_active_customers(spark, sf0001).collect()
    summaries = activity.daily_summaries(lines.filter(~late)).union(activity.daily_summaries(lines.filter(late)))
    assert activity.rolling_active_customers(summaries).collect() == whole
    assert jobs.add_late_lines(spark, lines.filter(late)).collect() == whole  # they were there already


def test_no_lines_give_no_dates(spark):
    empty = activity.daily_summaries(spark.createDataFrame([], INVOICE_LINES))
    assert activity.rolling_active_customers(empty).collect() == []
