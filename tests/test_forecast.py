"""Daily revenue forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import forecast
from tillroll.sources.tables import INVOICE_LINES, read_invoice_lines


def test_trend_and_weekdays_are_found(spark):
    # Made-up revenue: a rising line, twenty more on Fridays, and no sales on Sundays.
    def revenue(day):
        return 0.0 if day.weekday() == 6 else 100.0 + (day - dt.date(2011, 1, 3)).days + 20 * (day.weekday() == 4)

    days = [dt.date(2011, 1, 3) + dt.timedelta(i) for i in range(70)]
    daily = spark.createDataFrame([(d, revenue(d)) for d in days if d.weekday() != 6] + [
        (dt.date(2011, 4, 1), 1e9)], "invoice_date date, revenue double")
    got = {r.invoice_date: r.forecast for r in forecast.forecast_days(daily, "2011-03-14", "2011-03-21").collect()}
    assert len(got) == 7
    for day, value in got.items():
        assert value == pytest.approx(revenue(day), abs=40)
    assert got[dt.date(2011, 3, 18)] - got[dt.date(2011, 3, 17)] == pytest.approx(21, abs=2)


def test_forecast_uses_only_earlier_rows_and_beats_the_mean(spark, sf001):
    rows = jobs.forecast_daily_revenue(spark, sf001).collect()
    assert [r.invoice_date for r in rows] == [dt.date(2011, 11, 1) + dt.timedelta(i) for i in range(61)]
    assert all((r.revenue is None) == (r.invoice_date.month == 12) and r.forecast is not None for r in rows)
    (error,) = spark.table("tillroll.daily_forecast_error").collect()
    assert error.forecast_error < error.mean_error
    early = read_invoice_lines(spark, sf001).filter(F.col("invoice_ts") < "2011-11-01")
    cut = forecast.forecast_daily_revenue(early).collect()
    assert [r.forecast for r in cut[:30]] == pytest.approx([r.forecast for r in rows[:30]])
    assert {r.revenue for r in cut[:30]} == {0.0}


def test_no_lines_give_no_forecast(spark):
    rows = forecast.forecast_daily_revenue(spark.createDataFrame([], INVOICE_LINES)).collect()
    assert len(rows) == 61 and {r.forecast for r in rows} == {None}
