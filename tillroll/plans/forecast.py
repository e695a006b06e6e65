"""Expected revenue per day, from the trend and the weekdays of the days before.

Lines collapse to one row per day, so all that follows works on a few rows for each year.  Days
without sales count as days of no revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_revenue, ts_literal
from tillroll.session import durable

TESTED, INCOMPLETE, END = "2011-11-01", "2011-12-01", "2012-01-01"


def forecast_days(daily: DataFrame, start: str, end: str) -> DataFrame:
    """``forecast`` for each ``invoice_date`` from ``start`` up to ``end`` (not included).

    ``daily`` has the revenue of days with sales; only those before ``start`` are used.  A forecast
    is the value of a straight line through all days, moved by the mean distance of its weekday
    from that line.  It is null if there are no earlier days.
    """
    first, last = F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)
    date, day = F.col("invoice_date"), F.datediff("invoice_date", first)
    past = daily.filter(date < first)
    calendar = past.agg(F.min(date).alias("d")).select(
        F.explode(F.sequence("d", F.date_sub(first, 1))).alias("invoice_date"))
    history = (calendar.join(past, "invoice_date", "left")
               .select("invoice_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), day.alias("day")))
    slope, revenue, middle = history.agg(F.coalesce(F.regr_slope("revenue", "day"), F.lit(0.0)),
                                         F.avg("revenue"), F.avg("day")).first()
    line = (F.lit(revenue).cast("double")
            + F.lit(slope) * (day - F.lit(middle).cast("double")))
    weekdays = (history.groupBy(F.weekday("invoice_date").alias("weekday"))
                .agg(F.avg(F.col("revenue") - line).alias("effect")))
    wanted = daily.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("invoice_date"))
    return (wanted.withColumn("weekday", F.weekday("invoice_date")).join(weekdays, "weekday", "left")
            .select("invoice_date", (line + F.coalesce("effect", F.lit(0.0))).alias("forecast")))


def forecast_daily_revenue(lines: DataFrame, tested: str = TESTED, incomplete: str = INCOMPLETE,
                           end: str = END) -> DataFrame:
    """Revenue and forecast per day of a known month and of the incomplete one after it.

    Rows dated ``incomplete`` or later are ignored, and revenue is null from there on.
    """
    daily = durable(lines.filter(F.col("invoice_ts") < ts_literal(incomplete))
                    .groupBy(F.to_date("invoice_ts").alias("invoice_date"))
                    .agg(F.sum(line_revenue()).alias("revenue")))
    days = forecast_days(daily, tested, incomplete).union(forecast_days(daily, incomplete, end))
    known = F.when(F.col("invoice_date") < F.lit(incomplete).cast("date"),
                   F.coalesce("revenue", F.lit(0.0)))
    return (days.join(daily, "invoice_date", "left")
            .select("invoice_date", known.alias("revenue"), "forecast").orderBy("invoice_date"))


def forecast_error(forecast: DataFrame, lines: DataFrame, tested: str = TESTED) -> DataFrame:
    """Mean absolute error over the known month, beside that of the mean revenue of earlier days."""
    before = lines.filter(F.col("invoice_ts") < ts_literal(tested))
    days = F.datediff(F.lit(tested).cast("date"), F.to_date(F.min("invoice_ts")))
    mean = before.agg((F.sum(line_revenue()) / days).alias("mean")).first()["mean"]
    return forecast.filter(F.col("revenue").isNotNull()).agg(
        F.avg(F.abs(F.col("revenue") - F.col("forecast"))).alias("forecast_error"),
        F.avg(F.abs(F.col("revenue") - F.lit(mean).cast("double"))).alias("mean_error"))
