"""Active customers over rolling periods, from one small stored summary per day.

A day's summary is a sketch of the customers who bought or returned something on it.  Sketches
merge: a period's customers are counted from the summaries of its days, without the invoice lines.
Late lines are added as further rows of their own days; a customer who is in both counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import HOME_MARKET, is_market, known_customer

# A sketch of 2^14 registers takes up to 16 kB and errs by about 0.8%.
SKETCH_SIZE = 14


def daily_summaries(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    """A sketch of each day's known customers in one market: ``(invoice_date, customers)``."""
    return (lines.filter(is_market(market) & known_customer())
            .groupBy(F.to_date("invoice_ts").alias("invoice_date"))
            .agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")))


def rolling_active_customers(summaries: DataFrame, periods: Sequence[int] = (7, 30)) -> DataFrame:
    """Estimated distinct customers over the last days, for each date between the first and last.

    A merged sketch is merged with itself once more.  Its estimate then comes from the registers
    alone and not from the order in which they were filled.
    """
    dates = summaries.agg(F.min("invoice_date").alias("a"), F.max("invoice_date").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("invoice_date"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
    seen = (summaries.select("*", ages.alias("age"))
            .groupBy(F.date_add("invoice_date", F.col("age")).alias("invoice_date"))
            .agg(*[F.hll_union_agg(F.when(F.col("age") < days, F.col("customers"))).alias(f"last_{days}")
                   for days in periods]))
    return dates.join(seen, "invoice_date", "left").select("invoice_date", *[
        F.coalesce(F.hll_sketch_estimate(F.hll_union(f"last_{days}", f"last_{days}")), F.lit(0))
        .cast("bigint").alias(f"active_{days}_days") for days in periods]).orderBy("invoice_date")


ROLLING_ACTIVE_CUSTOMERS_SQL = """
WITH active AS (
  SELECT DISTINCT CAST(invoice_ts AS DATE) AS day, customer_id FROM invoice_lines
  WHERE country = 'United Kingdom' AND customer_id IS NOT NULL
), dates AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS invoice_date
  FROM active
)
SELECT invoice_date, count(DISTINCT customer_id) FILTER (day > invoice_date - 7) AS active_7_days,
       count(DISTINCT customer_id) AS active_30_days
FROM dates LEFT JOIN active ON day BETWEEN invoice_date - 29 AND invoice_date
GROUP BY invoice_date
"""
