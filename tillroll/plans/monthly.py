"""Monthly business metrics: revenue, growth, active customers, units, line means.

Revenue and growth cover every market; the customer, unit and line-mean
metrics cover one market.  All of a month's metrics come out of one
two-level aggregation: the first level groups lines by
``(year_month, market flag, customer)`` with map-side partial aggregation, so a
customer with millions of lines collapses to one row per month before the
shuffle; the second level groups those few rows by month.  Month-over-month
growth is a ``lag`` over the month series, a window over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (HOME_MARKET, is_cancellation, is_market,
                                        line_revenue, year_month)

# Month keys from this one on are hidden from the growth report.
GROWTH_BEFORE = 201112


def typed_transactions(lines: DataFrame) -> DataFrame:
    """The canonical transaction view: every loaded line with month key and revenue.

    Nothing is filtered: returns, zero prices, anonymous and repeated lines stay.
    """
    return lines.select(
        "invoice_no", "customer_id", "invoice_ts", "quantity",
        F.col("unit_price").cast("double").alias("unit_price"), "country",
        year_month("invoice_ts").alias("year_month"),
        line_revenue().alias("revenue"),
    )


def _growth(revenue: F.Column, prev: F.Column) -> F.Column:
    """revenue / previous - 1; null for the first month or a zero base."""
    return F.try_divide(revenue, prev) - F.lit(1.0)


def with_growth(monthly: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Add ``growth`` against the previous *observed* month (per partition key)."""
    w = Window.orderBy("year_month")
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy("year_month")
    return monthly.withColumn("growth", _growth(F.col("revenue"), F.lag("revenue").over(w)))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per month over all markets; can be negative."""
    return (lines.groupBy(year_month().alias("year_month"))
            .agg(F.sum(line_revenue()).alias("revenue")).orderBy("year_month"))


def monthly_growth(lines: DataFrame, before: int = GROWTH_BEFORE) -> DataFrame:
    """Month-over-month revenue growth, shown for months before ``before``.

    Growth is computed over all months first, so the first shown month still
    compares with its predecessor.
    """
    grown = with_growth(monthly_revenue(lines))
    return (grown.filter(F.col("year_month") < before)
            .select("year_month", "revenue", "growth").orderBy("year_month"))


def _market_lines(lines: DataFrame, market: str) -> DataFrame:
    return lines.filter(is_market(market))


def monthly_active_customers(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    """Distinct known customers per month in one market (0 if only anonymous lines)."""
    per_customer = (_market_lines(lines, market)
                    .select(year_month().alias("year_month"), "customer_id").distinct())
    return (per_customer.groupBy("year_month")
            .agg(F.count("customer_id").alias("active_customers")).orderBy("year_month"))


def monthly_quantity(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    """Net units per month in one market; returns subtract."""
    return (_market_lines(lines, market).groupBy(year_month().alias("year_month"))
            .agg(F.sum("quantity").alias("quantity")).orderBy("year_month"))


def monthly_avg_line_revenue(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    """Mean revenue per line (not per invoice) per month in one market."""
    return (_market_lines(lines, market).groupBy(year_month().alias("year_month"))
            .agg(F.avg(line_revenue()).alias("avg_line_revenue")).orderBy("year_month"))


def _monthly_partials(lines: DataFrame, keys: list) -> DataFrame:
    """First aggregation level: one row per (keys, month, customer)."""
    return (lines.groupBy(*keys, year_month().alias("year_month"), "customer_id")
            .agg(F.sum(line_revenue()).alias("revenue"),
                 F.sum("quantity").alias("quantity"),
                 F.count(F.lit(1)).alias("lines")))


def monthly_business_report(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    """Revenue and growth over all markets, plus one market's customers, units and line mean.

    The market metrics are null for a month without lines in that market.
    """
    partial = _monthly_partials(lines, [is_market(market).alias("home")])
    home = F.col("home")
    monthly = (partial.groupBy("year_month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(home, F.col("lines"))).alias("home_lines"),
        F.count(F.when(home, F.col("customer_id"))).alias("home_customers"),
        F.sum(F.when(home, F.col("quantity"))).alias("quantity"),
        F.sum(F.when(home, F.col("revenue"))).alias("home_revenue"),
    ))
    has_home = F.col("home_lines") > 0
    return with_growth(monthly).select(
        "year_month", "revenue", "growth",
        F.when(has_home, F.col("home_customers")).alias("active_customers"),
        F.col("quantity"),
        F.try_divide(F.col("home_revenue"), F.col("home_lines")).alias("avg_line_revenue"),
    ).orderBy("year_month")


def monthly_metrics_by_market(lines: DataFrame) -> DataFrame:
    """Every monthly metric for every market (the country value exactly as stored)."""
    partial = _monthly_partials(lines, ["country"])
    monthly = (partial.groupBy("country", "year_month").agg(
        F.sum("revenue").alias("revenue"),
        F.count("customer_id").alias("active_customers"),
        F.sum("quantity").alias("quantity"),
        F.sum("lines").alias("lines"),
    ))
    return with_growth(monthly, ["country"]).select(
        "country", "year_month", "revenue", "growth", "active_customers", "quantity",
        (F.col("revenue") / F.col("lines")).alias("avg_line_revenue"),
    ).orderBy("country", "year_month")


def returns_by_month(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue of cancellation invoices per month, all markets."""
    cancel = is_cancellation()
    return (lines.groupBy(year_month().alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(cancel, F.lit(1))).alias("cancel_lines"),
        F.coalesce(-F.sum(F.when(cancel, F.col("quantity"))), F.lit(0)).alias("returned_units"),
        F.coalesce(F.sum(F.when(cancel, line_revenue())), F.lit(0.0)).alias("returned_revenue"),
    ).withColumn("cancel_share", F.col("cancel_lines") / F.col("lines")).orderBy("year_month"))


def _month_index(c: str) -> F.Column:
    """Months since year 0 for a ``yyyymm`` key, so differences count calendar months."""
    return (F.col(c) / 100).cast("int") * 12 + F.col(c) % 100


def monthly_customer_movements(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    """New, retained, reactivated and lost customers of one market per month, with their revenue.

    Lines collapse to one row per customer and month first.  Months without lines between the
    first and the last have a row too.
    """
    month = F.year("invoice_ts") * 12 + F.month("invoice_ts") - 1
    spent = (_market_lines(lines, market).filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id", month.alias("month")).agg(F.sum(line_revenue()).alias("revenue")))
    own = Window.partitionBy("customer_id").orderBy("month")
    seen = spent.select("month", "revenue", F.lag("month").over(own).alias("before"),
                        F.lead("month").over(own).alias("after"))
    new = F.col("before").isNull()
    counts = {"active_customers": F.count("*"), "new_customers": F.count_if(new),
              "retained_customers": F.count_if(F.col("before") == F.col("month") - 1),
              "staying": F.count_if(F.col("after") == F.col("month") + 1),
              "new_revenue": F.sum(F.when(new, F.col("revenue")).otherwise(0.0)),
              "existing_revenue": F.sum(F.when(new, 0.0).otherwise(F.col("revenue")))}
    monthly = seen.groupBy("month").agg(*[c.alias(name) for name, c in counts.items()])
    series = Window.orderBy("month")
    until = F.coalesce(F.lead("month").over(series) - 1, F.col("month"))
    monthly = (monthly.withColumn("until", until)
               .withColumn("shown", F.explode(F.sequence("month", "until")))
               .select(F.col("shown").alias("month"), *[
                   F.when(F.col("shown") == F.col("month"), F.col(name)).otherwise(0).alias(name)
                   for name in counts]))
    lost = F.lag(F.col("active_customers") - F.col("staying"), 1, 0).over(series)
    return monthly.select(
        (F.floor(F.col("month") / 12) * 100 + F.col("month") % 12 + 1).cast("int").alias("year_month"),
        "active_customers", "new_customers", "retained_customers",
        (F.col("active_customers") - F.col("new_customers") - F.col("retained_customers"))
        .alias("reactivated_customers"), lost.cast("bigint").alias("lost_customers"),
        F.try_divide(F.col("retained_customers").cast("double"),
                     F.lag("active_customers").over(series)).alias("retention_rate"),
        "new_revenue", "existing_revenue")


def cohort_retention(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    """Customers of each first-purchase-month cohort active in each later month."""
    activity = (lines.filter(is_market(market) & F.col("customer_id").isNotNull())
                .select("customer_id", year_month().alias("year_month")).distinct())
    cohorts = activity.withColumn(
        "cohort_month", F.min("year_month").over(Window.partitionBy("customer_id")))
    counts = cohorts.groupBy("cohort_month", "year_month").agg(
        F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("year_month") == F.col("cohort_month"), F.col("customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "year_month",
        (_month_index("year_month") - _month_index("cohort_month")).cast("int").alias("months_since"),
        "customers", size.alias("cohort_size"),
    )


def approx_monthly_active_customers(lines: DataFrame, market: str = HOME_MARKET,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct known customers per month in one market.

    The sketch merges by register maximum, so the estimate does not depend on
    row order or partitioning, and its memory per month is fixed by ``rsd``.
    """
    return (_market_lines(lines, market).groupBy(year_month().alias("year_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers_est")))


# The same queries in SQL (DuckDB dialect) over ``invoice_lines``, used by the tests as oracles.
MONTHLY_REVENUE_SQL = """
SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
       SUM(quantity * unit_price) AS revenue
FROM invoice_lines GROUP BY 1
"""

MONTHLY_GROWTH_SQL = """
WITH m AS (
  SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
         SUM(quantity * unit_price) AS revenue
  FROM invoice_lines GROUP BY 1),
g AS (
  SELECT year_month, revenue,
         CASE WHEN LAG(revenue) OVER (ORDER BY year_month) = 0 THEN NULL
              ELSE revenue / LAG(revenue) OVER (ORDER BY year_month) - 1 END AS growth
  FROM m)
SELECT * FROM g WHERE year_month < 201112
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
       COUNT(DISTINCT customer_id) AS active_customers
FROM invoice_lines WHERE country = 'United Kingdom' GROUP BY 1
"""

MONTHLY_QUANTITY_SQL = """
SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
       CAST(SUM(quantity) AS BIGINT) AS quantity
FROM invoice_lines WHERE country = 'United Kingdom' GROUP BY 1
"""

MONTHLY_AVG_LINE_REVENUE_SQL = """
SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
       AVG(quantity * unit_price) AS avg_line_revenue
FROM invoice_lines WHERE country = 'United Kingdom' GROUP BY 1
"""

MONTHLY_BUSINESS_REPORT_SQL = """
WITH m AS (
  SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
         SUM(quantity * unit_price) AS revenue,
         COUNT(*) FILTER (WHERE country = 'United Kingdom') AS home_lines,
         COUNT(DISTINCT customer_id) FILTER (WHERE country = 'United Kingdom') AS ac,
         CAST(SUM(quantity) FILTER (WHERE country = 'United Kingdom') AS BIGINT) AS quantity,
         AVG(quantity * unit_price) FILTER (WHERE country = 'United Kingdom') AS avg_line_revenue
  FROM invoice_lines GROUP BY 1)
SELECT year_month, revenue,
       CASE WHEN LAG(revenue) OVER (ORDER BY year_month) = 0 THEN NULL
            ELSE revenue / LAG(revenue) OVER (ORDER BY year_month) - 1 END AS growth,
       CASE WHEN home_lines > 0 THEN ac END AS active_customers,
       quantity, avg_line_revenue
FROM m
"""

MONTHLY_METRICS_BY_MARKET_SQL = """
WITH m AS (
  SELECT country, CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
         SUM(quantity * unit_price) AS revenue,
         COUNT(DISTINCT customer_id) AS active_customers,
         CAST(SUM(quantity) AS BIGINT) AS quantity,
         AVG(quantity * unit_price) AS avg_line_revenue
  FROM invoice_lines GROUP BY 1, 2)
SELECT country, year_month, revenue,
       CASE WHEN LAG(revenue) OVER (PARTITION BY country ORDER BY year_month) = 0 THEN NULL
            ELSE revenue / LAG(revenue) OVER (PARTITION BY country ORDER BY year_month) - 1
       END AS growth,
       active_customers, quantity, avg_line_revenue
FROM m
"""

RETURNS_BY_MONTH_SQL = """
SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE invoice_no LIKE 'C%') AS cancel_lines,
       CAST(COALESCE(-SUM(quantity) FILTER (WHERE invoice_no LIKE 'C%'), 0) AS BIGINT) AS returned_units,
       COALESCE(SUM(quantity * unit_price) FILTER (WHERE invoice_no LIKE 'C%'), 0) AS returned_revenue,
       (COUNT(*) FILTER (WHERE invoice_no LIKE 'C%'))::DOUBLE / COUNT(*) AS cancel_share
FROM invoice_lines GROUP BY 1
"""

COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id,
         CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month
  FROM invoice_lines
  WHERE country = 'United Kingdom' AND customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(year_month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, a.year_month,
       CAST((a.year_month // 100) * 12 + a.year_month % 100
            - ((c.cohort_month // 100) * 12 + c.cohort_month % 100) AS INTEGER) AS months_since,
       COUNT(*) AS customers, ANY_VALUE(s.cohort_size) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""

TYPED_TRANSACTIONS_SQL = """
SELECT invoice_no, customer_id, invoice_ts, quantity, unit_price, country,
       CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month,
       quantity * unit_price AS revenue
FROM invoice_lines
"""

MONTHLY_CUSTOMER_MOVEMENTS_SQL = """
WITH active AS (
  SELECT customer_id, date_trunc('month', invoice_ts) AS m, sum(quantity * unit_price) AS revenue
  FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL GROUP BY 1, 2
), months AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM active
), first AS (SELECT customer_id, min(m) AS f FROM active GROUP BY 1),
counted AS (
  SELECT months.m, count(a.customer_id) AS active_customers,
         count(a.customer_id) FILTER (f = a.m) AS new_customers,
         count(p.customer_id) AS retained_customers,
         coalesce(sum(a.revenue) FILTER (f = a.m), 0) AS new_revenue,
         coalesce(sum(a.revenue) FILTER (f < a.m), 0) AS existing_revenue
  FROM months LEFT JOIN active a ON a.m = months.m LEFT JOIN first USING (customer_id)
  LEFT JOIN active p ON p.customer_id = a.customer_id AND p.m = a.m - INTERVAL 1 MONTH
  GROUP BY 1
), before AS (SELECT *, lag(active_customers) OVER (ORDER BY m) AS previous FROM counted)
SELECT CAST(100 * year(m) + month(m) AS INT) AS year_month, active_customers, new_customers,
       retained_customers, active_customers - new_customers - retained_customers AS reactivated_customers,
       coalesce(previous - retained_customers, 0) AS lost_customers,
       retained_customers / nullif(previous, 0) AS retention_rate, new_revenue, existing_revenue
FROM before
"""
