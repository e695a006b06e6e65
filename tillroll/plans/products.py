"""Products: which earn most, which are bought together, and which come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_cancellation, whole_days
from tillroll.operators.ranking import running_totals
from tillroll.session import durable

# Pairs are reported from this many baskets in a hundred on.
LEAST_PERCENT = 1


def products_by_revenue(lines: DataFrame) -> DataFrame:
    """All products from the best-selling down, with the revenue share of those up to each.

    Revenue is summed as decimals, so that equal revenues tie whatever order lines come in.
    Lines are first summed per product and description: a product that makes up much of the table
    is a few rows by the time its descriptions are compared.
    """
    revenue = F.col("quantity").cast("decimal(15,0)") * F.col("unit_price").cast("decimal(16,6)")
    named = (lines.filter(F.col("stock_code").rlike("^[0-9]")).groupBy("stock_code", "description")
             .agg(F.count("*").alias("uses"), F.sum("quantity").alias("quantity"),
                  F.sum(revenue).alias("revenue")))
    by_use = F.when(F.col("description").isNotNull(), F.struct(-F.col("uses"), F.col("description")))
    products = named.groupBy("stock_code").agg(
        F.min(by_use)["description"].alias("description"), F.sum("quantity").alias("quantity"),
        F.round(F.sum("revenue"), 3).alias("revenue"))
    ranked = running_totals(products, [F.desc("revenue"), F.asc("stock_code")], "revenue_rank",
                            {"so_far": "revenue"})
    total = products.agg(F.sum("revenue").cast("double").alias("total"))
    return ranked.join(F.broadcast(total)).select(
        "stock_code", "description", "quantity", F.col("revenue").cast("double").alias("revenue"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        F.when(F.col("total") > 0, F.col("so_far").cast("double") / F.col("total")).alias("cumulative_share"),
    ).orderBy("revenue_rank")


def match_returns_to_purchases(lines: DataFrame) -> DataFrame:
    """Each returned line with the customer's last earlier purchase of that product.

    Only the distinct times at which a customer bought or returned a product are put in order,
    so a customer with a large share of all lines makes no large window.
    """
    returned = is_cancellation()
    bought = ~returned & (F.col("quantity") > 0)
    key = ["customer_id", "stock_code", "invoice_ts"]
    times = (lines.filter(F.col("customer_id").isNotNull() & (returned | bought)).groupBy(*key)
             .agg(F.bool_or(bought).alias("bought"), F.bool_or(returned).alias("returned")))
    earlier = (Window.partitionBy("customer_id", "stock_code").orderBy("invoice_ts")
               .rowsBetween(Window.unboundedPreceding, -1))
    last = (times.withColumn("purchase_ts", F.max(F.when(F.col("bought"), F.col("invoice_ts")))
                             .over(earlier))
            .filter("returned").select(*key, "purchase_ts"))
    return (lines.filter(returned)
            .select("file_name", "line_no", "invoice_no", "quantity", *key)
            .dropDuplicates(["file_name", "line_no"]).join(last, key, "left")
            .select("file_name", "line_no", "invoice_no", "customer_id", "stock_code", "quantity",
                    F.col("invoice_ts").alias("return_ts"), "purchase_ts",
                    whole_days("purchase_ts", "invoice_ts").alias("days_to_return")))


def products_bought_together(lines: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Pairs of products that share at least ``least_percent`` of all baskets.

    A pair can't be more frequent than either of its products, so rare products are dropped
    before pairs are made.  Each frequent product takes up its share of the mean basket, which
    bounds their number however many products there are.
    """
    items = durable(lines.filter((F.col("quantity") > 0) & F.col("stock_code").rlike("^[0-9]"))
                    .select("invoice_no", "stock_code").distinct())
    total = items.agg(F.count_distinct("invoice_no")).first()[0]
    frequent = durable(items.groupBy("stock_code").agg(F.count("*").alias("baskets"))
                       .filter(F.col("baskets") * 100 >= total * least_percent))
    baskets = (items.join(frequent.select("stock_code"), "stock_code").groupBy("invoice_no")
               .agg(F.sort_array(F.collect_list("stock_code")).alias("products")))
    pairs = (baskets.select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products")))
                     .alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
             .filter(F.col("baskets") * 100 >= total * least_percent))
    for side in "ab":
        pairs = pairs.join(frequent.select(F.col("stock_code").alias(f"product_{side}"),
                                           F.col("baskets").alias(f"baskets_{side}")),
                           f"product_{side}")
    both, a, b = (F.col(c).cast("double") for c in ("baskets", "baskets_a", "baskets_b"))
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                        (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"),
                        (both * total / (a * b)).alias("lift"))


PRODUCTS_BY_REVENUE_SQL = """
WITH named AS (
  SELECT stock_code, description, count(*) AS uses, sum(quantity) AS quantity,
         sum(quantity * CAST(unit_price AS DECIMAL(16, 3))) AS revenue
  FROM invoice_lines WHERE regexp_matches(stock_code, '^[0-9]') GROUP BY 1, 2
), best AS (
  SELECT stock_code, description,
         row_number() OVER (PARTITION BY stock_code ORDER BY uses DESC, description) AS n
  FROM named WHERE description IS NOT NULL
), products AS (
  SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS quantity, sum(revenue) AS revenue FROM named GROUP BY 1
)
SELECT stock_code, description, quantity, CAST(revenue AS DOUBLE) AS revenue,
       CAST(row_number() OVER best_first AS INTEGER) AS revenue_rank,
       CASE WHEN sum(revenue) OVER () > 0
            THEN CAST(sum(revenue) OVER best_first AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END
       AS cumulative_share
FROM products LEFT JOIN (SELECT stock_code, description FROM best WHERE n = 1) USING (stock_code)
WINDOW best_first AS (ORDER BY revenue DESC, stock_code)
"""

MATCH_RETURNS_TO_PURCHASES_SQL = """
WITH returns AS (
  SELECT DISTINCT file_name, line_no, invoice_no, customer_id, stock_code, quantity, invoice_ts
  FROM invoice_lines WHERE starts_with(invoice_no, 'C')
), purchases AS (
  SELECT DISTINCT customer_id, stock_code, invoice_ts AS purchase_ts
  FROM invoice_lines WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0
), matched AS (
  SELECT r.*, (SELECT max(purchase_ts) FROM purchases p WHERE p.customer_id = r.customer_id
               AND p.stock_code = r.stock_code AND p.purchase_ts < r.invoice_ts) AS purchase_ts
  FROM returns r
)
SELECT file_name, line_no, invoice_no, customer_id, stock_code, quantity, invoice_ts AS return_ts,
       purchase_ts, CAST(floor(epoch(invoice_ts - purchase_ts) / 86400) AS BIGINT) AS days_to_return
FROM matched
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT invoice_no, stock_code FROM invoice_lines
  WHERE quantity > 0 AND regexp_matches(stock_code, '^[0-9]')
), total AS (SELECT count(DISTINCT invoice_no) AS n FROM items),
single AS (SELECT stock_code, count(*) AS baskets FROM items GROUP BY 1),
pairs AS (
  SELECT x.stock_code AS product_a, y.stock_code AS product_b, count(*) AS baskets
  FROM items x JOIN items y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code
  GROUP BY 1, 2
)
SELECT product_a, product_b, pairs.baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       pairs.baskets / a.baskets AS confidence_ab, pairs.baskets / b.baskets AS confidence_ba,
       pairs.baskets * n / (a.baskets * b.baskets) AS lift
FROM pairs JOIN single a ON a.stock_code = product_a JOIN single b ON b.stock_code = product_b, total
WHERE 100 * pairs.baskets >= n
"""
