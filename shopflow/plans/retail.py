"""The core retail questions: revenue by day, order counts, totals, best product and customers.

Inputs use the declared column names (``shopflow.schemas``). Every function returns a lazy
DataFrame; nothing is collected. Aggregations run partial-then-final (map-side combine), so a hot
key (a wholesale customer, a best-selling product) costs one partial row per task, not a skewed
reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.fields import calendar_date, format_label
from shopflow.functions.money import money_sum
from shopflow.functions.status import normalize_status
from shopflow.operators.joins import attach_scalar
from shopflow.operators.ranking import argmax_row, number_sorted, top_k, top_n_per_key


def join_inner(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order paired with each of its item lines (equal non-null order_id)."""
    o = orders.select("order_id", "order_date", "customer_id", "order_status")
    i = items.select("order_id", "order_item_id", "product_id", "quantity", "subtotal")
    return o.join(i, "order_id", "inner").select(
        "order_id", "order_date", "customer_id", "order_status",
        "order_item_id", "product_id", "quantity", "subtotal")


def join_customer_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One sale per item line with the order's calendar day and customer."""
    return join_inner(orders, items).select(
        calendar_date("order_date").alias("order_date"), "customer_id", "subtotal")


def order_revenue(items: DataFrame) -> DataFrame:
    """Revenue per order id of the item table (orphan ids included): exact sum, null if all null."""
    return items.groupBy("order_id").agg(money_sum("subtotal").alias("revenue"))


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum of item subtotals per calendar day of the order time.

    Items are first summed per order (partial aggregation shrinks the larger side before the
    join), then joined to dated orders and summed per day.
    """
    per_order = items.groupBy("order_id").agg(F.sum("subtotal").alias("rev"))
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", calendar_date("order_date").alias("order_date"))
    return (dated.join(per_order, "order_id")
            .groupBy("order_date").agg(money_sum("rev").alias("revenue")))


def daily_order_count(orders: DataFrame) -> DataFrame:
    """Orders per calendar day, with or without items; undated orders left out."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(calendar_date("order_date").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def total_revenue(items: DataFrame) -> DataFrame:
    """One row: exact sum of every subtotal (orphans and repeated rows count)."""
    return items.agg(money_sum("subtotal").alias("revenue"))


def total_quantity(items: DataFrame) -> DataFrame:
    return items.agg(F.sum("quantity").cast("bigint").alias("total_quantity"))


def max_priced_product(products: DataFrame) -> DataFrame:
    """The whole product row with the greatest price; ties to the lowest product_id."""
    return argmax_row(products, "price", ["product_id"])


def average_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Total item revenue divided by the number of order rows (orders without items count)."""
    n = orders.agg(F.count(F.lit(1)).alias("_n"))
    r = items.agg(money_sum("subtotal").alias("_r"))
    return attach_scalar(n, r).select(
        F.try_divide(F.col("_r").cast("double"), F.col("_n").cast("double"))
        .alias("average_revenue"))


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per status text exactly as stored; null forms its own row."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))


def orders_by_status_normalized(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(normalize_status("order_status").alias("status"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def status_labels(orders: DataFrame) -> DataFrame:
    """Report lines such as ``COMPLETE, 31`` for each stored status."""
    return orders_by_status(orders).select(
        "order_status", format_label("order_status", "order_count").alias("label"))


def top_customer_by_line(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per day, the customer owning the single largest item subtotal (not summed).

    Each order's largest subtotal is taken first, so the join carries one row per order; the
    per-day winner then comes from a window whose partial limit runs before the shuffle.
    """
    best_line = (items.where(F.col("subtotal").isNotNull())
                 .groupBy("order_id").agg(F.max("subtotal").alias("revenue")))
    sales = (orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
             .select("order_id", calendar_date("order_date").alias("order_date"), "customer_id")
             .join(best_line, "order_id"))
    return top_n_per_key(sales, ["order_date"],
                         [F.col("revenue").desc(), F.col("customer_id").asc()], 1).select(
        "order_date", "customer_id", "revenue")


def top_customer_by_spend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per day, the customer with the largest summed item revenue; ties to the lowest id."""
    per_order = items.groupBy("order_id").agg(F.sum("subtotal").alias("rev"))
    spend = (orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
             .select("order_id", calendar_date("order_date").alias("order_date"), "customer_id")
             .join(per_order, "order_id")
             .groupBy("order_date", "customer_id").agg(money_sum("rev").alias("revenue"))
             .where(F.col("revenue").isNotNull()))
    return top_n_per_key(spend, ["order_date"],
                         [F.col("revenue").desc(), F.col("customer_id").asc()], 1).select(
        "order_date", "customer_id", "revenue")


def orders_ranked_by_revenue(items: DataFrame) -> DataFrame:
    """Orders of the item table ranked by revenue, highest first, null last, ties by id."""
    return number_sorted(order_revenue(items),
                         [F.col("revenue").desc_nulls_last(), F.col("order_id").asc()])


def daily_counts_latest_first(orders: DataFrame) -> DataFrame:
    return number_sorted(daily_order_count(orders), [F.col("order_date").desc()])


def best_revenue_days(orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    return top_k(daily_revenue(orders, items),
                 [F.col("revenue").desc_nulls_last(), F.col("order_date").asc()], k).select(
        "position", "order_date", "revenue")


# DuckDB statements stating the same results over the tables registered under their own names.
DAILY_REVENUE_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_date, CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue
FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_date IS NOT NULL
GROUP BY 1
"""

DAILY_ORDER_COUNT_SQL = """
SELECT CAST(order_date AS DATE) AS order_date, COUNT(*) AS order_count
FROM retail_orders WHERE order_date IS NOT NULL GROUP BY 1
"""

TOTAL_REVENUE_SQL = """
SELECT CAST(SUM(subtotal) AS DECIMAL(38,2)) AS revenue FROM order_items
"""

TOTAL_QUANTITY_SQL = """
SELECT CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM order_items
"""

MAX_PRICED_PRODUCT_SQL = """
SELECT * FROM products WHERE price IS NOT NULL ORDER BY price DESC, product_id LIMIT 1
"""

AVERAGE_REVENUE_SQL = """
SELECT CAST((SELECT SUM(subtotal) FROM order_items) AS DOUBLE)
       / NULLIF((SELECT COUNT(*) FROM retail_orders), 0) AS average_revenue
"""

ORDERS_BY_STATUS_SQL = """
SELECT order_status, COUNT(*) AS order_count FROM retail_orders GROUP BY 1
"""

ORDERS_BY_STATUS_NORMALIZED_SQL = """
SELECT NULLIF(UPPER(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')), '') AS status,
       COUNT(*) AS order_count
FROM retail_orders GROUP BY 1
"""

STATUS_LABELS_SQL = """
SELECT order_status, COALESCE(order_status, 'null') || ', ' || CAST(COUNT(*) AS VARCHAR) AS label
FROM retail_orders GROUP BY 1
"""

TOP_CUSTOMER_BY_LINE_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_date, o.customer_id, i.subtotal AS revenue
FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_date IS NOT NULL AND o.customer_id IS NOT NULL AND i.subtotal IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY CAST(o.order_date AS DATE)
                           ORDER BY i.subtotal DESC, o.customer_id) = 1
"""

TOP_CUSTOMER_BY_SPEND_SQL = """
WITH spend AS (
  SELECT CAST(o.order_date AS DATE) AS order_date, o.customer_id,
         CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue
  FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
  WHERE o.order_date IS NOT NULL AND o.customer_id IS NOT NULL
  GROUP BY 1, 2 HAVING SUM(i.subtotal) IS NOT NULL)
SELECT * FROM spend
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_date ORDER BY revenue DESC, customer_id) = 1
"""

JOIN_INNER_SQL = """
SELECT o.order_id, o.order_date, o.customer_id, o.order_status,
       i.order_item_id, i.product_id, i.quantity, i.subtotal
FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
"""

JOIN_CUSTOMER_SALES_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_date, o.customer_id, i.subtotal
FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
"""

ORDER_REVENUE_SQL = """
SELECT order_id, CAST(SUM(subtotal) AS DECIMAL(38,2)) AS revenue FROM order_items GROUP BY 1
"""

ORDERS_RANKED_BY_REVENUE_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, order_id) AS position, order_id, revenue
FROM (SELECT order_id, CAST(SUM(subtotal) AS DECIMAL(38,2)) AS revenue FROM order_items GROUP BY 1)
"""

DAILY_COUNTS_LATEST_FIRST_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY order_date DESC) AS position, order_date, order_count
FROM (SELECT CAST(order_date AS DATE) AS order_date, COUNT(*) AS order_count
      FROM retail_orders WHERE order_date IS NOT NULL GROUP BY 1)
"""

BEST_REVENUE_DAYS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, order_date) AS position, order_date, revenue
FROM (SELECT CAST(o.order_date AS DATE) AS order_date, CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue
      FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
      WHERE o.order_date IS NOT NULL GROUP BY 1)
ORDER BY position LIMIT 10
"""

DAILY_ORDER_COUNT_LABELLED_SQL = """
SELECT CAST(order_date AS DATE) AS "Order Date", COUNT(*) AS "Number of Orders"
FROM retail_orders WHERE order_date IS NOT NULL GROUP BY 1
"""
