"""Jobs for the core retail questions and the relational building blocks they use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.fields import choose_greater, fold_sum
from shopflow.functions.money import money_sum, zero_money
from shopflow.operators.joins import attach_scalar
from shopflow.operators.ranking import argmax_row, top_n_per_key
from shopflow.plans import retail
from shopflow.sources.tables import read_table


def _orders(spark, folder):
    return read_table(spark, folder, "retail_orders")


def _items(spark, folder):
    return read_table(spark, folder, "order_items")


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_revenue(_orders(spark, folder), _items(spark, folder))


def daily_order_count(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_order_count(_orders(spark, folder))


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.total_revenue(_items(spark, folder))


def total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return retail.total_quantity(_items(spark, folder))


def max_priced_product(spark: SparkSession, folder: str) -> DataFrame:
    return retail.max_priced_product(read_table(spark, folder, "products"))


def average_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.average_revenue(_orders(spark, folder), _items(spark, folder))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_by_status(_orders(spark, folder))


def orders_by_status_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_by_status_normalized(_orders(spark, folder))


def status_labels(spark: SparkSession, folder: str) -> DataFrame:
    return retail.status_labels(_orders(spark, folder))


def top_customer_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return retail.top_customer_by_line(_orders(spark, folder), _items(spark, folder))


def top_customer_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return retail.top_customer_by_spend(_orders(spark, folder), _items(spark, folder))


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    return retail.join_inner(_orders(spark, folder), _items(spark, folder))


def join_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    return retail.join_customer_sales(_orders(spark, folder), _items(spark, folder))


def order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order id of the item table (the keyed sum)."""
    return retail.order_revenue(_items(spark, folder))


def lines_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines per product id (the keyed count); null ids form one row."""
    return _items(spark, folder).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))


def order_subtotal_lists(spark: SparkSession, folder: str) -> DataFrame:
    """All non-null subtotals of each order, ascending, repeated rows kept.

    A per-order list is bounded by the order's own line count.
    """
    return _items(spark, folder).groupBy("order_id").agg(
        F.sort_array(F.collect_list("subtotal")).alias("subtotals"))


def order_subtotal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's gathered subtotal list folded to its sum (0.00 for an empty list)."""
    return order_subtotal_lists(spark, folder).select(
        "order_id", fold_sum("subtotals", zero_money()).alias("total"))


def largest_line(spark: SparkSession, folder: str) -> DataFrame:
    """The single item line with the greatest subtotal; ties to the lowest order_item_id."""
    return argmax_row(_items(spark, folder), "subtotal", ["order_item_id"])


def largest_line_per_order(spark: SparkSession, folder: str) -> DataFrame:
    items = _items(spark, folder).where(F.col("subtotal").isNotNull())
    best = top_n_per_key(items, ["order_id"],
                         [F.col("subtotal").desc(), F.col("order_item_id").asc()], 1)
    return best.select("order_id", "order_item_id", "product_id", "quantity", "subtotal",
                       "product_price")


def orders_ranked_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_ranked_by_revenue(_items(spark, folder))


def daily_counts_latest_first(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_counts_latest_first(_orders(spark, folder))


def best_revenue_days(spark: SparkSession, folder: str) -> DataFrame:
    return retail.best_revenue_days(_orders(spark, folder), _items(spark, folder), 10)


def preview_orders(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """A first look at ``n`` order rows, in no promised order."""
    return _orders(spark, folder).limit(n)


def order_keyed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each order as a keyed record: id, status and the constant 1."""
    return _orders(spark, folder).select(
        "order_id", "order_status", F.lit(1).cast("int").alias("one"))


def nested_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Item fields nested into one struct per line, keyed by order id."""
    return _items(spark, folder).select(
        "order_id",
        F.struct("order_item_id", "product_id", "quantity", "subtotal").alias("line"))


def revenue_first_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with the measure first: (amount, day)."""
    return daily_revenue(spark, folder).select(
        F.col("revenue").alias("amount"), F.col("order_date").alias("day"))


def larger_of_subtotal_and_price(spark: SparkSession, folder: str) -> DataFrame:
    return _items(spark, folder).select(
        "order_item_id", "subtotal", "product_price",
        choose_greater("subtotal", "product_price").alias("larger"))


def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Every item line with the grand total revenue attached and its share of it."""
    items = _items(spark, folder)
    total = items.agg(money_sum("subtotal").alias("total_revenue"))
    return attach_scalar(items.select("order_item_id", "subtotal"), total).select(
        "order_item_id", "subtotal", "total_revenue",
        F.when(F.col("total_revenue") != 0,
               F.col("subtotal").cast("double") / F.col("total_revenue").cast("double"))
        .alias("share"))


DAILY_COUNT_LABELS = ["Order Date", "Number of Orders"]


def daily_order_count_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order counts under display names (names may contain spaces), for a report."""
    return retail.daily_order_count(_orders(spark, folder)).toDF(*DAILY_COUNT_LABELS)


# DuckDB statements stating the same results over the tables registered under their own names.
ORDER_KEYED_RECORDS_SQL = """
SELECT order_id, order_status, CAST(1 AS INTEGER) AS one FROM retail_orders
"""

REVENUE_FIRST_BY_DAY_SQL = """
SELECT CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS amount, CAST(o.order_date AS DATE) AS day
FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_date IS NOT NULL GROUP BY 2
"""

LARGER_OF_SUBTOTAL_AND_PRICE_SQL = """
SELECT order_item_id, subtotal, product_price,
       CASE WHEN subtotal IS NULL OR product_price IS NULL THEN NULL
            WHEN subtotal > product_price THEN subtotal ELSE product_price END AS larger
FROM order_items
"""

REVENUE_SHARE_SQL = """
WITH t AS (SELECT CAST(SUM(subtotal) AS DECIMAL(38,2)) AS total_revenue FROM order_items)
SELECT i.order_item_id, i.subtotal, t.total_revenue,
       CASE WHEN t.total_revenue <> 0
            THEN CAST(i.subtotal AS DOUBLE) / CAST(t.total_revenue AS DOUBLE) END AS share
FROM order_items i, t
"""

LINES_PER_PRODUCT_SQL = "SELECT product_id, COUNT(*) AS lines FROM order_items GROUP BY 1"

ORDER_SUBTOTAL_LISTS_SQL = """
SELECT order_id, COALESCE(list(subtotal ORDER BY subtotal) FILTER (WHERE subtotal IS NOT NULL),
                          []) AS subtotals
FROM order_items GROUP BY 1
"""

ORDER_SUBTOTAL_TOTALS_SQL = """
SELECT order_id, CAST(COALESCE(SUM(subtotal), 0) AS DECIMAL(38,2)) AS total
FROM order_items GROUP BY 1
"""

LARGEST_LINE_SQL = """
SELECT * FROM order_items WHERE subtotal IS NOT NULL
ORDER BY subtotal DESC, order_item_id LIMIT 1
"""

LARGEST_LINE_PER_ORDER_SQL = """
SELECT order_id, order_item_id, product_id, quantity, subtotal, product_price
FROM order_items WHERE subtotal IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY subtotal DESC, order_item_id) = 1
"""

NESTED_ITEM_LINES_SQL = """
SELECT order_id, {'order_item_id': order_item_id, 'product_id': product_id,
                  'quantity': quantity, 'subtotal': subtotal} AS line
FROM order_items
"""
