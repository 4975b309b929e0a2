"""Orders that a customer seems to have placed twice by mistake.

Baskets are compared by two 64-bit sums of hashes, one term for each product with its quantity. Sums
are built in every task before rows move, so no order's lines are gathered in one place. Two
different baskets of a customer are taken for equal only if both sums agree by chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.fields import calendar_date


def order_baskets(items: DataFrame) -> DataFrame:
    """``order_id, basket``: equal for orders with the same quantity of each product.

    Copies of a line count once, and a missing product id is a product of its own.
    """
    lines = items.select("order_id", "order_item_id", "product_id", "quantity").distinct()
    amounts = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    product = F.coalesce("product_id", F.lit(0)), F.col("product_id").isNull(), F.col("quantity")
    # Sums of hashes are exact: an overflow would be an error.
    sums = [F.sum(F.xxhash64(F.lit(seed), *product).cast("decimal(20,0)")) for seed in (1, 2)]
    return amounts.groupBy("order_id").agg(F.struct(*sums).alias("basket"))


def find_repeated_orders(orders: DataFrame, items: DataFrame, within: str = "24 hours") -> DataFrame:
    """Orders whose customer had placed the same basket at most ``within`` (a day or less) before.

    ``repeats_order_id`` is the last such order. Orders are compared day by day, and a day's first
    one with the last of the day before, so a customer with very many equal orders is spread out.
    """
    placed = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select(
        "order_id", "customer_id", "order_date", calendar_date("order_date").alias("day")).join(
        order_baskets(items), "order_id")
    group, order = ["customer_id", "basket", "day"], F.struct("order_date", "order_id")
    day_before = placed.groupBy("customer_id", "basket", F.date_add("day", 1).alias("day")).agg(
        F.max(order).alias("day_before"))
    previous = F.lag(order).over(Window.partitionBy(*group).orderBy("order_date", "order_id"))
    pairs = placed.withColumn("previous", previous).join(day_before, group, "left").withColumn(
        "previous", F.coalesce("previous", "day_before"))
    return pairs.where(
        F.col("order_date") <= F.col("previous.order_date") + F.expr(f"INTERVAL {within}")).select(
        "order_id", "customer_id", "order_date",
        F.col("previous.order_id").alias("repeats_order_id"))


REPEATED_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT order_id, order_item_id, product_id, quantity FROM order_items),
p AS (SELECT order_id, product_id, SUM(quantity) AS q FROM l GROUP BY 1, 2),
b AS (SELECT order_id, string_agg(concat(COALESCE(CAST(product_id AS VARCHAR), 'none'), ':', q), ','
                                  ORDER BY product_id) AS basket FROM p GROUP BY 1),
o AS (SELECT order_id, customer_id, order_date, LAG(order_id) OVER w AS repeats_order_id,
             LAG(order_date) OVER w AS before
      FROM retail_orders JOIN b USING (order_id)
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id, basket ORDER BY order_date, order_id))
SELECT order_id, customer_id, order_date, repeats_order_id FROM o
WHERE order_date <= before + INTERVAL 24 HOUR
"""
