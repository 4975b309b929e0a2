"""Customer and order-level analyses: lifetime spend, RFM, cohorts, status averages, basket size.

Item revenue is summed per order before it meets the orders table, so every join here is between
order-keyed tables of similar size. Customer-keyed steps aggregate partially before the shuffle,
so a wholesale customer with a large share of all orders costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.fields import calendar_date
from shopflow.functions.money import money_sum, zero_money
from shopflow.functions.status import normalize_status
from shopflow.operators.joins import attach_scalar
from shopflow.operators.ranking import top_k


def _per_order(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(F.sum("subtotal").alias("rev"))


def customer_spend_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, exact revenue (0.00 when none) and first/last order time per customer."""
    rows = (orders.where(F.col("customer_id").isNotNull())
            .select("order_id", "customer_id", "order_date")
            .join(_per_order(items), "order_id", "left"))
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(money_sum("rev"), zero_money()).alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))


def top_customers(orders: DataFrame, items: DataFrame, k: int = 100) -> DataFrame:
    summary = customer_spend_summary(orders, items)
    return top_k(summary, [F.col("revenue").desc(), F.col("customer_id").asc()], k).select(
        "position", "customer_id", "revenue")


def customer_recency_frequency_monetary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Days since last order (as of the latest order day), dated orders, and their revenue."""
    dated = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .select("order_id", "customer_id", calendar_date("order_date").alias("day")))
    per_customer = dated.join(_per_order(items), "order_id", "left").groupBy("customer_id").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(money_sum("rev"), zero_money()).alias("monetary"))
    ref = orders.agg(F.max(calendar_date("order_date")).alias("ref_day"))
    return attach_scalar(per_customer, ref).select(
        "customer_id", F.datediff("ref_day", "last_day").cast("int").alias("recency_days"),
        "frequency", "monetary")


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per (first-order month, months since), with the cohort's size.

    Orders are reduced to distinct (customer, month) first, so each customer contributes at most
    one row per month to the join with its cohort, whatever its order volume.
    """
    months = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc(calendar_date("order_date"), "month").alias("month"))
              .distinct())
    cohort = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (months.join(cohort, "customer_id")
                .select("cohort_month", "customer_id",
                        F.months_between("month", "cohort_month").cast("int")
                        .alias("months_after"))
                .groupBy("cohort_month", "months_after")
                .agg(F.count(F.lit(1)).alias("active")))
    return activity.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "active", "cohort_size")


def repeat_purchase_rate(orders: DataFrame, days: int = 90) -> DataFrame:
    """Per month of first order: new customers, how many order again within ``days`` days of
    their first order, and that share. A second order at the time of the first one counts.

    Orders are first counted per customer and order time — most orders are placed at midnight, so
    a wholesale customer shrinks to about one row per day — then first orders come from a
    partially aggregated minimum, and repeat orders from a join of the counts to those first times
    (split by adaptive execution if one customer still dominates).
    """
    dated = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_orders")))
    first = dated.groupBy("customer_id").agg(F.min("order_date").alias("first_order"))
    repeaters = (dated.join(first, "customer_id")
                 .where(((F.col("order_date") > F.col("first_order")) | (F.col("_orders") > 1))
                        & (F.col("order_date") <= F.col("first_order")
                           + F.make_interval(days=F.lit(days))))
                 .select("customer_id").distinct().withColumn("_repeat", F.lit(1)))
    per_customer = first.join(repeaters, "customer_id", "left").select(
        F.trunc(calendar_date("first_order"), "month").alias("first_month"),
        F.coalesce("_repeat", F.lit(0)).alias("_repeat"))
    return per_customer.groupBy("first_month").agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.sum("_repeat").cast("bigint").alias("repeat_customers")).withColumn(
        "repeat_rate", F.col("repeat_customers") / F.col("new_customers"))


def average_order_value_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, item revenue and revenue per order for each normalized status."""
    rows = (orders.select("order_id", normalize_status("order_status").alias("status"))
            .join(_per_order(items), "order_id", "left"))
    agg = rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("rev").alias("revenue"))
    return agg.select("status", "orders", "revenue",
                      (F.col("revenue").cast("double") / F.col("orders")).alias("avg_value"))


def items_per_order_histogram(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many orders have n distinct item lines (0 for orders without items)."""
    per_order = (items.select("order_id", "order_item_id").distinct()
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("n")))
    n_items = (orders.select("order_id").join(per_order, "order_id", "left")
               .select(F.coalesce("n", F.lit(0)).cast("bigint").alias("n_items")))
    return n_items.groupBy("n_items").agg(F.count(F.lit(1)).alias("orders"))


def daily_revenue_running_total(daily: DataFrame) -> DataFrame:
    """Daily revenue with the exact running total since the first day.

    The window spans the day series, one row per calendar day: its size grows with the time
    range covered, not with the order volume.
    """
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("order_date", "revenue",
                        F.sum("revenue").over(w).cast("decimal(38,2)").alias("running_revenue"))


def revenue_moving_average_7d(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day average of daily revenue; missing days count as zero."""
    day_no = F.datediff("order_date", F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "order_date",
        (F.coalesce(F.sum(F.col("revenue").cast("double")).over(w), F.lit(0.0)) / 7.0)
        .alias("avg_7d"))


CUSTOMER_SPEND_SUMMARY_SQL = """
WITH per_order AS (SELECT order_id, SUM(subtotal) AS rev FROM order_items GROUP BY 1)
SELECT o.customer_id, COUNT(*) AS orders,
       CAST(COALESCE(SUM(p.rev), 0) AS DECIMAL(38,2)) AS revenue,
       MIN(o.order_date) AS first_order, MAX(o.order_date) AS last_order
FROM retail_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
WHERE o.customer_id IS NOT NULL GROUP BY 1
"""

TOP_CUSTOMERS_SQL = """
WITH per_order AS (SELECT order_id, SUM(subtotal) AS rev FROM order_items GROUP BY 1),
s AS (SELECT o.customer_id, CAST(COALESCE(SUM(p.rev), 0) AS DECIMAL(38,2)) AS revenue
      FROM retail_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
      WHERE o.customer_id IS NOT NULL GROUP BY 1)
SELECT ROW_NUMBER() OVER (ORDER BY revenue DESC, customer_id) AS position, customer_id, revenue
FROM s ORDER BY position LIMIT 100
"""

CUSTOMER_RFM_SQL = """
WITH per_order AS (SELECT order_id, SUM(subtotal) AS rev FROM order_items GROUP BY 1),
ref AS (SELECT MAX(CAST(order_date AS DATE)) AS r FROM retail_orders)
SELECT o.customer_id,
       CAST(date_diff('day', MAX(CAST(o.order_date AS DATE)), ANY_VALUE(ref.r)) AS INTEGER)
         AS recency_days,
       COUNT(*) AS frequency,
       CAST(COALESCE(SUM(p.rev), 0) AS DECIMAL(38,2)) AS monetary
FROM retail_orders o LEFT JOIN per_order p ON o.order_id = p.order_id, ref
WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM retail_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_after,
       COUNT(*) AS active, ANY_VALUE(s.cohort_size) AS cohort_size
FROM m JOIN c ON m.customer_id = c.customer_id JOIN s ON c.cohort_month = s.cohort_month
GROUP BY 1, 2
"""

AVERAGE_ORDER_VALUE_BY_STATUS_SQL = """
WITH per_order AS (SELECT order_id, SUM(subtotal) AS rev FROM order_items GROUP BY 1)
SELECT NULLIF(UPPER(regexp_replace(o.order_status, '^\\s+|\\s+$', '', 'g')), '') AS status,
       COUNT(*) AS orders, CAST(SUM(p.rev) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(p.rev) AS DOUBLE) / COUNT(*) AS avg_value
FROM retail_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
GROUP BY 1
"""

ITEMS_PER_ORDER_HISTOGRAM_SQL = """
WITH n AS (SELECT order_id, COUNT(DISTINCT order_item_id) AS n FROM order_items GROUP BY 1)
SELECT CAST(COALESCE(n.n, 0) AS BIGINT) AS n_items, COUNT(*) AS orders
FROM retail_orders o LEFT JOIN n ON o.order_id = n.order_id GROUP BY 1
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT CAST(o.order_date AS DATE) AS order_date,
                  CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue
           FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
           WHERE o.order_date IS NOT NULL GROUP BY 1)
SELECT order_date, revenue,
       CAST(SUM(revenue) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_revenue
FROM d
"""

REVENUE_MOVING_AVERAGE_7D_SQL = """
WITH d AS (SELECT CAST(o.order_date AS DATE) AS order_date,
                  CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue
           FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
           WHERE o.order_date IS NOT NULL GROUP BY 1)
SELECT a.order_date,
       COALESCE(SUM(CAST(b.revenue AS DOUBLE)), 0) / 7.0 AS avg_7d
FROM d a LEFT JOIN d b ON b.order_date BETWEEN a.order_date - INTERVAL 6 DAY AND a.order_date
GROUP BY 1
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH d AS (SELECT customer_id, order_date FROM retail_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, MIN(order_date) AS first_order FROM d GROUP BY 1),
r AS (SELECT d.customer_id FROM d JOIN f ON d.customer_id = f.customer_id
      WHERE d.order_date <= f.first_order + INTERVAL 90 DAY GROUP BY 1 HAVING COUNT(*) > 1)
SELECT CAST(date_trunc('month', f.first_order) AS DATE) AS first_month,
       COUNT(*) AS new_customers, COUNT(r.customer_id) AS repeat_customers,
       COUNT(r.customer_id) / COUNT(*) AS repeat_rate
FROM f LEFT JOIN r ON f.customer_id = r.customer_id GROUP BY 1
"""
