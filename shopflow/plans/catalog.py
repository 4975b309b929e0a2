"""Revenue along the product hierarchy: item → product → category → department.

Item lines are first summed per product (or per order and product), which turns the largest table
into one row per product before any join; a product on a tenth of all lines then costs one partial
row per task. The dimension chain is joined once (``product_dimension``) and its join strategy is
left to adaptive execution, which broadcasts it only when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.fields import calendar_date
from shopflow.functions.money import money_sum
from shopflow.functions.status import STATUSES, normalize_status
from shopflow.operators.joins import product_dimension
from shopflow.operators.ranking import top_n_per_key


def join_hierarchy(items: DataFrame, products: DataFrame, categories: DataFrame,
                   departments: DataFrame) -> DataFrame:
    """Every item row (none dropped) with product, category and department attributes."""
    dim = product_dimension(products, categories, departments).select(
        "product_id", "product_name", "category_id", "category_name", "department_id",
        "department_name")
    return items.select("order_item_id", "product_id", "subtotal").join(
        dim, "product_id", "left").select(
        "order_item_id", "product_id", "product_name", "category_id", "category_name",
        "department_id", "department_name", "subtotal")


def _product_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(
        F.sum("subtotal").alias("rev"), F.count(F.lit(1)).alias("n"))


def revenue_by_category(items: DataFrame, products: DataFrame, categories: DataFrame,
                        departments: DataFrame) -> DataFrame:
    """Lines and revenue per existing category id; null gathers missing products or categories."""
    dim = product_dimension(products, categories, departments)
    per_product = _product_totals(items).join(
        dim.select("product_id", "matched_category_id"), "product_id", "left")
    per_cat = per_product.groupBy(F.col("matched_category_id").alias("category_id")).agg(
        F.sum("n").alias("lines"), money_sum("rev").alias("revenue"))
    names = (categories.select("category_id", "department_id", "category_name")
             .join(departments, "department_id", "left")
             .select("category_id", "category_name", "department_name"))
    return per_cat.join(names, "category_id", "left").select(
        "category_id", "category_name", "department_name", "lines", "revenue")


def revenue_by_department_month(orders: DataFrame, items: DataFrame, products: DataFrame,
                                categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (month, department) for dated orders."""
    dim = product_dimension(products, categories, departments).select(
        "product_id", "department_id")
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", F.trunc(calendar_date("order_date"), "month").alias("month"))
    lines = (items.where(F.col("order_id").isNotNull()).select("order_id", "product_id", "subtotal")
             .join(dim, "product_id", "left").select("order_id", "department_id", "subtotal"))
    # The join uses the order in which both sides are sorted here, and no list of orders is kept.
    joined = (_first_of_order(lines, "department_id", "first_line")
              .join(_first_of_order(dated, "month", "first_row"), "order_id"))
    return joined.groupBy("month", "department_id").agg(
        money_sum("subtotal").alias("revenue"),
        F.count_if(F.col("first_line") & F.col("first_row")).alias("orders"))


def _first_of_order(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Mark one row of each order for every value of ``column``."""
    same = Window.partitionBy("order_id", column).orderBy(column)
    return rows.repartition("order_id").withColumn(name, F.row_number().over(same) == 1)


def revenue_rollup(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per (department, category), per department, and in total (levels 2, 1, 0)."""
    cats = categories.select(F.col("category_id").alias("_cid"), "department_id")
    dim = products.select("product_id", "category_id").join(
        cats, F.col("category_id") == F.col("_cid"), "left").drop("_cid")
    per_product = items.groupBy("product_id").agg(F.sum("subtotal").alias("rev"))
    rows = per_product.join(dim, "product_id", "left")
    rolled = rows.rollup("department_id", "category_id").agg(
        money_sum("rev").alias("revenue"), F.grouping_id().alias("_gid")).where("_gid < 3")
    # A plain aggregate has its one row even if there are no items.
    total = items.agg(money_sum("subtotal").alias("revenue"))
    none = F.lit(None).cast("bigint")
    return rolled.select(
        (2 - F.col("_gid")).cast("int").alias("level"), "department_id", "category_id", "revenue"
    ).unionByName(total.select(F.lit(0).alias("level"), none.alias("department_id"),
                               none.alias("category_id"), "revenue"))


def revenue_pivot_status_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly revenue with one column per normalized status.

    The columns are always the same: the known statuses, ``UNKNOWN`` for orders without a status
    and ``OTHER`` for any other one.
    """
    per_order = items.groupBy("order_id").agg(F.sum("subtotal").alias("rev"))
    status = F.coalesce(normalize_status("order_status"), F.lit("UNKNOWN"))
    columns = [*STATUSES, "UNKNOWN", "OTHER"]
    rows = (orders.where(F.col("order_date").isNotNull())
            .select("order_id", F.trunc(calendar_date("order_date"), "month").alias("month"),
                    status.alias("status"))
            .withColumn("status", F.when(F.col("status").isin(columns), F.col("status"))
                        .otherwise("OTHER"))
            .join(per_order, "order_id"))
    return rows.groupBy("month").pivot("status", columns).agg(money_sum("rev"))


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k products of each category with the highest revenue; ties to the lower id."""
    per_product = items.groupBy("product_id").agg(money_sum("subtotal").alias("revenue"))
    with_cat = per_product.join(
        products.where(F.col("category_id").isNotNull()).select("product_id", "category_id"),
        "product_id")
    ranked = top_n_per_key(with_cat, ["category_id"],
                           [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], k,
                           rank_col="rank")
    return ranked.select("category_id", F.col("rank").cast("int"), "product_id", "revenue")


JOIN_HIERARCHY_SQL = """
SELECT i.order_item_id, i.product_id, p.product_name, p.category_id, c.category_name,
       c.department_id, d.department_name, i.subtotal
FROM order_items i
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN departments d ON c.department_id = d.department_id
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT c.category_id, ANY_VALUE(c.category_name) AS category_name,
       ANY_VALUE(d.department_name) AS department_name, COUNT(*) AS lines,
       CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue
FROM order_items i
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN departments d ON c.department_id = d.department_id
GROUP BY c.category_id
"""

REVENUE_BY_DEPARTMENT_MONTH_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, c.department_id,
       CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue, COUNT(DISTINCT i.order_id) AS orders
FROM order_items i JOIN retail_orders o ON i.order_id = o.order_id
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
"""

REVENUE_ROLLUP_SQL = """
SELECT CAST(2 - GROUPING(c.department_id) - GROUPING(p.category_id) AS INTEGER) AS level,
       c.department_id, p.category_id, CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue
FROM order_items i
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
GROUP BY ROLLUP (c.department_id, p.category_id)
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category_id, CAST(rnk AS INTEGER) AS rank, product_id, revenue FROM (
  SELECT p.category_id, r.product_id, r.revenue,
         ROW_NUMBER() OVER (PARTITION BY p.category_id
                            ORDER BY r.revenue DESC NULLS LAST, r.product_id) AS rnk
  FROM (SELECT product_id, CAST(SUM(subtotal) AS DECIMAL(38,2)) AS revenue
        FROM order_items GROUP BY 1) r
  JOIN products p ON r.product_id = p.product_id
  WHERE p.category_id IS NOT NULL)
WHERE rnk <= 5
"""
