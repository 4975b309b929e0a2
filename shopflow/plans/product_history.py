"""The history of the product catalog: a version for every change that a landing brought.

The history is a keyed table of the catalog's first rows and all product lines landed since. Lines
that changed nothing are kept without a version. So landings can be loaded in any order, and again:
a line that is known already is passed over. Only the parts of the table that hold landed products
are rewritten. A product's lines are compared in one task, in order and without being held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators import merge
from shopflow.sources import landed

VALUES = ["category_id", "product_name", "price", "image_url"]
LINE = ["since_file", "since_line", "line_id"]


def start_product_history(products: DataFrame, table: str, buckets: int) -> None:
    """Begin the history with the catalog as it is: the first version of each product."""
    rows = products.select(
        "product_id", *VALUES, F.lit(None).cast("string").alias("since_file"),
        F.lit(None).cast("bigint").alias("since_line"), F.lit(None).cast("bigint").alias("line_id"),
        F.lit(1).alias("version"))
    merge.write_keyed_table(rows, table, ["product_id"], buckets)


def _number_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    rows = old.unionByName(new.join(old.select(*LINE), LINE, "left_anti"))
    order = Window.partitionBy("product_id").orderBy(*LINE)  # nulls, so the catalog's row, first
    values = F.struct(*VALUES)
    changed = (F.row_number().over(order) == 1) | ~values.eqNullSafe(F.lag(values).over(order))
    marked = rows.withColumn("_changed", changed)
    number = F.sum(F.col("_changed").cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    return marked.withColumn("version", F.when(F.col("_changed"), number)).select(*old.columns)


def add_landed_products(spark: SparkSession, lines: DataFrame, table: str, buckets: int,
                        staging: str) -> None:
    """Add a version for each landed product line that changes its product."""
    rows = landed.parse_landed_products(lines, positions=True).select(
        "product_id", *VALUES, F.col("file_name").alias("since_file"),
        F.col("line_no").cast("bigint").alias("since_line"), "line_id",
        F.lit(None).cast("int").alias("version"))
    merge.merge_into_keyed_table(spark, rows, table, ["product_id"], buckets, staging,
                                 rule=_number_versions)


def read_product_history(spark: SparkSession, table: str) -> DataFrame:
    """All versions of all products; ``is_current`` marks the last one of each."""
    following = F.lead("version").over(Window.partitionBy("product_id").orderBy("version"))
    return merge.read_keyed_table(spark, table).where("version IS NOT NULL").select(
        "product_id", "version", *VALUES, "since_file", "since_line",
        following.isNull().alias("is_current"))


PRODUCT_HISTORY_SQL = (
    "WITH r AS (SELECT product_id, NULL AS file_name, NULL AS line_no, NULL AS line_id,\n"
    "           {'c': category_id, 'n': product_name, 'p': price, 'i': image_url} AS v FROM products\n"
    "      UNION ALL SELECT product_id, l.file_name, l.line_no, line_id,\n"
    "           {'c': category_id, 'n': product_name, 'p': price, 'i': image_url}\n"
    "      FROM (" + landed.PARSE_LANDED_PRODUCTS_SQL + ") JOIN landed_lines l USING (line_id)),\n"
    "c AS (SELECT *, ROW_NUMBER() OVER w = 1 OR v IS DISTINCT FROM LAG(v) OVER w AS changed FROM r\n"
    "      WINDOW w AS (PARTITION BY product_id ORDER BY file_name NULLS FIRST, line_no, line_id)),\n"
    "k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id\n"
    "             ORDER BY file_name NULLS FIRST, line_no, line_id) AS version FROM c WHERE changed)\n"
    "SELECT product_id, CAST(version AS INTEGER) AS version, v.c AS category_id,\n"
    "       v.n AS product_name, v.p AS price, v.i AS image_url, file_name AS since_file,\n"
    "       line_no AS since_line, version = MAX(version) OVER (PARTITION BY product_id) AS is_current\n"
    "FROM k\n")
