"""Jobs for landed export lines: parsing, quarantine, and merging a batch into the tables.

Writing jobs build their tables under a fresh folder below the session's checkpoint root and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.fields import field_at, is_blank, parse_int, split_fields
from shopflow.functions.fields import strip_carriage_return, parse_order_time
from shopflow.operators import merge
from shopflow.plans import landing, product_history
from shopflow.plans.quality import dedupe_lines
from shopflow.session import work_path
from shopflow.sources import landed
from shopflow.sources.tables import read_table



def _lines(spark, folder):
    return read_table(spark, folder, "landed_lines")


def split_landed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line split at each comma (quotes ignored, trailing empties kept)."""
    return _lines(spark, folder).select("line_id", split_fields("value").alias("fields"))


def landed_field(spark: SparkSession, folder: str, i: int = 2) -> DataFrame:
    """Field ``i`` of each landed line, null when the line is shorter."""
    return _lines(spark, folder).select(
        "line_id", field_at(split_fields("value"), i).alias("field"))


def _data_lines(lines: DataFrame, file: str) -> DataFrame:
    data = lines.where(F.col("file_name").endswith("/" + file))
    data = data.withColumn("fields", split_fields("value"))
    header = field_at(split_fields(strip_carriage_return("value")), 0) == \
        landed.HEADER_FIRST_FIELD[file]
    return data.where(~is_blank(strip_carriage_return("value")) & ~header)


def landed_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity text of landed item lines and its 32-bit value (null when malformed)."""
    data = _data_lines(_lines(spark, folder), landed.ITEMS_FILE)
    text = field_at("fields", 3)
    return data.select("line_id", text.alias("quantity_text"),
                       parse_int(text).alias("quantity"))


def landed_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order time text of landed order lines and its calendar date (null unless ISO layout)."""
    data = _data_lines(_lines(spark, folder), landed.ORDERS_FILE)
    text = field_at("fields", 1)
    return data.select("line_id", text.alias("order_time_text"),
                       F.to_date(parse_order_time(text)).alias("order_date"))


def parse_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return landed.parse_landed_orders(_lines(spark, folder))


def parse_landed_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return landed.parse_landed_order_items(_lines(spark, folder))


def parse_landed_products(spark: SparkSession, folder: str) -> DataFrame:
    return landed.parse_landed_products(_lines(spark, folder))


def quarantine_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bad landed lines, written to their own table and returned from it."""
    target = work_path(spark, "quarantine") + "/landed_quarantine"
    landed.quarantine_landed_lines(_lines(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def upsert_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    root, buckets = work_path(spark, "upsert-orders"), merge.bucket_count(spark)
    table = f"{root}/orders"
    merge.write_keyed_table(read_table(spark, folder, "retail_orders"), table, ["order_id"],
                            buckets)
    landing.upsert_orders(spark, _lines(spark, folder), table, buckets, f"{root}/staging",
                          f"{root}/quarantine")
    return merge.read_keyed_table(spark, table)


def upsert_landed_products(spark: SparkSession, folder: str) -> DataFrame:
    root, buckets = work_path(spark, "upsert-products"), merge.bucket_count(spark)
    table = f"{root}/products"
    merge.write_keyed_table(read_table(spark, folder, "products"), table, ["product_id"],
                            buckets)
    landing.upsert_products(spark, _lines(spark, folder), table, buckets, f"{root}/staging")
    return merge.read_keyed_table(spark, table)


def track_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of each product, from the catalog and then the landing's product lines."""
    root, buckets = work_path(spark, "product-history"), merge.bucket_count(spark)
    table = f"{root}/versions"
    product_history.start_product_history(read_table(spark, folder, "products"), table, buckets)
    product_history.add_landed_products(spark, _lines(spark, folder), table, buckets,
                                        f"{root}/staging")
    return product_history.read_product_history(spark, table)


def append_landed_items(spark: SparkSession, folder: str) -> DataFrame:
    root, buckets = work_path(spark, "append-items"), merge.bucket_count(spark)
    table = f"{root}/order_items"
    merge.write_keyed_table(dedupe_lines(read_table(spark, folder, "order_items")), table,
                            ["order_item_id"], buckets)
    landing.append_items(spark, _lines(spark, folder), table, buckets, f"{root}/staging")
    return merge.read_keyed_table(spark, table)


def write_retail_tables(spark: SparkSession, folder: str, root: str,
                        buckets: int) -> landing.RetailTables:
    """The folder's orders, items and products as keyed tables that a landing can change."""
    tables = landing.RetailTables(f"{root}/orders", f"{root}/order_items", f"{root}/products")
    for rows, path, key in [
            (read_table(spark, folder, "retail_orders"), tables.orders, "order_id"),
            (dedupe_lines(read_table(spark, folder, "order_items")), tables.items, "order_item_id"),
            (read_table(spark, folder, "products"), tables.products, "product_id")]:
        merge.write_keyed_table(rows, path, [key], buckets)
    return tables


def load_landing(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Merge the whole landing into copies of the retail tables; the report per file."""
    root, buckets = work_path(spark, "load-landing"), merge.bucket_count(spark)
    tables = write_retail_tables(spark, folder, root, buckets)
    return landing.load_landing(spark, _lines(spark, folder), tables, buckets, f"{root}/staging",
                                f"{root}/quarantine", strict)


def daily_revenue_after_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue kept up to date through a landed batch, rewriting only touched days."""
    root, buckets = work_path(spark, "daily-after-landing"), merge.bucket_count(spark)
    orders_t, items_t, daily_t = f"{root}/orders", f"{root}/order_items", f"{root}/daily"
    staging = f"{root}/staging"
    lines = _lines(spark, folder)
    merge.write_keyed_table(read_table(spark, folder, "retail_orders"), orders_t, ["order_id"],
                            buckets)
    merge.write_keyed_table(dedupe_lines(read_table(spark, folder, "order_items")), items_t,
                            ["order_item_id"], buckets)
    landing.write_daily_revenue_table(merge.read_keyed_table(spark, orders_t),
                                      merge.read_keyed_table(spark, items_t), daily_t)
    days = landing.touched_days(spark, lines, orders_t)
    days_path = f"{staging}/touched-days"
    days.write.mode("overwrite").parquet(days_path)
    landing.upsert_orders(spark, lines, orders_t, buckets, staging)
    landing.append_items(spark, lines, items_t, buckets, staging)
    landing.refresh_daily_revenue(spark, spark.read.parquet(days_path), lines, orders_t,
                                  items_t, daily_t, staging)
    return landing.read_daily_revenue_table(spark, daily_t)


def dedupe_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines without re-delivered copies, written as a table and read back."""
    target = work_path(spark, "dedupe-items") + "/order_items"
    dedupe_lines(read_table(spark, folder, "order_items")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
