"""Declared schemas of the retail tables, the landed export files and the order messages.

Money is DECIMAL(18,2) so that sums are exact; order times carry no zone (TIMESTAMP_NTZ);
message and event times are instants (TIMESTAMP, shown in UTC).
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("subtotal", MONEY),
    T.StructField("product_price", MONEY),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("image_url", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
])

LANDED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

ORDER_MESSAGES = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

EVENT_ITEM = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("subtotal", MONEY),
])

# One order event document, as appended by the message pipeline.
EVENT_DOCUMENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("items", T.ArrayType(EVENT_ITEM)),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
])

TABLES = {
    "retail_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "departments": DEPARTMENTS,
    "landed_lines": LANDED_LINES,
    "order_messages": ORDER_MESSAGES,
    "text_lines": TEXT_LINES,
}
