"""Every job runs on the odd tables (nulls, repeated rows, repeated keys) and keeps its
columns; jobs without a SQL statement are checked here for running and for their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import scale_dir
from shopflow.jobs import analytics, landing, retail
from shopflow.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return scale_dir(data_dir, "odd")


def test_laws_on_odd_tables(spark, odd):
    orders = read_table(spark, odd, "retail_orders")
    items = read_table(spark, odd, "order_items")
    n_items = items.count()
    assert retail.lines_per_product(spark, odd).agg(F.sum("lines")).first()[0] == n_items
    assert retail.orders_by_status(spark, odd).agg(F.sum("order_count")).first()[0] == \
        orders.count()
    nested = retail.nested_item_lines(spark, odd).select("order_id", "line.*")
    flat = items.select("order_id", "order_item_id", "product_id", "quantity", "subtotal")
    assert sorted(nested.collect()) == sorted(flat.collect())
    larger = retail.larger_of_subtotal_and_price(spark, odd).collect()
    for r in larger:
        if r["subtotal"] is None or r["product_price"] is None:
            assert r["larger"] is None
        else:
            assert r["larger"] == max(r["subtotal"], r["product_price"])
    sample = retail.preview_orders(spark, odd)
    assert sample.count() == min(20, orders.count())
    assert sample.join(orders, sample.columns, "left_anti").count() == 0
    lists = {r["order_id"]: r["total"] for r in retail.order_subtotal_totals(spark, odd).collect()}
    sums = {r["order_id"]: r["revenue"] for r in retail.order_revenue(spark, odd).collect()}
    assert all(lists[k] == v for k, v in sums.items() if v is not None)
    q = landing.quarantine_landed_lines(spark, odd)
    lines = read_table(spark, odd, "landed_lines")
    parsed = (landing.parse_landed_orders(spark, odd).select("line_id")
              .unionByName(landing.parse_landed_order_items(spark, odd).select("line_id"))
              .unionByName(landing.parse_landed_products(spark, odd).select("line_id")))
    assert parsed.join(q, "line_id").count() == 0
    assert parsed.count() + q.count() <= lines.count()


def test_revenue_and_count_invariants(spark, odd):
    from shopflow.jobs import analytics
    orders = read_table(spark, odd, "retail_orders")
    items = read_table(spark, odd, "order_items")
    total = retail.total_revenue(spark, odd).first()[0]
    daily = retail.daily_revenue(spark, odd).agg(F.sum("revenue")).first()[0] or 0
    orphans = analytics.orphan_order_items(spark, odd).agg(F.sum("subtotal")).first()[0] or 0
    undated = (items.join(orders.where(F.col("order_date").isNull()).select("order_id"),
                          "order_id").agg(F.sum("subtotal")).first()[0] or 0)
    assert daily + orphans + undated == total
    dated = orders.where(F.col("order_date").isNotNull()).count()
    assert retail.daily_order_count(spark, odd).agg(F.sum("order_count")).first()[0] == dated
    normalized = retail.orders_by_status_normalized(spark, odd)
    assert normalized.agg(F.sum("order_count")).first()[0] == orders.count()
