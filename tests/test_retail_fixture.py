"""The core retail questions on a small hand-made shop (rows invented for the test).

Order 3 is not at midnight, order 6 has no items, item 7 has no order, product 4 has no
category, products 2 and 3 tie on price, and two customers tie on March 2.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.functions.fields import fold_sum
from shopflow.functions.money import zero_money
from shopflow.plans import retail


@pytest.fixture(scope="module")
def shop(spark):
    t = dt.datetime
    orders = spark.createDataFrame([
        (1, t(2024, 3, 1), 10, "CLOSED"), (2, t(2024, 3, 1), 20, "COMPLETE"),
        (3, t(2024, 3, 1, 14, 30), 30, "COMPLETE"), (4, t(2024, 3, 2), 10, "PENDING"),
        (5, t(2024, 3, 2), 20, "COMPLETE"), (6, t(2024, 3, 3), 30, "CANCELED"),
    ], schemas.ORDERS)
    items = spark.createDataFrame([
        (1, 1, 1, 1, D("60.00"), D("60.00")), (2, 1, 1, 1, D("60.00"), D("60.00")),
        (3, 2, 2, 1, D("100.00"), D("100.00")), (4, 3, 4, 2, D("10.00"), D("5.00")),
        (5, 4, 3, 1, D("100.00"), D("100.00")), (6, 5, 2, 1, D("100.00"), D("100.00")),
        (7, 99, 4, 4, D("20.00"), D("5.00")),
    ], schemas.ORDER_ITEMS)
    products = spark.createDataFrame([
        (1, 1, "Kettle, steel", None, D("60.00"), "http://example.com/1.png"),
        (2, 1, "Blender", None, D("100.00"), "http://example.com/2.png"),
        (3, 2, "Ladder", None, D("100.00"), "http://example.com/3.png"),
        (4, 77, "Sponge", None, D("5.00"), None),
    ], schemas.PRODUCTS)
    return orders, items, products


def _by_day(df, *cols):
    return {r[0].isoformat(): tuple(r[1:]) for r in df.select("order_date", *cols).collect()}


def test_daily_revenue(shop):
    orders, items, _ = shop
    assert _by_day(retail.daily_revenue(orders, items), "revenue") == {
        "2024-03-01": (D("230.00"),), "2024-03-02": (D("200.00"),)}


def test_daily_order_count_counts_orders_without_items(shop):
    orders, _, _ = shop
    assert _by_day(retail.daily_order_count(orders), "order_count") == {
        "2024-03-01": (3,), "2024-03-02": (2,), "2024-03-03": (1,)}


def test_totals_and_average(shop):
    orders, items, _ = shop
    assert retail.total_revenue(items).first()[0] == D("450.00")
    assert retail.average_revenue(orders, items).first()[0] == pytest.approx(75.0)


def test_max_priced_product_tie_goes_to_lowest_id(shop):
    _, _, products = shop
    assert retail.max_priced_product(products).first()["product_id"] == 2


def test_orders_by_status(shop):
    orders, _, _ = shop
    got = {r[0]: r[1] for r in retail.orders_by_status(orders).collect()}
    assert got == {"COMPLETE": 3, "CANCELED": 1, "CLOSED": 1, "PENDING": 1}


def test_top_customer_by_line_compares_single_lines(shop):
    orders, items, _ = shop
    assert _by_day(retail.top_customer_by_line(orders, items), "customer_id", "revenue") == {
        "2024-03-01": (20, D("100.00")), "2024-03-02": (10, D("100.00"))}


def test_top_customer_by_spend_sums_lines(shop):
    orders, items, _ = shop
    assert _by_day(retail.top_customer_by_spend(orders, items), "customer_id", "revenue") == {
        "2024-03-01": (10, D("120.00")), "2024-03-02": (10, D("100.00"))}


def test_sorted_results_are_numbered_in_order(shop):
    orders, items, _ = shop
    ranked = retail.orders_ranked_by_revenue(items).orderBy("position").collect()
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert [r["order_id"] for r in ranked] == [1, 2, 4, 5, 99, 3]
    latest = retail.daily_counts_latest_first(orders).orderBy("position").collect()
    assert [r["order_date"].day for r in latest] == [3, 2, 1]


def test_count_by_key_equals_group_then_fold(shop):
    """Counting per status equals gathering per status and folding the gathered ones."""
    orders, items, _ = shop
    counted = {r[0]: r[1] for r in retail.orders_by_status(orders).collect()}
    gathered = orders.groupBy("order_status").agg(F.collect_list(F.lit(1)).alias("ones"))
    folded = {r[0]: r[1] for r in gathered.select(
        "order_status", fold_sum("ones", F.lit(0).cast("bigint"))).collect()}
    assert counted == folded
    lists = items.groupBy("order_id").agg(F.sort_array(F.collect_list("subtotal")).alias("s"))
    totals = {r[0]: r[1] for r in lists.select("order_id", fold_sum("s", zero_money()))
              .collect()}
    sums = {r[0]: r[1] for r in retail.order_revenue(items).collect()}
    assert totals == sums


def test_repartitioning_changes_nothing(shop):
    orders, items, _ = shop
    a = sorted(retail.daily_revenue(orders, items).collect())
    b = sorted(retail.daily_revenue(orders.repartition(3), items.repartition(5)).collect())
    assert a == b


def test_empty_items_give_null_totals(spark, shop):
    orders, items, _ = shop
    empty = items.limit(0)
    assert retail.total_revenue(empty).first()[0] is None
    assert retail.average_revenue(orders, empty).first()[0] is None
    assert retail.daily_revenue(orders, empty).count() == 0
