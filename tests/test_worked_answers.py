"""Customer, basket and hierarchy analyses of a tiny shop, with answers worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from shopflow import schemas
from shopflow.plans import baskets, catalog, customers


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([
        (1, datetime(2024, 1, 1), 1, "COMPLETE"),
        (2, datetime(2024, 2, 10), 1, "complete "),
        (3, datetime(2024, 1, 5), 2, "CLOSED"),
        (4, datetime(2024, 1, 6), None, None),
        (5, None, 3, "CLOSED")], schemas.ORDERS)


def lines(spark, rows):
    """Item lines from (order, product, subtotal)."""
    return spark.createDataFrame([(i, o, p, 1, D(s), D(s)) for i, (o, p, s) in enumerate(rows)],
                                 schemas.ORDER_ITEMS)


@pytest.fixture(scope="module")
def items(spark):
    return lines(spark, [(1, 1, "10.00"), (1, 2, "5.00"), (2, 1, "7.50"), (4, 2, "100.00"),
                         (5, 9, "1.00")])


def result(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_customers(orders, items):
    assert result(customers.customer_spend_summary(orders, items), "customer_id", "orders",
                  "revenue") == [(1, 2, D("22.50")), (2, 1, D("0.00")), (3, 1, D("1.00"))]
    assert result(customers.top_customers(orders, items, 2)) == [
        (1, 1, D("22.50")), (2, 3, D("1.00"))]
    assert result(customers.customer_recency_frequency_monetary(orders, items)) == [
        (1, 0, 2, D("22.50")), (2, 36, 1, D("0.00"))]
    assert result(customers.monthly_cohort_retention(orders)) == [
        (date(2024, 1, 1), 0, 2, 2), (date(2024, 1, 1), 1, 1, 2)]


def test_orders(orders, items):
    assert result(customers.items_per_order_histogram(orders, items)) == [(0, 1), (1, 3), (2, 1)]
    assert result(customers.average_order_value_by_status(orders, items)) == [
        ("CLOSED", 2, D("1.00"), 0.5), ("COMPLETE", 2, D("22.50"), 11.25),
        (None, 1, D("100.00"), 100.0)]


def test_days(spark):
    daily = spark.createDataFrame(
        [(date(2024, 1, 1), D("14.00")), (date(2024, 1, 7), D("7.00")),
         (date(2024, 1, 8), D("21.00"))], "order_date date, revenue decimal(38,2)")
    assert [r[2] for r in result(customers.daily_revenue_running_total(daily))] == [14, 21, 42]
    assert [r[1] for r in result(customers.revenue_moving_average_7d(daily))] == [2, 3, 4]


def test_baskets(spark):
    bought = lines(spark, [(o, p, "1.00") for o, p in [
        (1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 2), (3, 3), (4, 1), (4, 1)]])
    assert result(baskets.basket_pair_counts(bought, 2)) == [(1, 2, 2), (2, 3, 2)]
    rules = {r[:2]: r[2:] for r in result(baskets.association_rules(bought, 2))}
    assert rules == {(1, 2): pytest.approx((1 / 2, 2 / 3, 8 / 9)),
                     (2, 1): pytest.approx((1 / 2, 2 / 3, 8 / 9)),
                     (2, 3): pytest.approx((1 / 2, 2 / 3, 4 / 3)),
                     (3, 2): pytest.approx((1 / 2, 1, 4 / 3))}
    assert result(baskets.product_copurchase_components(bought, 2)) == [(1, 1), (2, 1), (3, 1)]


def test_hierarchy(spark, items):
    products = spark.createDataFrame(
        [(1, 10), (2, 20)], "product_id long, category_id long")
    categories = spark.createDataFrame([(10, 1), (20, 1)], "category_id long, department_id long")
    assert result(catalog.revenue_rollup(items, products, categories)) == sorted([
        (2, 1, 10, D("17.50")), (2, 1, 20, D("105.00")), (2, None, None, D("1.00")),
        (1, 1, None, D("122.50")), (1, None, None, D("1.00")),
        (0, None, None, D("123.50"))], key=repr)
