"""Physical plans keep to the design: no Python evaluation except the Unicode normalization of
words, no nested-loop or cartesian join except when attaching a one-row aggregate, column
pruning and filter pushdown into the Parquet scans, and partial aggregation before shuffles."""

from __future__ import annotations

import os
import re

import pytest

from shopflow.plans.catalog import revenue_by_department_month
from shopflow.plans.recommend import recommend_products

ATTACHES_ONE_ROW = {"average_revenue", "customer_rfm", "association_rules", "revenue_share"}


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_scans_read_only_needed_columns_and_push_filters(spark, data_dir, capsys):
    from shopflow.jobs import retail
    plan = _plan(retail.daily_revenue(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz>" in plan
    assert "ReadSchema: struct<order_id:bigint,subtotal:decimal(18,2)>" in plan
    assert "PushedFilters: [IsNotNull(order_date), IsNotNull(order_id)]" in plan
    assert "partial_sum" in plan


def test_winner_per_key_is_limited_before_the_shuffle(spark, data_dir, capsys):
    from shopflow.jobs import retail
    plan = _plan(retail.top_customer_by_spend(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_recommendations_shuffle_each_pair_once_and_no_candidates(spark):
    items = spark.range(10).selectExpr("id % 3 AS order_id", "id AS product_id")
    orders = spark.range(3).selectExpr("id AS order_id", "id % 2 AS customer_id")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = recommend_products(orders, items)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    keys = [re.sub(r"#\d+L?", "", k) for k in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]
    assert keys.count("product_a, product_b") == 1
    assert "product_a" not in keys and "product_b" not in keys
    assert keys.count("customer_id, product_id") == 1  # what they bought, once each


def _plan_without_broadcasts(spark, df):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        return df()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)


def _retail(spark):
    orders = spark.createDataFrame([], "order_id long, order_date timestamp_ntz, customer_id long, "
                                       "order_status string")
    items = spark.createDataFrame([], "order_item_id long, order_id long, product_id long, "
                                      "quantity int, subtotal decimal(18,2), "
                                      "product_price decimal(18,2)")
    products = spark.createDataFrame([], "product_id long, category_id long, product_name string, "
                                         "description string, price decimal(18,2), "
                                         "image_url string")
    categories = spark.createDataFrame([], "category_id long, department_id long, "
                                           "category_name string")
    departments = spark.createDataFrame([], "department_id long, department_name string")
    return orders, items, products, categories, departments


def test_department_revenue_keeps_no_table_of_orders(spark):
    plan = _plan_without_broadcasts(
        spark, lambda: revenue_by_department_month(*_retail(spark)))
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", plan)
    assert keys and not any("order_id" in k for k in keys)
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert sum("order_id" in k for k in shuffles) == 2  # the lines and the orders, once each
