"""Jobs for hierarchy revenue, customer analyses, data-quality checks, sketches and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import baskets, catalog, customers, forecast, quality, recommend
from shopflow.plans import repeated_orders, retail, segments, sketches
from shopflow.session import work_path
from shopflow.sources.tables import read_table


def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def join_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.join_hierarchy(*_t(spark, folder, "order_items", "products", "categories",
                                      "departments"))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.revenue_by_category(*_t(spark, folder, "order_items", "products",
                                           "categories", "departments"))


def revenue_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.revenue_by_department_month(*_t(
        spark, folder, "retail_orders", "order_items", "products", "categories", "departments"))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.revenue_rollup(*_t(spark, folder, "order_items", "products", "categories"))


def revenue_pivot_status_month(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.revenue_pivot_status_month(*_t(spark, folder, "retail_orders",
                                                  "order_items"))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.top_products_per_category(*_t(spark, folder, "order_items", "products"))


def customer_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_spend_summary(*_t(spark, folder, "retail_orders", "order_items"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers(*_t(spark, folder, "retail_orders", "order_items"))


def customer_recency_frequency_monetary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_recency_frequency_monetary(
        *_t(spark, folder, "retail_orders", "order_items"))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.monthly_cohort_retention(read_table(spark, folder, "retail_orders"))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_purchase_rate(read_table(spark, folder, "retail_orders"))


def average_order_value_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return customers.average_order_value_by_status(
        *_t(spark, folder, "retail_orders", "order_items"))


def items_per_order_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return customers.items_per_order_histogram(*_t(spark, folder, "retail_orders",
                                                   "order_items"))


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    daily = retail.daily_revenue(*_t(spark, folder, "retail_orders", "order_items"))
    return customers.daily_revenue_running_total(daily)


def revenue_moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    daily = retail.daily_revenue(*_t(spark, folder, "retail_orders", "order_items"))
    return customers.revenue_moving_average_7d(daily)


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orders_without_items(*_t(spark, folder, "retail_orders", "order_items"))


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_order_items(*_t(spark, folder, "retail_orders", "order_items"))


def products_never_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return quality.products_never_ordered(*_t(spark, folder, "products", "order_items"))


def items_unknown_product(spark: SparkSession, folder: str) -> DataFrame:
    return quality.items_unknown_product(*_t(spark, folder, "order_items", "products"))


def subtotal_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.subtotal_mismatch(read_table(spark, folder, "order_items"))


def price_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.price_drift(*_t(spark, folder, "order_items", "products"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    names = ["retail_orders", "order_items", "products", "categories", "departments"]
    return quality.column_profile({n: read_table(spark, folder, n) for n in names})


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_customers_daily(read_table(spark, folder, "retail_orders"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(read_table(spark, folder, "order_items"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.frequent_products(read_table(spark, folder, "order_items"))


def sample_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.sample_orders_by_status(read_table(spark, folder, "retail_orders"))


def basket_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.basket_pair_counts(read_table(spark, folder, "order_items"))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.association_rules(read_table(spark, folder, "order_items"))


def product_copurchase_components(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_copurchase_components(read_table(spark, folder, "order_items"))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products to suggest to each customer."""
    return recommend.recommend_products(*_t(spark, folder, "retail_orders", "order_items"))


def forecast_department_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue of each department for the next four weeks, tested on the last four."""
    path = work_path(spark, "department-revenue")
    forecast.department_daily_revenue(*_t(
        spark, folder, "retail_orders", "order_items", "products", "categories", "departments")
    ).write.parquet(path)
    return forecast.forecast_department_revenue(spark.read.parquet(path))


def find_repeated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that seem to be placed twice by mistake: the same basket again within a day."""
    return repeated_orders.find_repeated_orders(*_t(spark, folder, "retail_orders", "order_items"))


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Five groups of customers by how recently, how often and for how much they order."""
    path = work_path(spark, "customer-values")
    customer_recency_frequency_monetary(spark, folder).write.parquet(path)
    return segments.segment_customers(spark.read.parquet(path))
