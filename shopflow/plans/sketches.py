"""Approximate summaries and sampling: distinct customers per day, order-value quantiles,
frequent products and a per-status random sample.

The sketches are Spark's mergeable aggregates (HyperLogLog++ and the Greenwald–Khanna quantile
summary), so they combine partially in each task and never gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.fields import calendar_date
from shopflow.operators.joins import attach_scalar
from shopflow.plans.retail import order_revenue

QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_distinct_customers_daily(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per calendar day (HyperLogLog++, ~1% error)."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(calendar_date("order_date").alias("order_date"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def approx_order_value_quantiles(items: DataFrame, quantiles: list[float] = QUANTILES,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-order revenue; rank error about 1/accuracy."""
    values = order_revenue(items).where(F.col("revenue").isNotNull())
    qs = values.agg(F.percentile_approx("revenue", quantiles, accuracy).alias("vals"))
    return qs.select(F.posexplode("vals").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("value").cast("decimal(38,2)").alias("value"))


def frequent_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all item lines, with their line counts.

    Counting per product is a partially aggregated group-by whose output is one row per product,
    so the counts are exact at the cost of an approximate one; the threshold needs the table's
    row count, attached as a one-row aggregate.
    """
    n = items.agg(F.count(F.lit(1)).alias("_n"))
    per_product = (items.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")))
    return (attach_scalar(per_product, n).where(F.col("lines") >= F.col("_n") * share)
            .select("product_id", "lines"))


def sample_orders_by_status(orders: DataFrame, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    """Each order kept independently with probability ``fraction``, within every status stratum.

    An independent Bernoulli draw per row is a stratified sample with the same rate in each
    normalized status (null included), without listing the strata first.
    """
    return orders.where(F.rand(seed) < fraction)
