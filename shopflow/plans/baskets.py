"""Market-basket analysis: product pairs bought together, association rules and the groups of
products linked by frequent joint purchases.

Pair counting follows the A-Priori bound: a pair can be in at least ``min_orders`` orders only if
each of its products is, so baskets are first cut down to frequent products (a partially
aggregated count per product). Pairs are then formed within each order by a self-join on the
order id; the pairs one order yields are bounded by its distinct frequent products, and the
pair counts are combined in each task before the shuffle. A very large order is spread over
several tasks by adaptive skew-join splitting rather than built in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.graph import connected_components
from shopflow.operators.joins import attach_scalar


def baskets(items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) with a non-null product."""
    return (items.where(F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def product_order_counts(basket: DataFrame) -> DataFrame:
    return basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def basket_pair_counts(items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs ``product_a < product_b`` found together in at least ``min_orders`` orders."""
    basket = baskets(items)
    frequent = product_order_counts(basket).where(F.col("orders") >= min_orders).select(
        "product_id")
    kept = basket.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def association_rules(items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Rules A → B (both directions of each frequent pair) with support, confidence and lift."""
    basket = baskets(items)
    counts = product_order_counts(basket)
    n = basket.agg(F.countDistinct("order_id").alias("_n"))
    pairs = basket_pair_counts(items, min_orders)
    both = pairs.select(F.col("product_a").alias("antecedent"),
                        F.col("product_b").alias("consequent"), "orders").unionByName(
        pairs.select(F.col("product_b").alias("antecedent"),
                     F.col("product_a").alias("consequent"), "orders"))
    ca = counts.select(F.col("product_id").alias("antecedent"), F.col("orders").alias("n_a"))
    cb = counts.select(F.col("product_id").alias("consequent"), F.col("orders").alias("n_b"))
    rules = attach_scalar(both.join(ca, "antecedent").join(cb, "consequent"), n)
    support = F.col("orders") / F.col("_n")
    confidence = F.col("orders") / F.col("n_a")
    return rules.select(
        "antecedent", "consequent", support.cast("double").alias("support"),
        confidence.cast("double").alias("confidence"),
        (confidence / (F.col("n_b") / F.col("_n"))).cast("double").alias("lift"))


def product_copurchase_components(items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Each product of a frequent pair with the smallest product id reachable through pairs."""
    pairs = basket_pair_counts(items, min_orders)
    edges = pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"))
    comp = connected_components(edges)
    return comp.select(F.col("vertex").alias("product_id"), "component")


BASKET_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 20
"""

ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, COUNT(*) AS k FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b2, COUNT(*) AS cnt
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 20),
r AS (SELECT a AS antecedent, b2 AS consequent, cnt FROM p
      UNION ALL SELECT b2, a, cnt FROM p)
SELECT r.antecedent, r.consequent, r.cnt / n.n AS support, r.cnt / ca.k AS confidence,
       (r.cnt / ca.k) / (cb.k / n.n) AS lift
FROM r JOIN c ca ON r.antecedent = ca.product_id JOIN c cb ON r.consequent = cb.product_id, n
"""
