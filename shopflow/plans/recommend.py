"""Products to suggest to each customer, by what is bought together.

Two products are as similar as the share of baskets with either that hold both. Pairs are counted
within baskets by a self-join on the order, whose skewed keys adaptive execution splits, and counts
are combined in each task before they are shuffled; a pair carries the basket counts of its products,
so it is shuffled once. Each product passes on only its nearest neighbours, as one list. The lists
are brought together by customer and opened there, so candidates are never shuffled themselves. A
customer's part is bounded by the number of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.ranking import top_n_per_key
from shopflow.plans.baskets import baskets, product_order_counts


def product_neighbours(basket: DataFrame, n: int = 20) -> DataFrame:
    """``product_id, neighbour, similarity`` of the ``n`` products most similar to each."""
    counted = basket.join(product_order_counts(basket), "product_id").select(
        "order_id", "product_id", "orders")
    one, other = counted.toDF("order_id", "product_a", "orders_a"), counted.toDF(
        "order_id", "product_b", "orders_b")
    pairs = one.join(other, "order_id").where(F.col("product_a") < F.col("product_b")).groupBy(
        "product_a", "product_b").agg(
        F.count(F.lit(1)).alias("both"), F.max("orders_a").alias("orders_a"),
        F.max("orders_b").alias("orders_b"))
    either = F.col("orders_a") + F.col("orders_b") - F.col("both")
    directed = pairs.withColumn("similarity", F.col("both") / either).select(F.inline(F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("neighbour"),
                 "similarity"),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("neighbour"),
                 "similarity"))))
    return top_n_per_key(directed, ["product_id"], [F.col("similarity").desc(), F.col("neighbour")],
                         n)


def recommend_products(orders: DataFrame, items: DataFrame, n: int = 10,
                       neighbours: int = 20) -> DataFrame:
    """The ``n`` best products that each customer has not bought yet, with score and rank.

    Scores that are equal to nine decimals tie; the lower product id goes first.
    """
    basket = baskets(items)
    bought = (orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
              .join(basket, "order_id").select("customer_id", "product_id").distinct())
    near = product_neighbours(basket, neighbours).groupBy("product_id").agg(
        F.collect_list(F.struct(F.col("neighbour").alias("product_id"), "similarity")).alias("near"))
    # What a customer bought goes along without a similarity, to be left out afterwards.
    own = F.array(F.struct("product_id", F.lit(None).cast("double").alias("similarity")))
    scores = (bought.join(near, "product_id", "left").repartition("customer_id")
              .select("customer_id", F.inline(F.concat(own, F.coalesce("near", F.array()))))
              .groupBy("customer_id", "product_id")
              .agg(F.sum("similarity").alias("score"),
                   F.count_if(F.col("similarity").isNull()).alias("bought"))
              .where("bought = 0").drop("bought"))
    best = top_n_per_key(scores, ["customer_id"],
                         [F.round("score", 9).desc(), F.col("product_id")], n, "rank")
    return best.select("customer_id", "product_id", "score", F.col("rank").cast("int").alias("rank"))


RECOMMEND_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
c AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS z, COUNT(*) AS n
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
s AS (SELECT a, z, p.n / (ca.n + cz.n - p.n) AS similarity
      FROM p JOIN c ca ON a = ca.product_id JOIN c cz ON z = cz.product_id
      QUALIFY ROW_NUMBER() OVER (PARTITION BY a ORDER BY similarity DESC, z) <= 20),
k AS (SELECT DISTINCT customer_id, product_id FROM retail_orders JOIN b USING (order_id)
      WHERE customer_id IS NOT NULL),
r AS (SELECT customer_id, z AS product_id, SUM(similarity) AS score
      FROM k JOIN s ON k.product_id = s.a GROUP BY 1, 2)
SELECT customer_id, product_id, score, CAST(ROW_NUMBER() OVER (
         PARTITION BY customer_id ORDER BY ROUND(score, 9) DESC, product_id) AS INTEGER) AS rank
FROM r ANTI JOIN k USING (customer_id, product_id) QUALIFY rank <= 10
"""
