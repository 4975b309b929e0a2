"""Join helpers.

Join strategy is left to Catalyst and adaptive execution: a side is broadcast only when its
measured size at run time is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise a
sort-merge join shuffles both sides, and skew-join splitting handles a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (a global aggregate) to every row of ``df``.

    A global aggregate without grouping returns exactly one row, so it is read as a scalar
    subquery, which needs no join.
    """
    row = one_row.select(F.struct("*").alias("row")).scalar()
    return df.select("*", *[row.getField(c).alias(c) for c in one_row.columns])


def product_dimension(products: DataFrame, categories: DataFrame,
                      departments: DataFrame) -> DataFrame:
    """Products with their category and department attributes (left joins along the key chain).

    ``category_id`` is the product's own value, ``department_id`` the category's; each looked-up
    column is null when its key is null or has no match. ``matched_category_id`` is the id of
    the category actually found (null when the product's category does not exist).
    """
    cats = categories.select(
        F.col("category_id").alias("_cat_id"), "department_id", "category_name")
    deps = departments.select(F.col("department_id").alias("_dep_id"), "department_name")
    return (products
            .join(cats, products.category_id == cats._cat_id, "left")
            .join(deps, F.col("department_id") == deps._dep_id, "left")
            .select("product_id", "product_name", "category_id",
                    F.col("_cat_id").alias("matched_category_id"), "category_name",
                    "department_id", "department_name",
                    "price", "description", "image_url"))
