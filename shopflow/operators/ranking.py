"""Ordering operators: best row overall, best row per key, top-k and numbered global sorts.

Per-key winners use ``row_number() == 1`` (or ``<= k``) over a window: Spark plans a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most k rows per key and a hot
key never sends all of its rows to one task. Global numbering of a large sort avoids a
partition-less window (which would pull every row into one task): the sort is range-partitioned,
each row knows its index within its partition, and a small per-partition count table supplies
the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import work_path


def argmax_row(df: DataFrame, value: str, tie: list[str | Column]) -> DataFrame:
    """The single row with the greatest non-null ``value``; ties by ``tie`` ascending."""
    order = [F.col(value).desc()] + [F.col(t).asc() if isinstance(t, str) else t for t in tie]
    return df.where(F.col(value).isNotNull()).orderBy(*order).limit(1)


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int,
                  rank_col: str | None = None) -> DataFrame:
    """At most ``n`` rows per key in ``order``; ``rank_col`` keeps the 1-based rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject (each task keeps k rows), so only
    k rows per task move; numbering them afterwards touches at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(position, F.row_number().over(w).cast("bigint"))


def number_sorted(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """All rows of ``df`` numbered 1..n in ``order`` without funnelling them through one task.

    The sort runs once, into the shared work folder: each row's index inside its sorted partition
    comes from ``monotonically_increasing_id`` (partition index in the upper bits, row index in
    the lower 33), and a table of per-partition counts — one row per partition, so it is
    broadcast — turns that into a global position. ``order`` must be a total order (end it with a
    unique key) for the numbering to be stable.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, "sorted")
    df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_mid", 33))
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft("_part", 33)
    return rows.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + local + 1).cast("bigint").alias(position), *df.columns)
