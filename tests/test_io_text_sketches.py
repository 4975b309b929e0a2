"""Round trips through the file sources and sinks, word tokenization on awkward text, and the
approximate summaries against exact answers."""

from __future__ import annotations

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from helpers import scale_dir
from shopflow.jobs import analytics
from shopflow.plans import sketches, words
from shopflow.sources.tables import read_table


def test_word_tokens_on_awkward_text(spark):
    # Made-up lines: runs of spaces and tabs, a no-break space, decomposed accents, punctuation.
    lines = spark.createDataFrame([
        ("a.txt", "  Été\tété  ete x  "),
        ("a.txt", unicodedata.normalize("NFD", "Été") + " l'été, «été»"),
        ("b.txt", ""),
        ("b.txt", "—  ...  !"),
    ], "file_name string, value string")
    raw = {r["word"]: r["n"] for r in words.word_count(lines).collect()}
    assert raw["Été"] == 1 and raw["ete x"] == 1
    assert raw[unicodedata.normalize("NFD", "Été")] == 1
    norm = {r["word"]: r["n"] for r in words.word_count_normalized(lines).collect()}
    assert norm == {"été": 4, "ete": 1, "x": 1, "l'été": 1}
    per_file = words.word_count_per_file(lines).groupBy("word").agg(F.sum("n").alias("n"))
    assert {r["word"]: r["n"] for r in per_file.collect()} == norm


def test_sketches_within_their_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    orders = read_table(spark, folder, "retail_orders")
    items = read_table(spark, folder, "order_items")
    approx = {r[0]: r[1] for r in sketches.approx_distinct_customers_daily(orders).collect()}
    exact = {r[0]: r[1] for r in orders.where(F.col("order_date").isNotNull()).groupBy(
        F.to_date("order_date")).agg(F.countDistinct("customer_id")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[d] - exact[d]) / max(exact[d], 1) for d in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    values = sorted(r[0] for r in items.groupBy("order_id").agg(F.sum("subtotal"))
                    .select("sum(subtotal)").collect() if r[0] is not None)
    n = len(values)
    for r in sketches.approx_order_value_quantiles(items).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks)

    total = items.count()
    top = {r[0]: r[1] for r in sketches.frequent_products(items).collect()}
    counts = {r[0]: r[1] for r in items.groupBy("product_id").count().collect()
              if r[0] is not None}
    for pid, c in counts.items():
        if c >= 0.01 * total:
            assert abs(top[pid] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert pid not in top


def test_sample_sizes_per_status(spark, data_dir):
    orders = read_table(spark, os.path.join(data_dir, "sf0.1"), "retail_orders")
    from shopflow.functions.status import normalize_status
    sample = sketches.sample_orders_by_status(orders)
    got = {r[0]: r[1] for r in sample.groupBy(normalize_status("order_status")).count().collect()}
    sizes = {r[0]: r[1] for r in orders.groupBy(normalize_status("order_status")).count()
             .collect()}
    for status, n in sizes.items():
        assert abs(got.get(status, 0) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1
    assert sample.select("order_id").distinct().count() == sample.count()


def test_column_profile_matches_pandas(spark, data_dir):
    folder = scale_dir(data_dir, "odd")
    prof = {(r[0], r[1]): tuple(r[2:]) for r in analytics.column_profile(spark, folder).collect()}
    for name in ["retail_orders", "order_items", "products", "categories", "departments"]:
        pdf = read_table(spark, folder, name).toPandas()
        for col in pdf.columns:
            s = pdf[col]
            assert prof[(name, col)] == (len(s), int(s.isna().sum()), int(s.dropna().nunique()))
