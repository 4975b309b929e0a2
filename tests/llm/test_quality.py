import os

from pyspark.sql import functions as F

from shopflow.llm.quality import document_quality, judge, train

GOOD, BAD = "A made-up sentence, plain and calm. Another one follows it. ", "BUY!!! NOW!!! $$$ "


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.xxhash64("doc_id") % 3 == 0
    got = judge(spark, docs, labels.where(~held), ["source", "lang"]).join(
        labels.where(held).withColumnRenamed("quality", "truth"), "doc_id").toPandas()
    good, bad = got[got.truth == 1], got[got.truth == 0]
    assert len(bad) > 50
    assert good.kept.mean() > 0.98 and bad.kept.mean() < 0.2


def test_sites_shrink_and_sway_unclear_texts(spark):
    docs = [(i, GOOD * (1 + i % 3), "good.org", "a") for i in range(60)]
    docs += [(100 + i, BAD * (1 + i % 3), "bad.org", "a") for i in range(60)]
    docs += [(200, None, "good.org", "a"), (201, None, "bad.org", "a"), (202, None, "new.org", "a"),
             (203, "", None, None), (None, GOOD, "good.org", "a")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(100 + i, 0) for i in range(40)]
                                   + [(None, 1), (5, 1), (6, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge(spark, docs, labels, ["host", "path"]).collect()}
    assert len(got) == 125
    assert got[50].kept and not got[150].kept
    assert got[200].site_prior > 0.9 > got[202].site_prior > 0.1 > got[201].site_prior
    assert got[200].quality > got[202].quality > got[201].quality


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert document_quality(spark, str(tmp_path)).count() == 0
    assert not train(docs.join(labels, "doc_id")).weights.any()
