import corpus_pipeline

# Made-up sentences; each row says what should become of it.
PLAIN = "the river was high and they had to wait for the old ferry until noon number {}"
PASSAGE = "what is the name of the tall tower that stands beside the old harbour gate"


def test_every_stage_takes_effect(spark, tmp_path):
    text = " ".join(PLAIN.format(i * 7919 % 1000) + f" word{i}" for i in range(60))
    rows = [(1, text), (2, text), (3, text.replace("word7 ", "other7 ")), (4, "1234 -- 99"),
            (5, None), (6, f"someone asked: {PASSAGE}?"), (7, "a short note about nothing much"),
            (7000, "")]
    docs = spark.createDataFrame([(i, t, "en", "made up", 1, i) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, "
                                 "n_chars long, score long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    left, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, left, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        left = spark.read.parquet(f"{tmp_path}/{number}")
        assert left.columns == docs.columns
        assert all(r.score == r.doc_id for r in left.collect())
        kept.append({r.doc_id for r in left.collect()})
    assert kept == [{1, 2, 3, 6, 7}, {2, 3, 6, 7}, {2, 6, 7}, {2, 7}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {2, 7}


def test_empty_documents(spark, tmp_path, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
