import hashlib

from pyspark.sql import functions as F

from shopflow.llm import exact_dedup

# Made-up texts: copies, an empty and a null text, a repeated row, and near misses.
ROWS = [(1, "a b"), (2, "a b"), (3, "a b "), (4, ""), (5, None), (6, "x" * 300_000),
        (7, "x" * 300_000), (8, "é"), (8, "é"), (None, "a b"), (9, "é")]


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    return sorted((i is not None, i or 0, max(x for x in groups[t or ""] if x is not None),
                   len(groups[t or ""])) for i, t in rows)


def result(found):
    return sorted((r.id is not None, r.id or 0, r.keep_id, r.group_size) for r in found.collect())


def frame(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "extra", 0) for r in rows],
                                 "doc_id long, text string, digest string, n int")


def test_copies_match_a_dictionary(spark):
    found = exact_dedup.find_copies(spark, frame(spark))
    assert result(found) == expected(ROWS)
    assert found.where("kept").count() == len({t or "" for _, t in ROWS})


def test_texts_that_share_a_digest_are_told_apart(spark):
    def weak(text):
        return F.when(F.length(text) > 2, "long").otherwise("short")
    assert result(exact_dedup.find_copies(spark, frame(spark), digest=weak)) == expected(ROWS)


def test_drop_copies_keeps_one_row_of_each_text_and_every_column(spark):
    kept = exact_dedup.drop_copies(spark, frame(spark))
    assert kept.columns == ["doc_id", "text", "digest", "n"]
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in ROWS})


def test_empty_table(spark):
    assert exact_dedup.find_copies(spark, frame(spark, [])).count() == 0


def test_later_arrivals_meet_the_kept_state(spark, tmp_path):
    keys, state = f"{tmp_path}/keys", f"{tmp_path}/state"
    schema = "id long, place struct<file:string,row:long>, digest string"
    for batch in ([(1, ("f", 0), "a"), (2, ("f", 1), "b")], [(3, ("g", 0), "a")]):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(keys)
        exact_dedup.absorb(spark, keys, state)
    got = {r.digest: (r.keep_id, r.group_size)
           for r in exact_dedup.read_state(spark, state).collect()}
    assert got == {"a": (3, 2), "b": (2, 1)}


def test_job_hashes_the_whole_text(spark, tmp_path):
    frame(spark, [(1, "long " * 9999), (2, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.text_sha256 for r in
           exact_dedup.exact_duplicates(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256(b"long " * 9999).hexdigest(),
                   2: hashlib.sha256(b"").hexdigest()}
