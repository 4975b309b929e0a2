"""Exact deduplication with keyed streaming state.

Fingerprints of the documents are a stream. A stateful aggregation keeps, for every digest it has
ever seen, the document that stays (its id and the place of its content: file and row) and the
number of copies. The state lives in RocksDB on the executors' disks with its changes in the
checkpoint folder, and never expires, so later arrivals are judged against everything before them
and a restarted stream goes on where it stopped. Partial aggregation runs before the shuffle:
a text with millions of copies costs each task one row.

A digest alone is no proof. The whole texts of all hits are compared byte by byte (grouped by
text, again with partial aggregation), and texts that only share a digest are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import work_path
from shopflow.sources.tables import read_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_BYTES = 16 << 30


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def located(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, Column]:
    """``docs`` and the place of each row (file, row number in it).

    Rows that do not come straight from files are written to the work folder first.
    """
    def place(frame: DataFrame) -> Column:
        meta = frame.metadataColumn("_metadata")
        return F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("row"))

    try:
        docs.select(place(docs))
        return docs, place(docs)
    except AnalysisException:
        path = work_path(spark, "documents")
        docs.write.parquet(path)
        landed = spark.read.schema(docs.schema).parquet(path)
        return landed, place(landed)


def absorb(spark: SparkSession, keys_path: str, state_path: str) -> None:
    """Take all fingerprint files not seen before into the keyed state at ``state_path``."""
    session = spark.newSession()
    for name, value in {
            "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
            # Without this, each of many small stores holds megabytes of empty disk.
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
    }.items():
        session.conf.set(name, value)
    schema = session.read.parquet(keys_path).schema
    query = (session.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
             .parquet(keys_path)
             .groupBy("digest")
             .agg(F.max(F.struct("id", "place")).alias("keeper"), F.count(F.lit(1)).alias("n"))
             .writeStream.format("noop").outputMode("update")
             .option("checkpointLocation", state_path).trigger(availableNow=True).start())
    query.awaitTermination()


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """``digest, keep_id, keep_place, group_size`` of every digest in the state."""
    state = spark.read.format("statestore").load(state_path)
    return state.select("key.digest", F.col("value.max.id").alias("keep_id"),
                        F.col("value.max.place").alias("keep_place"),
                        F.col("value.count").alias("group_size"))


def find_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                text_col: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: ``id, place, digest, keep_id, keep_place, group_size, kept``.

    Texts are equal when their bytes are. Of equal texts the row with the greatest id stays (of
    rows that repeat an id, the one stored last; a null id counts as the smallest). A null text
    counts as an empty one. An empty table gives no rows. Other columns are not looked at.
    """
    docs, place = located(spark, docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), place.alias("place"), text.alias("text"))
    run = work_path(spark, "exact-dedup")
    rows.select("id", "place", digest(F.col("text")).alias("digest")).write.parquet(f"{run}/keys")
    keys = spark.read.parquet(f"{run}/keys")
    absorb(spark, f"{run}/keys", f"{run}/state")
    groups = read_state(spark, f"{run}/state")

    texts = rows.withColumn("digest", digest(F.col("text")))
    hits = texts.join(groups.where("group_size > 1").select("digest"), "digest", "left_semi")
    # Grouping by the text itself compares whole contents; a digest left with two is a collision.
    contents = hits.groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    clashes = (contents.groupBy(digest(F.col("text")).alias("digest")).agg(F.count("n").alias("n"))
               .where("n > 1").select("digest"))
    clashes.write.parquet(f"{run}/clashes")
    clashes = spark.read.parquet(f"{run}/clashes")
    found = keys.join(groups, "digest")
    if not clashes.isEmpty():
        told_apart = texts.join(clashes, "digest", "left_semi")
        exact = told_apart.groupBy("text").agg(
            F.max(F.struct("id", "place")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
        found = found.join(clashes, "digest", "left_anti").unionByName(
            told_apart.join(exact, "text").select(
                "digest", "id", "place", F.col("keeper.id").alias("keep_id"),
                F.col("keeper.place").alias("keep_place"), "group_size"))
    return found.withColumn("kept", F.col("place") == F.col("keep_place"))


def drop_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    docs, place = located(spark, docs)
    dropped = find_copies(spark, docs, id_col, text_col).where("not kept").select(
        F.col("place").alias("_dropped_place"))
    return docs.join(dropped, place == F.col("_dropped_place"), "left_anti")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: the copy that stays, the size of its group and its SHA-256."""
    found = find_copies(spark, read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))
