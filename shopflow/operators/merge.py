"""Keyed tables in plain files with in-place merges (upserts) that rewrite only what changed.

A keyed table is a folder (Parquet, or another format of ``Files``) partitioned by ``_bucket = pmod(xxhash64(key), buckets)``. The
number of buckets is itself an outer partition column, so it stays that of the table whatever the
session's setting becomes.
A merge of a batch of rows:

1. writes the batch to a staging folder, so it is computed once;
2. finds the buckets the batch touches (at most ``buckets`` values, so that list is bounded);
3. reads only those partitions of the table (static partition pruning);
4. combines old and new rows per key with a caller-supplied rule (default: the new row wins) into
   a second staging folder, which cuts the lineage back to the table;
5. notes that folder in ``_pending`` inside the table, overwrites exactly those partitions from it
   (dynamic partition overwrite), and clears the note.

Partitioned writes use the ``rebalance`` hint: rows are clustered by partition value, and
adaptive execution splits a partition value that is much larger than the others over several
tasks, so a hot bucket or day does not become one long task.

Steps 3–5 only touch partitions of the batch's keys, so a merge costs in proportion to the touched
buckets, not the whole table. Merging the same batch twice gives the same table when the rule is
idempotent (replace-by-key and keep-greatest both are). A job that dies before step 5 leaves the
table as it was. One that dies within step 5 may have removed a bucket before its new rows were in
place; the next merge finds the note and completes the replacement first. Staging folders are
never deleted here. A table takes one merge at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BUCKET = "_bucket"
BUCKETS = "_buckets"
BUCKETS_SETTING = "shopflow.merge.buckets"
#: Spark's readers pass over folders with a leading underscore.
PENDING = "_pending"


@dataclass(frozen=True)
class Files:
    """How a keyed table is stored. Formats that don't hold a schema need one here."""
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    schema: StructType | None = None

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        if self.schema is not None:
            reader = reader.schema(StructType([
                *self.schema.fields, StructField(BUCKETS, IntegerType()),
                StructField(BUCKET, IntegerType())]))
        return reader.load(path)

    def write(self, rows: DataFrame, path: str, **options: str) -> None:
        """Replace the whole table, or only the rows' own buckets if the options say so."""
        (rows.hint("rebalance", BUCKET).write.mode("overwrite").format(self.format)
         .options(**self.options, **options).partitionBy(BUCKETS, BUCKET).save(path))


PARQUET = Files()


def bucket_count(spark: SparkSession, default: int = 16) -> int:
    """Buckets of new keyed tables: the session setting ``shopflow.merge.buckets`` or the default.

    Size it so a bucket holds roughly what one merge should rewrite (e.g. a few hundred MB);
    a merge rewrites every bucket its batch touches.
    """
    return int(spark.conf.get(BUCKETS_SETTING, str(default)))


def bucket_of(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def write_keyed_table(df: DataFrame, path: str, key: list[str], buckets: int,
                      files: Files = PARQUET) -> None:
    """Create (or replace) a keyed table from ``df``."""
    files.write(df.withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, bucket_of(key, buckets)),
                path)


def read_keyed_table(spark: SparkSession, path: str, files: Files = PARQUET) -> DataFrame:
    return files.read(spark, path).drop(BUCKETS, BUCKET)


def replace_by_key(key: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """New rows replace old rows with the same key; other old rows stay."""
    def rule(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(new.select(*key), key, "left_anti").unionByName(new)
    return rule


def insert_missing(key: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Old rows stay; new rows are added only for keys not yet present."""
    def rule(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new.join(old.select(*key), key, "left_anti"))
    return rule


def read_if_written(spark: SparkSession, path: str, files: Files = PARQUET) -> DataFrame | None:
    """The table at ``path``; None if the folder is missing or has no files yet."""
    try:
        return files.read(spark, path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _existing(spark: SparkSession, path: str, files: Files) -> DataFrame | None:
    table = read_if_written(spark, path, files)
    if table is None:
        return None
    if {BUCKETS, BUCKET} <= set(table.columns):
        first = table.select(BUCKETS).first()
        if first is None:
            return None
        if first[0] is not None:
            return table
    raise ValueError(f"{path} is not a keyed table")


def _replace_buckets(spark: SparkSession, staged: str, path: str, files: Files) -> None:
    files.write(spark.read.parquet(staged), path, partitionOverwriteMode="dynamic")


def _note_pending(spark: SparkSession, path: str, staged: list[str]) -> None:
    (spark.createDataFrame([(s,) for s in staged], "staged string").coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/{PENDING}"))


def finish_interrupted_merge(spark: SparkSession, path: str, files: Files = PARQUET) -> None:
    """Complete the replacement of buckets that an earlier merge had begun when it died."""
    pending = read_if_written(spark, f"{path}/{PENDING}")
    staged = [r.staged for r in pending.collect()] if pending is not None else []
    for folder in staged:
        _replace_buckets(spark, folder, path, files)
    if staged:
        _note_pending(spark, path, [])


def merge_into_keyed_table(spark: SparkSession, batch: DataFrame, path: str, key: list[str],
                           buckets: int, staging_root: str,
                           rule: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                           files: Files = PARQUET) -> None:
    """Merge ``batch`` (one row per key) into the keyed table at ``path``.

    ``buckets`` counts for a table that has no rows yet. A folder that holds other files than a
    keyed table's is refused.
    """
    rule = rule or replace_by_key(key)
    finish_interrupted_merge(spark, path, files)
    table = _existing(spark, path, files)
    if table is not None:
        buckets = table.select(BUCKETS).first()[0]
    staging = f"{staging_root.rstrip('/')}/merge-{uuid.uuid4().hex[:12]}"
    (batch.withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, bucket_of(key, buckets))
     .write.parquet(f"{staging}/batch"))
    new = spark.read.parquet(f"{staging}/batch")
    # At most `buckets` distinct values: a bounded list to prune the table's partitions.
    touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
    if not touched:
        return
    old = (spark.createDataFrame([], new.schema) if table is None
           else table.where(F.col(BUCKET).isin(touched)))
    rule(old.select(*new.columns), new).write.parquet(f"{staging}/merged")
    _note_pending(spark, path, [f"{staging}/merged"])
    _replace_buckets(spark, f"{staging}/merged", path, files)
    _note_pending(spark, path, [])
