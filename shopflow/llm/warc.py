"""Web archives (WARC 1.1) as a Spark data source.

Reading lists the archive files and plans them into partitions of similar size. Each record's
headers are parsed first; filters on the record type and other header fields decide there, and a
payload that is filtered out, or that the requested schema leaves out, is skipped by seeking past
it. ``register_warc`` sets a session up for this.

Writing appends one archive file per task. A file is written in a subfolder that readers pass
over, and moved into place once all tasks are done, so a task that runs twice adds its records
once. Payloads seen before become ``revisit`` records, which
keep the HTTP headers and name the record that holds the content.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    In, InputPartition, IsNotNull, StringStartsWith,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from shopflow.llm.store import open_store
from shopflow.session import work_path
from shopflow.sources.tables import read_table

#: Header fields by column. ``http_length`` is the payload's length that the HTTP headers state.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "date": "WARC-Date",
           "target_uri": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest",
           "refers_to": "WARC-Refers-To"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", http_length long, payload binary"
PARTITION_BYTES = 128 << 20
#: Subfolder for the files of writes that are not committed.
UNCOMMITTED = "_uncommitted"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    name: str


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``.

    Rows to write have the columns ``record_id, target_uri, date, payload_digest, refers_to``
    (strings), ``http_length`` and ``payload``; a row with ``refers_to`` is a revisit. Option
    ``compression``: ``none`` (default) or ``gzip`` (one member for each record).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("WARC files are appended to a folder, never overwritten")
        return WarcWriter(self.options["path"], self.options.get("compression", "none"))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.filters = path, columns, []

    def pushFilters(self, filters) -> Iterator:  # the name that Spark calls
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) and (
                    len(f.attribute) == 1 and f.attribute[0] in HEADERS):
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, root = open_store(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        planned, size = [Files([])], 0
        for info in sorted(found, key=lambda i: i.path):
            if (info.is_file and info.path.endswith((".warc", ".warc.gz"))
                    and info.path.split("/")[-2] != UNCOMMITTED):
                if planned[-1].paths and size + info.size > PARTITION_BYTES:
                    planned.append(Files([]))
                    size = 0
                planned[-1].paths.append(info.path)
                size += info.size
        return planned

    def wanted(self, header: dict[str, str]) -> bool:
        for f in self.filters:
            value = header.get(HEADERS[f.attribute[0]].lower())
            if value is None or (
                    isinstance(f, EqualTo) and value != f.value
                    or isinstance(f, In) and value not in f.value
                    or isinstance(f, StringStartsWith) and not value.startswith(f.value)):
                return False
        return True

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = open_store(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                source = io.BufferedReader(raw, 1 << 20)
                yield from self.records(gzip.GzipFile(fileobj=source) if path.endswith(".gz")
                                        else source)

    def records(self, source) -> Iterator[tuple]:
        while (version := source.readline()):
            if not version.strip():
                continue  # the blank lines that end a record
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            header = read_headers(source)
            left = int(header["content-length"])
            end = source.tell() + left
            if self.wanted(header):
                http = {}
                if header.get("content-type", "").startswith("application/http"):
                    source.readline()
                    http = read_headers(source)
                values = {c: header.get(h.lower()) for c, h in HEADERS.items()}
                if "http_length" in self.columns and "content-length" in http:
                    values["http_length"] = int(http["content-length"])
                if "payload" in self.columns and values["record_type"] != "revisit":
                    values["payload"] = source.read(end - source.tell())
                yield tuple(values.get(c) for c in self.columns)
            source.seek(end)


def read_headers(source) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found = {}
    while (line := source.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, compression: str):
        self.path, self.compression = path, compression

    def write(self, iterator) -> Written:
        store, root = open_store(self.path)
        store.create_dir(f"{root}/{UNCOMMITTED}", recursive=True)
        name = f"{uuid.uuid4().hex}.warc" + ".gz" * (self.compression == "gzip")
        with store.open_output_stream(f"{root}/{UNCOMMITTED}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    record = record_bytes(row)
                    out.write(gzip.compress(record) if self.compression == "gzip" else record)
        return Written(name)

    def commit(self, messages) -> None:
        store, root = open_store(self.path)
        for message in filter(None, messages):
            store.move(f"{root}/{UNCOMMITTED}/{message.name}", f"{root}/{message.name}")

    def abort(self, messages) -> None:
        """Delete the files of finished tasks, also those that a failed commit has moved."""
        store, root = open_store(self.path)
        for message in filter(None, messages):
            for info in store.get_file_info([f"{root}/{UNCOMMITTED}/{message.name}",
                                             f"{root}/{message.name}"]):
                if info.is_file:
                    store.delete_file(info.path)


def record_bytes(row: dict) -> bytes:
    """One record. Line ends in header values become spaces; null fields are left out."""
    revisit = row["refers_to"] is not None
    payload = b"" if revisit else row["payload"] or b""
    length = row["http_length"] if revisit else len(payload)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {length}\r\n\r\n").encode() + payload
    fields = {"WARC-Type": "revisit" if revisit else "response"}
    fields |= {h: row[c] for c, h in HEADERS.items() if row.get(c) is not None
               and c != "record_type"}
    if revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def archive_records(pages: DataFrame, captured: str, id_col: str = "page_id",
                    url_col: str = "url", body_col: str = "html",
                    least_bytes: int = 1000) -> DataFrame:
    """Pages as rows to write: of equal payloads the greatest id holds the content.

    Payloads under ``least_bytes`` always keep their own content. A null body is an empty one.
    """
    body = F.coalesce(F.col(body_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"),
                        body.alias("payload"), F.sha2(body, 256).alias("content"))
    shared = (rows.where(F.length("payload") >= least_bytes).groupBy("content")
              .agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    revisit = F.col("holder").isNotNull() & ~F.col("id").eqNullSafe(F.col("holder"))
    urn = F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    return rows.join(shared, "content", "left").select(
        urn.alias("record_id"), "target_uri", F.lit(captured).alias("date"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        F.when(revisit, F.concat(F.lit("urn:page:"), "holder")).alias("refers_to"),
        F.length("payload").cast("long").alias("http_length"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as web archives and list what reading them back gives.

    Length and digest of a response are those of the payload read; those of a revisit are stated
    in its headers.
    """
    register_warc(spark)
    path = work_path(spark, "warc")
    records = archive_records(read_table(spark, folder, "pages"), "2025-01-01T00:00:00Z")
    records.write.format("warc").option("compression", "gzip").mode("append").save(path)
    page = F.regexp_extract("record_id", r"^urn:page:(-?\d+)$", 1).try_cast("long")
    holder = F.regexp_extract("refers_to", r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return spark.read.format("warc").load(path).select(
        page.alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "http_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1))
        .alias("payload_digest"),
        "record_type", holder.alias("refers_to"), "target_uri")
