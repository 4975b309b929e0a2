"""Removing long passages that occur more than once in a corpus.

Which windows of a fixed length (in bytes or in words) occur elsewhere is settled exactly, but not
window by window. Documents are cut into blocks of windows, the same wherever the same content
stands, and Spark ranks the blocks by their content:

- blocks that are equal as a whole are settled together, and one of them stands for all;
- blocks whose common core occurs once are unique;
- the few blocks left, at the ends of repeated passages, are split into pieces and then single
  windows, and ranked again.

So the work follows the number of ends of passages, not of windows or of pairs. Every ranking is a
grouped count or minimum with partial aggregation: a passage in a third of all documents costs each
task one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.text import slices
from shopflow.llm.windows import FACTORS, Blocks, Hasher, cut_blocks, mix, split_block
from shopflow.session import work_path
from shopflow.sources.tables import read_table

#: Window starts in a piece of a block that must be looked at closely.
PIECE = 16
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) << np.uint64(20))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class ByteSymbols:
    """A text as its bytes."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, dtype=np.uint8)
        self.values = _BYTE_VALUES[data]
        self.text = text

    def slice(self, first: int, last: int) -> bytes:
        return self.text[first:last]

    def without(self, runs: list[list[int]]) -> bytes:
        ends = [0, *(x for run in runs for x in run), len(self.text)]
        return b"".join(self.text[a:b] for a, b in zip(ends[::2], ends[1::2]))


class WordSymbols:
    """A text as its words: runs of anything but ASCII white space."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, dtype=np.uint8)
        space = np.concatenate([[True], _SPACE[data], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends, self.text = edges[::2], edges[1::2], text
        self.values = np.zeros(len(self.starts), dtype=np.uint64)
        step = 1 << 17
        for i in range(0, len(self.starts), step):  # a few megabytes of text at a time
            a, b = self.starts[i:i + step], self.ends[i:i + step]
            hasher = Hasher(_BYTE_VALUES[data[a[0]:b[-1]]], FACTORS[0])
            self.values[i:i + step] = hasher.part(a - a[0], b - a[0])

    def slice(self, first: int, last: int) -> bytes:
        return self.text[self.starts[first]:self.ends[last - 1]] if last > first else b""

    def without(self, runs: list[list[int]]) -> bytes:
        words = self.text.split()
        ends = [0, *(x for run in runs for x in run), len(words)]
        return b" ".join(w for a, b in zip(ends[::2], ends[1::2]) for w in words[a:b])


BLOCKS = "key long, rank long, start long, n long, anchor long, core long, whole long"


def _rows(blocks: Blocks, key: int, rank: int | None, base: int = 0) -> list[np.ndarray]:
    """Columns of ``BLOCKS``; without a given rank every block gets its own."""
    n = len(blocks.start)
    start = blocks.start + base
    ranks = (np.full(n, rank, np.int64) if rank is not None else
             mix(start.astype(np.uint64) + np.uint64(key % 2 ** 64)).view(np.int64))
    return [np.full(n, key, np.int64), ranks, start, blocks.n, blocks.anchor,
            blocks.core.view(np.int64), blocks.whole.view(np.int64)]


def _batch(parts: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                      names=names)


def settle(blocks: DataFrame, anywhere: bool) -> DataFrame:
    """Blocks with ``repeated`` (all windows occur elsewhere) and ``open`` (some may).

    Blocks that are neither are left out. ``anywhere``: any other occurrence counts; else only one
    of a lower rank. Of equal blocks, those of the lowest rank stay open for all.
    """
    classes = blocks.groupBy("core", "whole").agg(F.min("rank").alias("first"),
                                                  F.count(F.lit(1)).alias("copies"))
    cores = classes.groupBy("core").agg((F.count(F.lit(1)) > 1).alias("mixed"))
    known = classes.join(cores, "core").where("copies > 1 OR mixed")
    repeated = F.col("copies") > 1 if anywhere else F.col("rank") > F.col("first")
    return (blocks.join(known, ["core", "whole"])
            .withColumn("repeated", repeated)
            .withColumn("open", F.col("mixed") & (F.col("rank") == F.col("first")))
            .where("repeated OR open").drop("first", "copies", "mixed"))


def repeated_windows(spark: SparkSession, docs: DataFrame, symbols: type, length: int, gram: int,
                     anywhere: bool) -> DataFrame:
    """``key, start, n``: runs of window starts that occur elsewhere, by document key.

    ``docs`` has ``key``, ``rank`` (long) and ``text`` (binary).
    """
    run = work_path(spark, "repeats")
    names = [c.split()[0] for c in BLOCKS.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            found = [_rows(cut_blocks(symbols(text).values, length, gram), key,
                           None if anywhere else rank)
                     for key, rank, text in zip(*(c.to_pylist() for c in piece.columns))]
            yield _batch(found, names)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            rows = []
            for key, text, blocks in zip(*(c.to_pylist() for c in piece.columns)):
                own, seen = symbols(text), {}
                for b in blocks:
                    content = own.slice(b["start"], b["start"] + b["n"] + length - 1)
                    if known := seen.get((content, b["n"], b["anchor"])):
                        known["shifts"].append(b["start"] - known["start"])
                    else:
                        rows.append({**b, "key": key, "content": content, "shifts": [0]})
                        seen[content, b["n"], b["anchor"]] = rows[-1]
            yield pa.RecordBatch.from_pylist(rows, schema=context_schema)

    def split(size: int):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in slices(batches, "content", 1 << 20):
                found = [_rows(Blocks(np.zeros(0, "i8"), *[np.zeros(0, "i8")] * 2,
                                      *[np.zeros(0, "u8")] * 2), 0, 0)]
                for b in piece.to_pylist():
                    values = symbols(b["content"]).values
                    for at, n in ([(0, b["n"])] if b["pieces"] is None else
                                  [(p["start"] - b["start"], p["n"]) for p in b["pieces"]
                                   if 0 <= p["start"] - b["start"] < b["n"]]):
                        part = split_block(values[at:at + n + length - 1], n, b["anchor"] - at,
                                           length, size)
                        found.append(_rows(part, b["key"], None if anywhere else b["rank"],
                                           b["start"] + at))
                yield _batch(found, names)
        return work

    context_schema = pa.schema([("key", pa.int64()), ("rank", pa.int64()), ("start", pa.int64()),
                                ("n", pa.int64()), ("anchor", pa.int64()),
                                ("content", pa.binary()), ("shifts", pa.list_(pa.int64()))])
    # There are many blocks: what follows from other columns, or is large for no reason, stays out.
    blocks = docs.select("key", "rank", "text").mapInArrow(cut, BLOCKS).withColumn(
        "anchor", F.col("anchor") - F.col("start"))
    (blocks.drop("rank") if anywhere else blocks).write.parquet(f"{run}/blocks")
    blocks = spark.read.parquet(f"{run}/blocks")
    if anywhere:
        blocks = blocks.withColumn("rank", F.xxhash64("key", "start"))
    settle(blocks, anywhere).write.parquet(f"{run}/settled")
    settled = spark.read.parquet(f"{run}/settled")

    # The content of the blocks left open is small; it is cut out of the documents once.
    wanted = settled.where("open").groupBy("key").agg(F.collect_set(F.struct(
        "start", "n", "rank", "anchor")).alias("blocks"))
    docs.select("key", "text").join(wanted, "key").mapInArrow(
        contexts, "key long, rank long, start long, n long, anchor long, content binary, "
                  "shifts array<long>").write.parquet(f"{run}/contexts")
    content = spark.read.parquet(f"{run}/contexts")

    whole = content.withColumn("pieces", F.lit(None).cast("array<struct<start:long,n:long>>"))
    whole.mapInArrow(split(min(PIECE, length // 2)), BLOCKS).write.parquet(f"{run}/pieces")
    settle(spark.read.parquet(f"{run}/pieces"), anywhere).write.parquet(f"{run}/settled-pieces")
    pieces = spark.read.parquet(f"{run}/settled-pieces")

    # Pieces and windows belong to the block with the same anchor.
    anchor = F.col("start") + F.col("anchor")
    left = pieces.where("open").groupBy("key", anchor.alias("at")).agg(
        F.collect_set(F.struct("start", "n")).alias("pieces"))
    close = content.withColumn("at", anchor).join(left, ["key", "at"]).select(
        *whole.columns)
    close.mapInArrow(split(1), BLOCKS).write.parquet(f"{run}/windows")
    windows = settle(spark.read.parquet(f"{run}/windows"), anywhere)

    # A block that stands several times in a document was looked at once.
    places = content.select("key", anchor.alias("at"), F.explode("shifts").alias("shift"))
    inner = pieces.unionByName(windows).where("repeated").select("key", "start", "n",
                                                                 anchor.alias("at"))
    return settled.where("repeated").select("key", "start", "n").unionByName(
        inner.join(places, ["key", "at"]).select(
            "key", (F.col("start") + F.col("shift")).alias("start"), "n"))


RESULT = "doc_id long, n_symbols long, n_removed long, n_spans long, kept_sha256 string, kept string"


def remove_repeats(spark: SparkSession, docs: DataFrame, by_word: bool, length: int, gram: int,
                   anywhere: bool, id_col: str = "doc_id", text_col: str = "text",
                   with_text: bool = True) -> DataFrame:
    """``doc_id, n_symbols, n_removed, n_spans, kept_sha256, kept`` of each document.

    Removed is every byte (or word) of a window of ``length`` that also starts elsewhere
    (``anywhere``), or in a document with a smaller id. Windows never cross documents and are
    judged on the input. ``kept`` is the text left (words joined by a space), without characters
    that lost some of their bytes. A null text counts as empty; a null id as the smallest; rows
    with the same id and text are copies of each other, and within one id nothing is smaller.
    """
    symbols = WordSymbols if by_word else ByteSymbols
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), number.alias("rank"),
                       text.alias("text"), F.xxhash64(number, text).alias("key"))
    found = repeated_windows(spark, rows, symbols, length, gram, anywhere)
    spans = found.groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            out = []
            for doc_id, data, runs in zip(*(c.to_pylist() for c in piece.columns)):
                own = symbols(data)
                cover = np.zeros(len(own.values) + 1, dtype=np.int64)
                if runs:
                    first = np.array([r["start"] for r in runs])
                    last = first + np.array([r["n"] for r in runs]) - 1 + length
                    np.add.at(cover, first, 1)
                    np.add.at(cover, last, -1)
                gone = np.cumsum(cover)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
                kept = own.without(edges.reshape(-1, 2).tolist())
                out.append((doc_id, len(gone), int(gone.sum()), len(edges) // 2,
                            hashlib.sha256(kept).hexdigest(),
                            kept.decode(errors="ignore") if with_text else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.string()] * 2)],
                names=["doc_id", "n_symbols", "n_removed", "n_spans", "kept_sha256", "kept"])

    return rows.join(spans, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        remove, RESULT)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur more than once."""
    return remove_repeats(spark, read_table(spark, folder, "documents"), by_word=False, length=400,
                          gram=200, anywhere=True, with_text=False).select(
        "doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word passages that an earlier document has."""
    return remove_repeats(spark, read_table(spark, folder, "documents"), by_word=True, length=50,
                          gram=25, anywhere=False, with_text=False).select(
        "doc_id", F.col("n_symbols").alias("n_words"), "n_removed", "kept_sha256", "n_spans")
