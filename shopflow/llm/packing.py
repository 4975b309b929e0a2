"""Packing documents into training sequences of several permitted lengths.

Documents are dealt into groups of bounded size, and each group is packed by itself in one task,
so the work spreads over the cluster and a group's few part-filled bins are all that is lost. In a
group, pieces go longest first into the open bin with the least room that still holds them. If
there is none, a bin is opened; every permitted length is tried as the usual size of new bins, and
the packing with the least total cost stays. At last each bin shrinks to the smallest length that
holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shopflow.llm.text import annotate
from shopflow.llm.tokens import default_tokenizer, encoder
from shopflow.session import work_path
from shopflow.sources.tables import read_table

CAPACITIES = (2048, 4096, 8192)
#: Documents packed together, about.
GROUP_DOCS = 20_000


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: linear, plus attention's quadratic part."""
    return capacity * (1 + capacity / 65_536)


def fill_bins(sizes: list[int], capacities: list[int], usual: int) -> tuple[list[int], list[int]]:
    """Best fit of ``sizes`` (descending): each piece's bin, and the room filled in each bin."""
    bin_of, filled, rooms, by_room = [], [], [], {}
    for size in sizes:
        at = bisect_left(rooms, size)
        if at < len(rooms):
            left = rooms[at]
            own = by_room[left].pop()
            if not by_room[left]:
                del by_room[left], rooms[at]
        else:
            own, left = len(filled), capacities[bisect_left(capacities, max(size, usual))]
            filled.append(0)
        bin_of.append(own)
        filled[own] += size
        left -= size
        if left:
            if left not in by_room:
                insort(rooms, left)
                by_room[left] = []
            by_room[left].append(own)
    return bin_of, filled


def pack_group(sizes: list[int], capacities: list[int],
               cost=sequence_cost) -> tuple[list[int], list[int]]:
    """The cheapest packing found: each piece's bin, and each bin's final length."""
    best = None
    for usual in capacities:
        bin_of, filled = fill_bins(sizes, capacities, usual)
        final = [capacities[bisect_left(capacities, n)] for n in filled]
        total = sum(map(cost, final))
        if best is None or total < best[0]:
            best = total, bin_of, final
    return best[1], best[2]


def pack(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
         group_docs: int = GROUP_DOCS, id_col: str = "doc_id",
         length_col: str = "n_tokens") -> DataFrame:
    """Assign every document to sequences.

    One row per piece: ``bin_id, capacity, position`` (where the piece starts in the sequence),
    the document's id, ``first_token`` (where the piece starts in the document) and ``n_tokens``.
    A document longer than the greatest capacity is cut into full sequences and a rest. A null
    or zero length gives a piece of no tokens, so no document is lost. Repeated ids are packed as
    they come; bins are numbered within their group.
    """
    sizes = sorted(set(capacities))
    rows = lengths.select(F.col(id_col).alias("doc_id"),
                          F.coalesce(F.col(length_col), F.lit(0)).cast("long").alias("n"))
    groups = max(1, -(-rows.count() // group_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        n = table.column("n").to_numpy()
        pieces = np.maximum(1, -(-n // sizes[-1]))
        row = np.repeat(np.arange(len(n)), pieces)
        first = (np.arange(len(row)) - np.repeat(pieces.cumsum() - pieces, pieces)) * sizes[-1]
        size = np.minimum(n[row] - first, sizes[-1])
        order = np.argsort(-size, kind="stable")
        row, first, size = row[order], first[order], size[order]
        bins, capacity = pack_group(size.tolist(), sizes)
        bins = np.array(bins)
        order = np.argsort(bins, kind="stable")
        bins, row, first, size = bins[order], row[order], first[order], size[order]
        ends = size.cumsum()
        opening = np.flatnonzero(np.diff(bins, prepend=-1))
        position = ends - size - np.repeat((ends - size)[opening],
                                           np.diff(np.append(opening, len(bins))))
        yield from pa.table({
            "bin_id": bins + (TaskContext.get().partitionId() << 40),
            "capacity": np.array(capacity)[bins], "position": position,
            "doc_id": table.column("doc_id").take(pa.array(row)), "first_token": first,
            "n_tokens": size}).to_batches(max_chunksize=100_000)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.repartition(groups).mapInArrow(
        run, f"bin_id long, capacity long, position long, doc_id {kind}, first_token long, "
             "n_tokens long")


def token_lengths(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``n_tokens`` of each whole text, with one end token; a null text has the end token only."""
    def prepare():
        own = encoder(tokenizer)
        return lambda texts: [[n + 1 for n in own.count(texts)]]
    return annotate(docs, text_col, StructType().add("n_tokens", LongType()), prepare, [id_col])


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Count tokens and pack; the lengths are written first, so texts are encoded once."""
    path = work_path(spark, "token-lengths")
    token_lengths(docs, tokenizer or default_tokenizer()).write.parquet(path)
    return pack(spark.read.parquet(path))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents packed into sequences of 2048, 4096 or 8192 tokens."""
    return pack_documents(spark, read_table(spark, folder, "documents"))
