"""Removing benchmark passages from training text.

The benchmark's word windows (n-grams) form a hash set that every task holds. Documents are read
once: their words become numbers through the benchmark's vocabulary, every window of n known words
is hashed and looked up, and a hit is checked word by word before it counts. Documents never
shuffle. The set is sent out in parts of ``MAX_BROADCAST_BYTES`` of benchmark text, and every task
holds all of them: a benchmark has to fit in a task's memory.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from shopflow.llm.text import annotate
from shopflow.sources.tables import read_table

MAX_BROADCAST_BYTES = 32 << 20
PRIME = np.uint64(0x9E3779B97F4A7C15)

_WORD = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
#: ASCII letters in lower case; every ASCII byte that is no letter or digit becomes a space.
_NORMAL = bytes(b if b in _WORD else 32 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of letters, digits and non-ASCII characters."""
    return text.translate(_NORMAL).split() if text else []


@dataclass
class Windows:
    """The word windows of a set of items, by their length in words."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    items: dict[int, dict[tuple[int, ...], list[str]]] = field(default_factory=dict)
    hashes: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[tuple[str, bytes | None]], n: int) -> Windows:
        """Windows of ``n`` words; an item of fewer words (but not none) is one window."""
        found = cls()
        for item, text in items:
            ids = tuple(found.vocabulary.setdefault(w, len(found.vocabulary))
                        for w in words_of(text))
            size = min(n, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                found.items.setdefault(size, {}).setdefault(ids[i:i + size], []).append(item)
        for size, grams in found.items.items():
            table = np.array(list(grams), dtype=np.int64).reshape(-1, size)
            found.hashes[size] = np.unique(_hash_windows(table.T))
        return found

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items whose windows occur."""
        hit, items = np.zeros(len(words) + 1, dtype=np.int64), set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        for size, grams in self.items.items():
            if len(ids) < size:
                continue
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(starts):
                continue
            keys = _hash_windows([ids[starts + k] for k in range(size)])
            known = self.hashes[size]
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            for i in starts[known[at] == keys].tolist():
                if owners := grams.get(tuple(ids[i:i + size].tolist())):
                    items.update(owners)
                    hit[i] += 1
                    hit[i + size] -= 1
        return np.cumsum(hit[:-1]) > 0, items


def _hash_windows(columns) -> np.ndarray:
    total = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        total = (total ^ column.astype(np.uint64)) * PRIME
        total ^= total >> np.uint64(29)
    return total


FOUND = (StructType().add("n_words", LongType()).add("n_hit", LongType())
         .add("items", ArrayType(StringType())).add("hit_spans", ArrayType(ArrayType(LongType()))))


def _parts(benchmark: DataFrame, item_col: str, text_col: str, limit: int):
    """The benchmark as lists of items of at most ``limit`` bytes (one item at least)."""
    part, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary"))
    for item, text in rows.toLocalIterator():
        if part and size + len(text or b"") > limit:
            yield part
            part, size = [], 0
        part.append((item, bytes(text or b"")))
        size += len(text or b"")
    yield part


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10,
                       text_col: str = "text", item_cols: tuple[str, str] = ("item_id", "text"),
                       keep: list[str] | None = None,
                       part_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Add ``n_words, n_hit, items, hit_spans`` (half-open word ranges) to each document.

    A null or wordless text has no hits, and a null or wordless item is never found. Repeated
    items are all named; a null item id is named ``null``. An empty benchmark finds nothing.
    ``keep`` names the columns of ``docs`` to return (default: all); those with a result's name
    are replaced.
    """
    spark = docs.sparkSession
    parts = [spark.sparkContext.broadcast(Windows.of(part, n))
             for part in _parts(benchmark, *item_cols, part_bytes)]

    def prepare():
        sets = [p.value for p in parts]

        def search(texts):
            columns = [], [], [], []
            for text in texts:
                words = words_of(text)
                hit, items = np.zeros(len(words), dtype=bool), set()
                for windows in sets:
                    more, owners = windows.search(words)
                    hit |= more
                    items |= {"null" if o is None else o for o in owners}
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                for column, value in zip(columns, (len(words), int(hit.sum()), sorted(items),
                                                   edges.reshape(-1, 2).tolist())):
                    column.append(value)
            return columns
        return search

    return annotate(docs, text_col, FOUND, prepare, keep)


def remove_spans(docs: DataFrame, benchmark: DataFrame, n: int = 10,
                 text_col: str = "text") -> DataFrame:
    """``docs`` with the words of benchmark passages, and what stands between them, cut out."""
    parts = _parts(benchmark, "item_id", "text", MAX_BROADCAST_BYTES)
    sets = docs.sparkSession.sparkContext.broadcast([Windows.of(p, n) for p in parts])
    order = docs.columns

    def prepare():
        return lambda texts: [[cut_spans(t, sets.value) for t in texts]]

    cut = annotate(docs.withColumn("_whole", F.col(text_col)), "_whole",
                   StructType().add(text_col, StringType()), prepare,
                   keep=[c for c in order if c != text_col])
    return cut.select(*order)


def cut_spans(text: bytes | None, sets: list[Windows]) -> str | None:
    """``text`` without its hit words; a null text stays null."""
    if text is None:
        return None
    words = words_of(text)
    hit = np.zeros(len(words), dtype=bool)
    for windows in sets:
        hit |= windows.search(words)[0]
    if not hit.any():
        return text.decode()
    plain = np.frombuffer(text.translate(_NORMAL), dtype=np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[0], plain, [0]]))).reshape(-1, 2)
    runs = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).reshape(-1, 2)
    kept, at = [], 0
    for first, last in runs.tolist():
        kept.append(text[at:edges[first][0]])
        at = int(edges[last - 1][1])
    return b"".join([*kept, text[at:]]).decode()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` without documents that hold any benchmark passage; all columns are kept."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    return find_contamination(rows, benchmark, n, keep=["row"]).where("n_hit = 0").select("row.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: its words, those inside benchmark passages, and whose passages."""
    found = find_contamination(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
