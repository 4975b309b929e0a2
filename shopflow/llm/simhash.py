"""Near-duplicates by SimHash, found with a generalised pigeonhole search.

Equal fingerprints are one point from the start, whatever the number of documents. The 64 bits are
split into parts, correlated bits together, and part i gets its own threshold t_i (or is left out,
-1). If the thresholds sum to ``max_bits - parts + 1``, two fingerprints within ``max_bits`` bits
must be within t_i in some part i. A dynamic program chooses the thresholds with the least work, by
candidate counts estimated from a sample; the choice changes the cost, never the result.

Each point sends its part's value, and for t_i > 0 the values up to t_i bits away, to one bucket
each. Candidates that meet there are checked on all 64 bits. A bucket passes on only a spanning set
of its links, so a dense group costs as many rows as it has members, not as it has pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shopflow.llm.text import annotate
from shopflow.operators.graph import connected_components
from shopflow.session import work_path
from shopflow.sources.tables import read_table

BITS = 64
SEED = 42
SAMPLE = 2000
#: Links held by a task before they are reduced to a spanning set.
LINKS_HELD = 500_000
#: Cost of a row sent to a bucket, in candidate checks.
ROW_COST = 40.0


def shingle_hashes(text: bytes | None, words_per_shingle: int) -> list[int]:
    """XXH64 of each run of words (A-Z lower-cased, joined by a space); a shorter text is one."""
    words = text.lower().split() if text else []
    if len(words) <= words_per_shingle:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, ends[words_per_shingle - 1:])]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits that over half of them have set."""
    result = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        for bit in range(BITS):
            ones = (hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int64)
            over = 2 * np.add.reduceat(ones, starts) > counts[full]
            result[full] |= over.astype(np.uint64) << np.uint64(bit)
    return result


def fingerprints(docs: DataFrame, words_per_shingle: int = 4, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (64 bits as a signed long) of each whole text; no words: 0."""
    def prepare():
        def work(texts):
            hashes = [shingle_hashes(t, words_per_shingle) for t in texts]
            counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
            flat = np.fromiter((h for hs in hashes for h in hs), np.uint64, int(counts.sum()))
            return [majority_bits(flat, counts).view(np.int64)]
        return work
    return annotate(docs, text_col, StructType().add("fingerprint", LongType()), prepare, keep)


@dataclass
class Part:
    bits: list[int]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)

    def flips(self) -> list[tuple[int, int]]:
        """Bits to flip to reach the values within the threshold, and the highest of them."""
        return [(sum(1 << b for b in chosen), 1 << max(chosen))
                for r in range(1, self.threshold + 1) for chosen in combinations(self.bits, r)]


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of equal size, each grown from a bit by correlation."""
    ones = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(float)
    ones -= ones.mean(axis=0)
    norm = np.sqrt((ones ** 2).sum(axis=0)) + 1e-9
    close = np.abs(ones.T @ ones / np.outer(norm, norm))
    left, found = set(range(BITS)), []
    for k in range(parts, 0, -1):
        group = [min(left)]
        left.discard(group[0])
        while len(group) < -(-(len(left) + len(group)) // k):
            best = max(sorted(left), key=lambda b: close[b, group].sum())
            group.append(best)
            left.discard(best)
        found.append(sorted(group))
    return found


def plan_parts(sample: np.ndarray, total: int, max_bits: int) -> list[Part]:
    """Parts and thresholds of the least estimated cost for ``total`` distinct fingerprints."""
    a, b = np.triu_indices(len(sample), 1)
    differ = sample[a] ^ sample[b]
    scale = total ** 2 / max(1, 2 * len(differ))
    best = None
    for m in range(1, max_bits + 2):
        groups, budget = group_bits(sample, m), max_bits - m + 1
        # state: sum of the thresholds so far -> (cost, thresholds)
        state = {0: (0.0, [])}
        for bits in groups:
            mask = np.uint64(sum(1 << x for x in bits))
            near = np.bincount(np.bitwise_count(differ & mask), minlength=BITS + 1).cumsum()
            options, rows = {-1: 0.0}, 1.0
            for t in range(min(2, max_bits) + 1):
                if t:
                    rows += len(list(combinations(bits, t))) / 2
                # unseen in the sample: as many as independent, even bits would give
                even = total ** 2 / 2 * rows / 2.0 ** len(bits)
                options[t] = max(near[t] * scale, even) + ROW_COST * total * rows
            following = {}
            for used, (cost, chosen) in state.items():
                for t, more in options.items():
                    value = cost + more, [*chosen, t]
                    if used + t not in following or value < following[used + t]:
                        following[used + t] = value
            state = following
        if budget in state and (best is None or state[budget][0] < best[0]):
            best = state[budget][0], [Part(g, t) for g, t in zip(groups, state[budget][1])
                                      if t >= 0]
    return best[1]


def probes(points: DataFrame, parts: list[Part]) -> DataFrame:
    """``bucket, probe, point``: each point's own value in every part, and those near it.

    Of two values that differ, one has the highest differing bit clear; only that one probes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 20_000):
                point = batch.slice(first, 20_000).column(0).to_numpy().view(np.uint64)
                for k, part in enumerate(parts):
                    own = point & np.uint64(part.mask)
                    yield rows(own, k, 0, point)
                    for flip, highest in part.flips():
                        low = (own & np.uint64(highest)) == 0
                        yield rows(own[low] ^ np.uint64(flip), k, 1, point[low])

    def rows(value, part, probe, point):
        # An odd factor and a shift permute the 64-bit values, so no two buckets of a part meet.
        bucket = (value ^ value >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(point), part, np.int8)), pa.array(bucket.view(np.int64)),
             pa.array(np.full(len(point), probe, np.int8)), pa.array(point.view(np.int64))],
            names=["part", "bucket", "probe", "point"])

    return points.mapInArrow(run, "part byte, bucket long, probe byte, point long")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each point to the first of its component: as connected as the links given."""
    points, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(points))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    own = np.flatnonzero(root != np.arange(len(points)))
    return points[own], points[root[own]]


def check_buckets(found: DataFrame, max_bits: int) -> DataFrame:
    """``src, dst``: links between points of a bucket that differ in at most ``max_bits`` bits."""
    def pairs(point, probe, starts, ends):
        """Row numbers of linked points; a bucket's own points come first in it."""
        own = np.add.reduceat(probe == 0, starts)
        step = 0
        while True:
            live = np.flatnonzero((own > step) & (ends - starts > step + 1))
            if not len(live):
                return
            for some in np.array_split(live, max(1, int((ends - starts)[live].sum() >> 20))):
                base = starts[some] + step
                n = ends[some] - base - 1
                left = np.repeat(base, n)
                right = left + 1 + np.arange(len(left)) - np.repeat(n.cumsum() - n, n)
                near = np.bitwise_count(point[left] ^ point[right]) <= max_bits
                yield point[left[near]], point[right[near]]
            step += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, held, size = None, [], 0

        def reduced():
            a, b = spanning_links(*map(np.concatenate, zip(*held)))
            return a, b

        def search(columns):
            nonlocal held, size
            part, bucket, probe, point = columns
            new = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1])
                                           | (part[1:] != part[:-1])))
            for link in pairs(point.view(np.uint64), probe, new, np.append(new[1:], len(bucket))):
                held.append(link)
                size += len(link[0])
                if size > LINKS_HELD:
                    held = [reduced()]
                    size = len(held[0][0])

        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            if rest:
                columns = [np.concatenate(x) for x in zip(rest, columns)]
            if not len(columns[0]):
                continue
            last = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
            cut = int(np.argmax(last))
            if cut:
                search([c[:cut] for c in columns])
            rest = [c[cut:] for c in columns]
        if rest:
            search(rest)
        if held:
            a, b = reduced()
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             names=["src", "dst"])

    dealt = found.repartition("part", "bucket").sortWithinPartitions("part", "bucket", "probe")
    return dealt.mapInArrow(run, "src long, dst long")


def link_fingerprints(points: DataFrame, max_bits: int) -> DataFrame:
    """A spanning set of the links between the distinct values of ``fingerprint``."""
    total = points.count()
    sample = np.array([r[0] for r in points.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE)
                       .collect()], dtype=np.int64).view(np.uint64)
    if total < 2:
        return points.sparkSession.createDataFrame([], "src long, dst long")
    return check_buckets(probes(points, plan_parts(sample, total, max_bits)), max_bits)


def near_duplicates(spark: SparkSession, docs: DataFrame, words_per_shingle: int = 4,
                    max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id that links lead to. Null, empty and wordless texts have
    fingerprint 0 and are linked like any other. A null id takes part but never names a component
    that holds other ids. Rows that repeat an id are listed as often as they come.
    """
    run = work_path(spark, "simhash")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fingerprints(rows, words_per_shingle, keep=["doc_id"]).write.parquet(f"{run}/fingerprints")
    prints = spark.read.parquet(f"{run}/fingerprints")
    prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(
        f"{run}/points")
    points = spark.read.parquet(f"{run}/points")
    link_fingerprints(points.select("fingerprint"), max_bits).write.parquet(f"{run}/links")
    linked = connected_components(spark.read.parquet(f"{run}/links")).select(
        F.col("vertex").alias("fingerprint"), "component")
    groups = points.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    first = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(first, "component").select("fingerprint", "component_id"),
                       "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, words_per_shingle: int = 4,
                     max_bits: int = 4) -> DataFrame:
    """``docs`` with the smallest id of each group of near-duplicates; all columns are kept.

    Ids are taken to be unique. Rows without an id cannot be named, so they stay.
    """
    found = near_duplicates(spark, docs, words_per_shingle, max_bits)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word fingerprints are linked by steps of at most 4 bits."""
    found = near_duplicates(spark, read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")
