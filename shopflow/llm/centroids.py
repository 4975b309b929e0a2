"""Grouping vectors around centroids, with exact integer arithmetic.

Every round builds a vantage-point tree over the centroids and broadcasts it; its size depends on
the number of centroids alone. Each vector searches the tree best first: it opens the node with the
least possible distance next and stops when no open node can hold a centroid as near as the best
one found. Bounds are floating point and inclusive, so ties are always looked at; the distances that
decide are integers. New centroids come from sums that each task forms over its own vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import work_path
from shopflow.sources.tables import read_table

#: Greatest size of an integer component: squared distances of 64 of them still fit 64 bits.
LARGEST = 1 << 27
#: Vectors searched together; bounds the memory of a task.
BLOCK = 4096
LEAF = 4


@dataclass
class Tree:
    """Nodes of a vantage-point tree in arrays.

    An inner node has a vantage centroid and two children, each with the least and greatest
    distance of its centroids from the vantage centroid. A leaf has up to ``LEAF`` centroids.
    """
    centroids: np.ndarray
    members: np.ndarray  # node, place -> centroid or -1; an inner node has its vantage point only
    children: np.ndarray  # node, side -> node or -1
    nearest: np.ndarray  # node, side -> least distance from the vantage point
    farthest: np.ndarray


def build_tree(centroids: np.ndarray) -> Tree:
    """Split by the median distance from a vantage point, the centroid farthest from the middle."""
    members, children, near, far = [], [], [], []

    def grow(points: np.ndarray) -> int:
        own = len(members)
        members.append(np.full(LEAF, -1))
        for table, value in ((children, -1), (near, 0.0), (far, 0.0)):
            table.append([value, value])
        if len(points) <= LEAF:
            members[own][:len(points)] = points
            return own
        rows = centroids[points].astype(float)
        first = int(((rows - rows.mean(axis=0)) ** 2).sum(axis=1).argmax())
        members[own][0] = points[first]
        gaps = np.sqrt(((rows - rows[first]) ** 2).sum(axis=1))
        rest = np.argsort(gaps, kind="stable")
        rest = rest[rest != first]
        for side, part in enumerate(np.array_split(rest, 2)):
            near[own][side], far[own][side] = gaps[part].min(), gaps[part].max()
            children[own][side] = grow(points[part])
        return own

    if len(centroids):
        grow(np.arange(len(centroids)))
    return Tree(centroids, np.array(members), np.array(children), np.array(near), np.array(far))


def nearest_centroids(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (of equally near ones the first) and the squared
    distance. Each vector follows its own order through the tree; vectors advance together."""
    count, nodes = len(vectors), len(tree.members)
    best = np.full(count, np.iinfo(np.int64).max)
    label = np.full(count, len(tree.centroids))
    bound = np.full((count, nodes), np.inf)
    bound[:, 0] = 0
    active = np.arange(count)
    while len(active):
        node = bound[active].argmin(axis=1)
        least = bound[active, node]
        # A little slack keeps rounding from hiding a centroid that is just as near.
        open_ = least <= np.sqrt(best[active].astype(float)) * (1 + 1e-9) + 1e-6
        active, node, least = active[open_], node[open_], least[open_]
        bound[active, node] = np.inf
        vantage = np.zeros(len(active))
        for place in range(LEAF):
            centroid = tree.members[node, place]
            some = np.flatnonzero(centroid >= 0)
            if not len(some):
                break
            rows, centroid = active[some], centroid[some]
            gap = vectors[rows] - tree.centroids[centroid]
            found = np.einsum("ij,ij->i", gap, gap)
            if place == 0:
                vantage[some] = np.sqrt(found.astype(float))
            better = (found < best[rows]) | ((found == best[rows]) & (centroid < label[rows]))
            best[rows[better]], label[rows[better]] = found[better], centroid[better]
        for side in range(2):
            child = tree.children[node, side]
            some = np.flatnonzero(child >= 0)
            low = tree.nearest[node[some], side] - vantage[some]
            high = vantage[some] - tree.farthest[node[some], side]
            bound[active[some], child[some]] = np.maximum(least[some], np.maximum(low, high))
    return label, best


def integer_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of usable vectors in ``column``, and ``floor(scale * x)`` of their components.

    Usable are vectors of exactly ``size`` components, none of them null, infinite, not a number,
    or too large for exact distances (``LARGEST`` after scaling).
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64())
    values = values.to_numpy(zero_copy_only=False).reshape(-1, size)  # nulls turn into NaN
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(values * scale)
        good = (np.abs(scaled) <= LARGEST).all(axis=1)
    return rows[good], scaled[good].astype(np.int64)


def first_centroids(vectors: DataFrame, k: int, size: int, scale: int, seed: int,
                    id_col: str, vector_col: str) -> np.ndarray:
    """The usable vectors whose ids have the smallest hashes, in the order of the hashes."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = integer_vectors(batch.column("vector"), size, scale)
            flat = pa.array(found.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").take(pa.array(rows)),
                 pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * size, flat)],
                names=["place", "vector"])

    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    rows = vectors.select(place.alias("place"), F.col(vector_col).alias("vector"))
    chosen = rows.mapInArrow(usable, "place string, vector array<long>").orderBy(
        F.col("place").asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r.vector for r in chosen], dtype=np.int64).reshape(-1, size)


def move_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int,
                   vector_col: str) -> np.ndarray:
    """The floored mean of the vectors nearest to each centroid; one without vectors stays."""
    size = centroids.shape[1]
    shared = vectors.sparkSession.sparkContext.broadcast(build_tree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        count = np.zeros(len(tree.centroids), np.int64)
        total = np.zeros((len(tree.centroids), size), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                _, found = integer_vectors(batch.column(0).slice(start, BLOCK), size, scale)
                label, _ = nearest_centroids(tree, found)
                for cluster in np.unique(label):
                    own = found[label == cluster]
                    count[cluster] += len(own)
                    total[cluster] += own.sum(axis=0)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(count[used]),
             pa.array(list(total[used]), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

    parts = vectors.select(vector_col).mapInArrow(sums, "cluster int, n long, total array<long>")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(size)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"),
                                            F.array(*exact).alias("total")).collect():
        moved[row.cluster] = [int(t) // row.n for t in row.total]
    shared.unpersist()
    return moved


def cluster_vectors(spark: SparkSession, vectors: DataFrame, k: int = 40, rounds: int = 5,
                    size: int = 64, scale: int = 256, seed: int = 2, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of each usable vector, and the final centroids.

    Components become integers (``floor(scale * x)``); distances are squared and Euclidean. Vectors
    of another length, or with components that are null, not finite or beyond ``LARGEST``, are left
    out. With fewer than ``k`` usable vectors each is a centroid at first. Repeated ids are rows
    like any other; an empty table gives no rows. Other columns are not looked at.
    """
    centroids = first_centroids(vectors, k, size, scale, seed, id_col, vector_col)
    for _ in range(rounds if len(centroids) else 0):
        centroids = move_centroids(vectors, centroids, scale, vector_col)
    shared = spark.sparkContext.broadcast(build_tree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                rows, found = integer_vectors(batch.column(1), size, scale)
                if len(rows):
                    label, distance = nearest_centroids(shared.value, found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(label, pa.int32()),
                         pa.array(distance)], names=["vec_id", "cluster", "distance"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(F.col(id_col).alias("vec_id"), vector_col).mapInArrow(
        assign, f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster and distance, how tight the clusters are, and their centroids."""
    found, centroids = cluster_vectors(spark, read_table(spark, folder, "embeddings"))
    path = work_path(spark, "clusters")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    texts = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centroids.tolist())]
    # At most one row per centroid, so both sides of the sums are small enough to send around.
    clusters = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        spark.createDataFrame(texts, "cluster int, centroid_sha256 string"), "cluster")
    total = found.agg(F.sum("distance").alias("inertia"))
    return found.join(F.broadcast(clusters.crossJoin(total)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
