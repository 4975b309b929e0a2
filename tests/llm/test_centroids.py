import hashlib
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shopflow.llm import centroids as c


def brute_force(vectors, centroids):
    gaps = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    return gaps.argmin(axis=1), gaps.min(axis=1)


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 60), st.integers(1, 80), st.integers(1, 5), st.integers(1, 40),
       st.integers(0, 10**6))
def test_tree_search_equals_brute_force(k, n, size, spread, seed):
    rng = np.random.default_rng(seed)  # a small spread makes many ties and equal centroids
    centroids = rng.integers(-spread, spread + 1, (k, size))
    vectors = rng.integers(-spread, spread + 1, (n, size))
    label, distance = c.nearest_centroids(c.build_tree(centroids), vectors)
    want = brute_force(vectors, centroids)
    assert label.tolist() == want[0].tolist() and distance.tolist() == want[1].tolist()


def test_largest_components_stay_exact():
    centroids = np.array([[c.LARGEST] * 64, [-c.LARGEST] * 64, [-c.LARGEST] * 63 + [1 - c.LARGEST]])
    label, distance = c.nearest_centroids(c.build_tree(centroids), centroids[[0, 2]])
    assert label.tolist() == [0, 2] and distance.tolist() == [0, 0]


def plain_clusters(rows, k, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size
            and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), j) for j, m in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, vs in groups.items():
            centres[j] = [sum(x) // len(vs) for x in zip(*vs)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centres


def test_clusters_match_plain_python_with_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(i % 3, 0.3, 64).astype(np.float32).tolist()) for i in range(150)]
    rows += [(200, None), (201, []), (202, [0.1] * 63), (203, [0.1] * 63 + [None]),
             (204, [math.nan] * 64), (205, [math.inf] + [0.0] * 63), (206, [1e30] * 64),
             (207, rows[0][1]), (207, rows[0][1])]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                  "vec_id long, embedding array<float>, cluster int, vector string")
    frame.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = c.embedding_clusters(spark, str(tmp_path)).collect()
    want, centres = plain_clusters(rows, 40, 5, 64)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for row in got:
        assert row.inertia == sum(d for _, _, d in want)
        assert row.cluster_inertia == sum(d for _, j, d in want if j == row.cluster)
        text = ",".join(map(str, centres[row.cluster]))
        assert row.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_few_or_no_vectors(spark, tmp_path):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    empty.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert c.embedding_clusters(spark, str(tmp_path)).count() == 0
    few = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.9, 0.1])],
                                "vec_id long, embedding array<double>")
    found, centroids = c.cluster_vectors(spark, few, k=5, size=2)
    assert len(centroids) == 2 and {r.distance for r in found.collect()} == {0}
