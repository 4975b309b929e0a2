import random
import re

import numpy as np
import xxhash

from shopflow.llm.simhash import (fingerprints, link_fingerprints, near_duplicates, plan_parts,
                                  similar_documents)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i:i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, max_bits):
    """Smallest index reachable, by comparing all pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_fingerprints_and_odd_rows(spark):
    texts = ["A b\tc D e", "a b c d e", "É é x", "", None, " \n", "one", "a b c d e f",
             "w " * 150_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint int")
    got = {r.doc_id: r.fingerprint % 2 ** 64 for r in fingerprints(docs).collect()}
    assert got == {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = {r.doc_id: r.component_id for r in near_duplicates(spark, docs).collect()}
    assert groups == dict(enumerate(components([plain_fingerprint(t) for t in texts], 4)))
    assert near_duplicates(spark, docs.limit(0)).count() == 0


def test_links_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):  # chains and dense groups around the first ones, skewed bits included
        v = rng.choice(values)
        for b in rng.sample(range(64), rng.randint(1, 6)):
            v ^= 1 << b
        values.append(v)
    values = list(dict.fromkeys([*values, 0, 2 ** 64 - 1]))
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    points = spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(5)
    for max_bits in (0, 1, 4, 6):
        place = {v: i for i, v in enumerate(signed)}
        links = [(place[r.src], place[r.dst]) for r in
                 link_fingerprints(points, max_bits).collect()]
        root = list(range(len(values)))
        for _ in range(len(values)):
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
            if all(root[a] == root[b] for a, b in links):
                break
        assert root == components(values, max_bits), max_bits


def test_thresholds_keep_the_pigeonhole_promise():
    rng = np.random.default_rng(1)
    for total in (100, 10 ** 6, 10 ** 10):
        sample = rng.integers(0, 2 ** 63, 500).astype(np.uint64)
        parts = plan_parts(sample, total, 4)
        assert sum(p.threshold + 1 for p in parts) == 5
        bits = [b for p in parts for b in p.bits]
        assert len(bits) == len(set(bits))


def test_job(spark, tmp_path):
    text = "some made up words that say nothing at all but go on"
    spark.createDataFrame([(4, text), (2, text.upper()), (9, "other")],
                          "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, similar_documents(spark, str(tmp_path)).collect()))
    same = f"{plain_fingerprint(text):016x}"
    assert got == [(2, same, 2), (4, same, 2), (9, f"{plain_fingerprint('other'):016x}", 9)]
