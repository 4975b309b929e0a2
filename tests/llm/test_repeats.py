import hashlib
import os
import random
import re

import pytest

from shopflow.llm.repeats import remove_repeats, repeated_bytes, repeated_passages


def brute(rows, by_word, length, anywhere):
    """Every window compared with all others through a dictionary."""
    texts = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) if by_word
             else (t or "").encode() for _, t in rows]
    seen = {}
    for (i, _), s in zip(rows, texts):
        for a in range(len(s) - length + 1):
            n, low = seen.get(key := tuple(s[a:a + length]), (0, i))
            seen[key] = n + 1, min(low, i)
    result = []
    for (i, _), s in zip(rows, texts):
        gone = set()
        for a in range(len(s) - length + 1):
            n, low = seen[tuple(s[a:a + length])]
            if n > 1 if anywhere else low < i:
                gone.update(range(a, a + length))
        kept = [s[j:j + 1] if not by_word else s[j] for j in range(len(s)) if j not in gone]
        spans = sum(j in gone and j - 1 not in gone for j in range(len(s)))
        result.append((i, len(s), len(gone), spans,
                       hashlib.sha256((b" " if by_word else b"").join(kept)).hexdigest()))
    return sorted(result)


def made_up_rows(seed):
    """Random words with passages copied between and inside documents, and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["a", "bé", "cc", "d\n", "e,", "ff", "g\t", "h"][:rng.choice([2, 8])]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(25)]
    for _ in range(40):
        source, target = rng.choice(texts), rng.randrange(len(texts))
        a, at = rng.randint(0, len(source)), rng.randint(0, len(texts[target]))
        piece = source[a:a + rng.randint(0, 60)]
        texts[target] = texts[target][:at] + piece + texts[target][at:]
    texts += [None, "", "same words again " * 30, texts[0], texts[0], texts[1] + " end"]
    ids = rng.sample(range(1000), len(texts))
    return [*zip(ids, texts), (ids[3], texts[3])]


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("by_word", [True, False])
def test_equals_comparing_every_window(spark, seed, by_word):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    for anywhere in (True, False):
        length, gram = (6, 3) if by_word else (20, 8)
        got = remove_repeats(spark, docs, by_word, length, gram, anywhere).collect()
        assert sorted(tuple(r)[:5] for r in got) == brute(rows, by_word, length, anywhere)


def test_long_text_null_ids_and_empty_table(spark):
    rng = random.Random(1)
    long = " ".join(str(rng.getrandbits(30)) for _ in range(150_000))
    docs = spark.createDataFrame([(None, long[500_000:501_000]), (3, long), (None, None)],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.n_symbols > 0): r for r in
           remove_repeats(spark, docs, False, 400, 200, False).collect()}
    assert got[3, True].n_removed == 1000 and got[None, True].n_removed == 0
    assert got[3, True].kept == long[:500_000] + long[501_000:]
    assert remove_repeats(spark, docs.limit(0), True, 50, 25, True).count() == 0


def test_jobs_on_a_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [tuple(r) for r in
            spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, repeated_bytes(spark, folder).collect()))
    assert got == brute(rows, False, 400, True)
    got = repeated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "n_spans",
                                                  "kept_sha256")
    assert sorted(map(tuple, got.collect())) == brute(rows, True, 50, False)
