import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from shopflow.llm.packing import pack, pack_documents, pack_group, sequence_cost


def cheapest(sizes, capacities):
    """The least cost over all ways to deal a few pieces into bins."""
    best = float("inf")
    for bins in itertools.product(range(len(sizes)), repeat=len(sizes)):
        sums = [sum(s for s, b in zip(sizes, bins) if b == k) for k in set(bins)]
        if max(sums) <= capacities[-1]:
            best = min(best, sum(sequence_cost(min(c for c in capacities if c >= n))
                                 for n in sums))
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=5))
def test_packings_are_valid_and_near_the_optimum(sizes):
    sizes, capacities = sorted(sizes, reverse=True), [4, 8, 16]
    bins, final = pack_group(sizes, capacities)
    for k, capacity in enumerate(final):
        assert 0 < sum(s for s, b in zip(sizes, bins) if b == k) <= capacity
    assert sum(map(sequence_cost, final)) <= 1.5 * cheapest(sizes, capacities) + 1e-9


def test_every_token_has_one_place(spark):
    rows = [(i, (i * 37) % 23) for i in range(300)] + [(7, 5), (None, 4), (1000, None), (1001, 501)]
    lengths = spark.createDataFrame([(*r, 1) for r in rows],
                                    "doc_id long, n_tokens long, bin_id int")
    got = pack(lengths, (8, 16, 32), group_docs=100).collect()
    bins = {}
    for r in got:
        bins.setdefault((r.bin_id, r.capacity), []).append((r.position, r.n_tokens))
    for (_, capacity), pieces in bins.items():
        at = 0
        for position, n in sorted(pieces):
            assert position == at
            at += n
        assert at <= capacity and (capacity == 8 or at > capacity // 2)
    whole = {}
    for r in got:
        whole[r.doc_id] = whole.get(r.doc_id, 0) + r.n_tokens
    want = {}
    for i, n in rows:
        want[i] = want.get(i, 0) + (n or 0)
    assert whole == want
    assert sorted(r.first_token for r in got if r.doc_id == 1001) == list(range(0, 501, 32))
    assert pack(lengths.limit(0)).count() == 0


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 20_000), (3, "word")],
                                 "doc_id long, text string")
    got = pack_documents(spark, docs).groupBy("doc_id").sum("n_tokens").collect()
    assert {r[0]: r[1] for r in got} == {1: 1, 2: 1, 3: 20_001 + 2}
