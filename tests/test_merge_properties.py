"""Model-based test: keyed-table merges equal the same upserts applied to a Python dict."""

from __future__ import annotations

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators import merge
from shopflow.session import work_path

BATCH = st.dictionaries(st.integers(0, 40), st.text(max_size=3), max_size=15)


@settings(max_examples=4, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(0, 40), st.text(max_size=3), min_size=1, max_size=20),
       st.lists(st.tuples(st.booleans(), BATCH), min_size=1, max_size=3))
def test_merges_follow_a_dict(spark, initial, batches):
    root = work_path(spark, f"merge-model-{uuid.uuid4().hex[:6]}")
    table = f"{root}/t"
    schema = "k long, v string"
    merge.write_keyed_table(spark.createDataFrame(list(initial.items()), schema), table, ["k"], 4)
    model = dict(initial)
    for replace, batch in batches:
        if not batch:
            continue
        rule = merge.replace_by_key(["k"]) if replace else merge.insert_missing(["k"])
        df = spark.createDataFrame(list(batch.items()), schema)
        merge.merge_into_keyed_table(spark, df, table, ["k"], 4, f"{root}/staging", rule=rule)
        for k, v in batch.items():
            if replace or k not in model:
                model[k] = v
        got = {r["k"]: r["v"] for r in merge.read_keyed_table(spark, table).collect()}
        assert got == model
