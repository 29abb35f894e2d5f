"""Latest-per-key and seeded positions checked against plain Python on random records."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerostream.operators import keyed as kd
from aerostream.operators.ordering import shuffle_rows

from test_keyed import RECORD, T0

UPDATE = st.tuples(st.sampled_from(["a", "b", "c", None, "ä", ""]),
                   st.one_of(st.none(), st.sampled_from(["x", "y", "", " z "])))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(updates=st.lists(UPDATE, max_size=40), copies=st.lists(st.integers(0, 39), max_size=10))
def test_latest_per_key_matches_python(spark, updates, copies):
    rows = [(k, v, "lines", 0, i, T0) for i, (k, v) in enumerate(updates)]
    rows += [rows[i] for i in copies if i < len(rows)]  # repeated copies of some records
    records = spark.createDataFrame(rows, RECORD)
    newest = {}
    for k, v, _, _, offset, _ in sorted(rows, key=lambda r: r[4]):
        if k is not None:
            newest[k] = v
    assert dict(map(tuple, kd.changelog_snapshot(records).collect())) == newest
    assert dict(map(tuple, kd.table_snapshot(records).collect())) == {k: v for k, v in newest.items() if v is not None}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(1, 120), seed=st.integers(0, 1000))
def test_positions_with_a_large_group_of_copies(spark, n, seed):
    rows = [(f"k{i % 5}", f"v{i}", "lines", 0, i, T0) for i in range(n)]
    rows += [("hot", "same", "lines", 9, 9, T0)] * (n // 2 + 1)  # a third or more identical rows
    df = spark.createDataFrame(rows, RECORD).repartition(4)
    out = shuffle_rows(df, seed).collect()
    assert sorted(r.position for r in out) == list(range(len(rows)))
    strip = lambda r: (r.key, r.value, r.partition, r.offset)
    assert collections.Counter(map(strip, out)) == collections.Counter((k, v, p, o) for k, v, _, p, o, _ in rows)
