"""The bucketed time-bounded outer join checked against brute force on random records."""

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerostream.operators.joins import window_outer_join
from aerostream.operators.skew import dealt, heavy_keys, part_table

from test_keyed import RECORD, T0, _pairs_brute_force

SECONDS = st.integers(min_value=0, max_value=240_000_000)  # microseconds within four minutes
SIDE = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), SECONDS), max_size=25)


def _records(spark, rows, topic, base_offset):
    built = [(k, f"{topic[0].upper()}:{i}", i % 2, base_offset + i, T0 + datetime.timedelta(microseconds=t))
             for i, (k, t) in enumerate(rows)]
    return built, spark.createDataFrame([(k, v, topic, p, o, ts) for k, v, p, o, ts in built], RECORD)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=SIDE, right=SIDE, bucket=st.sampled_from([10.0, 17.0, 60.0]), least=st.sampled_from([1, 3, 100]))
def test_outer_join_matches_brute_force(spark, left, right, bucket, least):
    lrows, ldf = _records(spark, left, "left", 0)
    rrows, rdf = _records(spark, right, "right", 1000)
    joined = window_outer_join(ldf, rdf, 5.0, bucket_seconds=bucket, least=least)
    got = sorted((tuple(r) for r in joined.select("key", "left_partition", "left_offset", "right_partition",
                                                  "right_offset", "value").collect()), key=str)
    assert got == _pairs_brute_force(lrows, rrows, 5_000_000)


def test_a_burst_is_spread_over_tasks(spark):
    """A third of all records share a key and a minute, in which only some have partners."""
    micros = 1_000_000
    burst = [("hot", 30 * micros + i * 40_000) for i in range(300)]
    left = burst + [(f"k{i}", i * 700_000) for i in range(600)]
    right = [("hot", 20 * micros), ("hot", 36 * micros), ("hot", 59 * micros)] + burst[:40] + [(f"k{i}", i * 690_000) for i in range(600)]
    lrows, ldf = _records(spark, left, "left", 0)
    rrows, rdf = _records(spark, right, "right", 10_000)
    for a, b, first, second in ((ldf, rdf, lrows, rrows), (rdf, ldf, rrows, lrows)):
        joined = window_outer_join(a, b, 5.0, least=20)
        cols = ["key", "left_partition", "left_offset", "right_partition", "right_offset", "value"]
        assert sorted(map(tuple, joined.select(*cols).collect()), key=str) == _pairs_brute_force(first, second, 5_000_000)


def test_no_part_of_a_burst_holds_more_than_a_task_should(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("k"))
    parts = part_table(spark, heavy_keys(rows, "k", tasks=20, least=1), {}, "bigint")
    largest = dealt(rows, "k", [F.col("id")], parts, "left").groupBy("k", "left_part").count().agg(F.max("count")).first()[0]
    assert largest < 1.5 * 3000 / 20


@pytest.mark.parametrize("within", [0.0, 0.001, 5.0])
def test_bursts_match_exactly_at_the_edges_of_the_window(spark, within):
    w = int(within * 1_000_000)
    left = [("a", 1_000_000 * n) for n in range(1, 4)] * 5
    right = [("a", 1_000_000 * n + d) for n in range(1, 4) for d in (-w - 1, -w, w, w + 1)] * 2
    lrows, ldf = _records(spark, left, "left", 0)
    rrows, rdf = _records(spark, right, "right", 1000)
    joined = window_outer_join(ldf, rdf, within, least=2)
    got = sorted((tuple(r) for r in joined.select("key", "left_partition", "left_offset", "right_partition",
                                                  "right_offset", "value").collect()), key=str)
    assert got == _pairs_brute_force(lrows, rrows, w)
