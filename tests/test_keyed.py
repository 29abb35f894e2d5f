import collections
import datetime
import re

import pytest
from pyspark.sql import functions as F

from aerostream.functions.text import split_ascii
from aerostream.operators import keyed as kd
from aerostream.operators.joins import latest_pair_per_key, window_outer_join
from aerostream.operators.skew import heavy_keys, part_table, salted_join
from aerostream.operators.ordering import shuffle_rows
from aerostream.plans import keyed as plans

RECORD = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
T0 = datetime.datetime(2024, 2, 1, 12, 0, 0)


def _rec(spark, rows, topic="lines"):
    return spark.createDataFrame([(k, v, topic, p, o, t) for k, v, p, o, t in rows], RECORD)


def test_latest_per_key_applies_deletes_and_reinserts(spark):
    rows = [("a", "1", 0, 1, T0), ("a", None, 0, 2, T0), ("b", "x", 1, 1, T0), ("b", None, 1, 5, T0),
            ("b", "y", 1, 9, T0), ("c", "", 2, 3, T0), (None, "z", 2, 4, T0), ("a", None, 0, 2, T0)]
    records = _rec(spark, rows)
    assert sorted(tuple(r) for r in kd.table_snapshot(records).collect()) == [("b", "y"), ("c", "")]
    changelog = [tuple(r) for r in kd.changelog_snapshot(records).collect()]
    assert sorted(changelog, key=str) == sorted([("a", None), ("b", "y"), ("c", "")], key=str)


def _java_split_lower(text):
    # The same tokenizer in plain Python: Java's split with limit 0.
    v = text.lower()
    if v == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", v)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_word_count_matches_brute_force(spark, small):
    got = {r.word: r["count"] for r in plans.word_count(spark, small).collect()}
    rows = spark.read.parquet(f"{small}/text_records.parquet").dropDuplicates(
        ["topic", "partition", "offset"]).select("value").collect()
    want = collections.Counter(w for r in rows if r.value is not None for w in _java_split_lower(r.value))
    assert got == dict(want)
    assert sum(got.values()) == sum(want.values())


def test_word_count_ignores_case(spark):
    records = _rec(spark, [("k", "Hello WORLD hello", 0, 1, T0), ("k", "", 0, 2, T0),
                           ("k", "...", 0, 3, T0), ("k", None, 0, 4, T0)])
    got = {r.word: r["count"] for r in kd.word_counts(records, split_ascii).collect()}
    assert got == {"hello": 2, "world": 1, "": 1}


def test_shuffle_rows_is_a_seeded_permutation(spark):
    rows = [(f"k{i % 7}", f"v{i % 11}", 0, i % 5, T0) for i in range(300)]
    rows += rows[:40]  # repeated rows stay separate rows
    records = _rec(spark, rows)
    first = shuffle_rows(records, seed=7).collect()
    positions = sorted(r.position for r in first)
    assert positions == list(range(len(rows)))
    strip = lambda r: (r.key, r.value, r.partition, r.offset)
    assert collections.Counter(strip(r) for r in first) == collections.Counter(
        (k, v, p, o) for k, v, p, o, _ in rows)
    again = shuffle_rows(records.repartition(5).orderBy(F.rand(3)), seed=7).collect()
    assert sorted((r.position, strip(r)) for r in again) == sorted((r.position, strip(r)) for r in first)
    other = shuffle_rows(records, seed=8).collect()
    assert sorted((r.position, strip(r)) for r in other) != sorted((r.position, strip(r)) for r in first)


def test_hash_route_keeps_equal_keys_together(spark, small):
    rows = plans.sink_keyed(spark, small, partitions=8).collect()
    by_key = collections.defaultdict(set)
    for r in rows:
        assert 0 <= r.out_partition < 8
        if r.key is not None:
            by_key[r.key].add(r.out_partition)
    assert all(len(parts) == 1 for parts in by_key.values())


def test_even_odd_route_counts_utf16_units(spark):
    records = _rec(spark, [("ab", "x", 0, 1, T0), ("a😀", "x", 0, 2, T0), ("", "x", 0, 3, T0),
                           (None, "x", 0, 4, T0), ("é", "x", 0, 5, T0)])
    got = [r[0] for r in records.select(kd.even_odd_route(F.col("key"))).collect()]
    assert got == [0, 1, 0, None, 1]


def _pairs_brute_force(left, right, within_us):
    out = []
    matched_l, matched_r = set(), set()
    for lk, lv, lp, lo, lt in left:
        for rk, rv, rp, ro, rt in right:
            if lk == rk and abs((rt - lt) // datetime.timedelta(microseconds=1)) <= within_us:
                out.append((lk, lp, lo, rp, ro, f"left={lv}, right={rv}"))
                matched_l.add((lp, lo)); matched_r.add((rp, ro))
    out += [(k, p, o, None, None, f"left={v}, right=null") for k, v, p, o, _ in left if (p, o) not in matched_l]
    out += [(k, None, None, p, o, f"left=null, right={v}") for k, v, p, o, _ in right if (p, o) not in matched_r]
    return sorted(out, key=str)


def test_window_outer_join_matches_brute_force(spark):
    s = datetime.timedelta(seconds=1)
    us = datetime.timedelta(microseconds=1)
    left = [("u0", "L:a", 0, 1, T0), ("u0", "L:b", 0, 2, T0 + 30 * s), ("u1", "L:c", 1, 3, T0),
            ("u2", "L:d", 1, 4, T0), ("u0", "L:e", 0, 5, T0 + 59 * s)]
    right = [("u0", "R:a", 0, 1, T0 + 5 * s), ("u0", "R:b", 0, 2, T0 + 5 * s + us),
             ("u0", "R:c", 0, 3, T0 - 5 * s), ("u1", "R:d", 1, 4, T0 + 6 * s),
             ("u0", "R:e", 0, 5, T0 + 64 * s), ("u3", "R:f", 1, 6, T0), ("u0", "R:g", 0, 7, T0 + 55 * s)]
    l_df, r_df = _rec(spark, left, "left"), _rec(spark, right, "right")
    joined = window_outer_join(l_df, r_df, 5.0, bucket_seconds=10.0)
    got = sorted((tuple(r) for r in joined.select("key", "left_partition", "left_offset",
                                                   "right_partition", "right_offset", "value").collect()), key=str)
    assert got == _pairs_brute_force(left, right, 5_000_000)
    latest = {r.key: r.value for r in latest_pair_per_key(joined).collect()}
    assert latest["u0"] == "left=L:e, right=R:e"
    assert latest["u3"] == "left=null, right=R:f"


def test_population_latest_ignores_bad_payloads(spark):
    rows = [("A", bytearray(b"\x00\x00\x00\x05"), 0, 1), ("A", bytearray(b"\x00\x01"), 0, 2),
            ("B", bytearray(b"\x00\x00\x00\x07"), 0, 3), ("B", None, 0, 4),
            ("C", bytearray(b"\xff\xff\xff\xff"), 1, 5), (None, bytearray(b"\x00\x00\x00\x01"), 1, 6)]
    df = spark.createDataFrame([(k, v, "population", p, o, T0) for k, v, p, o in rows],
                               "key string, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    from aerostream.functions.codec import int32_big_endian
    usable = df.where(F.col("value").isNull() | (F.octet_length("value") == 4)).select(
        "key", "partition", "offset", int32_big_endian(F.col("value")).alias("population"),
        F.col("value").isNull().alias("deleted"))
    got = sorted(tuple(r) for r in kd.latest_per_key(usable, "key", ["population", "deleted"])
                 .where(~F.col("deleted")).select("key", "population").collect())
    assert got == [("A", 5), ("C", -1)]


@pytest.mark.parametrize("name", ["next_offsets", "delivery_report", "records_per_key"])
def test_progress_tables_are_small(spark, small, name):
    df = getattr(plans, name)(spark, small)
    assert df.count() > 0


def test_tokens_keep_the_key_and_rekey_upper(spark):
    records = _rec(spark, [("k1", "a b a", 0, 1, T0), ("k2", "straße", 0, 2, T0)])
    toks = sorted(tuple(r) for r in kd.tokens(records, split_ascii, F.col("value"), keep=["key"]).collect())
    assert toks == [("k1", "a"), ("k1", "a"), ("k1", "b"), ("k2", "e"), ("k2", "stra")]
    rekeyed = sorted(tuple(r) for r in kd.rekey_upper(records).collect())
    assert rekeyed == [("a b a", "A B A"), ("straße", "STRASSE")]


def test_heavy_keys_are_cut_by_their_share(spark):
    rows = spark.range(1200).select(F.when(F.col("id") < 600, 7).when(F.col("id") < 900, 8).when(F.col("id") < 910, None)
                                    .otherwise(F.col("id")).cast("int").alias("k"))
    assert heavy_keys(rows, "k", tasks=10, least=1) == {7: 6, 8: 3}  # 1,190 rows with a key, 119 a task
    assert heavy_keys(rows, "k", tasks=10, least=400) == {7: 2}
    assert heavy_keys(rows, "k", tasks=10) == heavy_keys(rows.limit(0), "k", least=1) == {}


def test_salted_join_equals_plain_join_with_hot_keys(spark):
    big = spark.createDataFrame([(i % 3, i, 1 if i % 3 else 7) for i in range(600)] + [(0, 900, None)],
                                "partition int, offset bigint, k int")
    small = spark.createDataFrame([(7, "a"), (7, "b"), (1, "c"), (2, "d"), (None, "e")], "sk int, v string")
    parts = part_table(spark, heavy_keys(big, "k", tasks=8, least=1), {7: 2}, "int")
    assert sorted(map(tuple, parts.collect())) == [(1, 6, 1), (7, 3, 2)]
    salted = salted_join(big, small, "k", "sk", [F.col("partition"), F.col("offset")], [F.col("v")], parts)
    plain = big.join(small, big.k == small.sk, "inner")
    cols = ["partition", "offset", "k", "sk", "v"]
    assert salted.columns == cols[:3] + cols[3:]
    assert sorted(map(tuple, salted.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))
