"""The incrementally compacted log against a rewrite of the whole log."""

import datetime
import os

from pyspark.sql import functions as F

from aerostream.plans import keyed
from aerostream.sinks.compacted import RECORD, add_records, read_compacted
from aerostream.sources.records import read_table

T0 = datetime.datetime(2024, 1, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(os.path.join(folder, "tables")) for f in names if f.endswith(".parquet")}


def test_additions_in_any_order_equal_a_full_rewrite(spark, small, scratch):
    records = read_table(spark, small, "text_records")
    log = os.path.join(scratch, "log")
    for third in (2, 0, 1, 1):  # out of order, one twice
        add_records(records.where(F.pmod("offset", F.lit(3)) == third), log, parts=4, marks_kept=10**9)
    want = keyed.compact_latest(spark, small)
    assert _rows(read_compacted(spark, log)) == _rows(want.select(*read_compacted(spark, log).columns))


def _log(spark, rows):
    return spark.createDataFrame([(k, v, "t", 0, o, T0 + datetime.timedelta(seconds=s)) for k, v, o, s in rows], RECORD)


def test_a_small_addition_rewrites_a_small_part(spark, scratch):
    log = os.path.join(scratch, "log")
    written = add_records(_log(spark, [(f"k{i}", "a", i, 0) for i in range(500)]), log, parts=20)
    assert len(written) == 20
    before = _files(log)
    assert len(add_records(_log(spark, [("k7", "b", 900, 1), (None, "x", 901, 1)]), log, parts=3)) == 1
    new = _files(log) - before
    assert before <= _files(log) and 0 < spark.read.parquet(*new).count() < 60
    assert {r.key: r.value for r in read_compacted(spark, log).collect()} == {f"k{i}": "b" if i == 7 else "a" for i in range(500)}
    assert add_records(_log(spark, []), log) == []


def test_marks_of_deleted_keys_hold_for_their_time(spark, scratch):
    log = os.path.join(scratch, "log")
    live = lambda: [r.key for r in read_compacted(spark, log).orderBy("key").collect()]
    add_records(_log(spark, [("a", "1", 1, 0), ("b", "1", 2, 0), ("a", None, 5, 10)]), log, parts=1, marks_kept=60)
    assert live() == ["b"]
    add_records(_log(spark, [("a", "late", 4, 9)]), log, marks_kept=60)
    assert live() == ["b"]  # older than the mark
    add_records(_log(spark, [("b", None, 6, 100)]), log, marks_kept=60)
    assert live() == []
    add_records(_log(spark, [("a", "late", 4, 9)]), log, marks_kept=60)
    assert live() == ["a"]  # the mark's time was up
