"""The caller's logic per key: sessions, positions seen and running alerts, also over restarts."""

import datetime
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerostream.sinks.writers import last_committed, read_published
from aerostream.sources.records import read_record_stream
from aerostream.streaming import process as p
from aerostream.streaming.alerts import running_hour_alerts
from aerostream.streaming.runs import rocksdb, run
from aerostream.streaming.state import saved_state, state_changes

RECORD = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
T0 = datetime.datetime(2024, 2, 1, 12, 0, 0)


@pytest.fixture(autouse=True)
def state_in_rocksdb(spark):
    with rocksdb(spark):
        yield


def _write(spark, folder, name, rows):
    """``rows`` are key, minutes after the start, offset and value."""
    records = [(k, v, "t", 0, o, T0 + datetime.timedelta(minutes=m)) for k, m, o, v in rows]
    spark.createDataFrame(records, RECORD).coalesce(1).write.parquet(os.path.join(folder, name))


def _drain(stream, scratch, name):
    out = os.path.join(scratch, f"{name}-out")
    run(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", os.path.join(scratch, f"{name}-ck"))
        .trigger(availableNow=True).start())
    return out


def test_late_records_extend_and_join_sessions_over_restarts(spark, scratch):
    src = os.path.join(scratch, "src")
    stream = lambda: p.session_messages(read_record_stream(spark, src, max_files_per_trigger=1, recursive=True), idle_seconds=0)
    _write(spark, src, "f0", [("a", 0, 0, "x"), ("a", 30, 1, None), ("a", 61, 2, "x"), ("b", 0, 3, "x"), (None, 0, 4, "x")])
    out = _drain(stream(), scratch, "s")
    seen = lambda: sorted((r.key, (r.session_start - T0).seconds // 60, (r.session_end - T0).seconds // 60, r.records, r.deletes)
                          for r in p.current_sessions(read_published(spark, out, p.Sessions.output)).collect())
    assert seen() == [("a", 0, 30, 2, 1), ("a", 61, 61, 1, 0), ("b", 0, 0, 1, 0)]
    closed = read_published(spark, out, p.Sessions.output).where("closed")
    assert {r.key for r in closed.collect()} == {"a", "b"}  # by timer, without a further record
    _write(spark, src, "f1", [("a", 45, 5, "x"), ("b", 200, 6, "x")])
    _write(spark, src, "f2", [("b", 31, 7, "x")])
    _drain(stream(), scratch, "s")
    assert seen() == [("a", 0, 61, 4, 1), ("b", 0, 0, 1, 0), ("b", 31, 31, 1, 0), ("b", 200, 200, 1, 0)]


def test_each_position_passes_once_however_late_its_copy(spark, scratch):
    src = os.path.join(scratch, "src")
    offsets = [0, 1, 7, 8, p.BLOCK - 1, p.BLOCK, 3 * p.BLOCK + 5]
    _write(spark, src, "f0", [("k", 0, o, None) for o in offsets + offsets[:3]])
    stream = lambda: p.new_positions(read_record_stream(spark, src, max_files_per_trigger=1, recursive=True))
    out = _drain(stream(), scratch, "s")
    _write(spark, src, "f1", [("k", 0, o, None) for o in [2, *offsets]])
    _drain(stream(), scratch, "s")
    rows = read_published(spark, out, RECORD).collect()
    assert sorted(r.offset for r in rows) == sorted([*offsets, 2]) and {r.timestamp for r in rows} == {T0}


def test_alerts_of_a_caller_equal_the_running_alerts(spark, scratch):
    class HourAlerts(p.KeyedLogic):
        """Running alerts per hour as a caller would write them."""
        state, output = "n long", "hour int, count long"

        def on_rows(self, key, rows, state):
            before = state[0] if state else 0
            after = before + len(rows)
            return p.Step((after,), pd.DataFrame({"hour": key[0], "count": range(max(before, 5) + 1, after + 1)}))

    src = os.path.join(scratch, "src")
    hours = lambda: read_record_stream(spark, src, max_files_per_trigger=1, recursive=True).select(F.hour("timestamp").alias("hour"))
    for i in range(2):
        _write(spark, src, f"f{i}", [("k", 60 * (j % 3), 10 * i + j, None) for j in range(10)])
        out = _drain(p.keyed_process(hours(), ["hour"], HourAlerts()), scratch, "s")
    run(running_hour_alerts(hours(), *[os.path.join(scratch, n) for n in ("alerts", "counters", "alerts-ck")]))
    want = spark.read.parquet(os.path.join(scratch, "alerts")).select("hour", "count").collect()
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, want)) and len(want) == 5


def test_rows_of_a_key_come_together_as_lists(spark, scratch):
    class Values(p.KeyedLogic):
        """Hands back each value with the number of times that rows of the key arrived."""
        state, output, frames = "calls long", "key string, value string, calls long, closed boolean", False

        def _rows(self, key, values, calls, closed):
            n = len(values)
            return {"key": [key[0]] * n, "value": values, "calls": [calls] * n, "closed": [closed] * n}

        def on_rows(self, key, rows, state):
            calls = state[0] + 1 if state else 1
            return p.Step((calls,), self._rows(key, rows["value"], calls, False), 0)

        def on_timer(self, key, state):
            return p.Step(None, self._rows(key, [None], state[0], True))

    src = os.path.join(scratch, "src")
    keys, want = ["a", "b", None], []
    for i in range(2):
        rows = [(keys[j % 3], j, 30_000 * i + j, None if j % 5 == 0 else f"{i}-{j}") for j in range(30_000)]
        _write(spark, src, f"f{i}", rows)
        want += [(k, v, 1, False) for k, _, _, v in rows] + [(k, None, 1, True) for k in keys]
        records = read_record_stream(spark, src, max_files_per_trigger=1, recursive=True).select("key", "value")
        out = _drain(p.keyed_process(records, ["key"], Values()), scratch, "s")
    assert sorted(map(str, map(tuple, spark.read.parquet(out).collect()))) == sorted(map(str, want))


def test_state_of_logic_per_key_is_compared_between_commits(spark, scratch):
    class CountRows(p.KeyedLogic):
        state, output = "n long", "key string, n long"

        def on_rows(self, key, rows, state):
            return p.Step(((state[0] if state else 0) + len(rows),))

    src, checkpoint, commits = os.path.join(scratch, "src"), os.path.join(scratch, "s-ck"), []
    for i, rows in enumerate([[("a", 0, 0, "x"), ("b", 0, 1, "x")], [("a", 9, 2, "x"), ("c", 90, 3, "x")]]):
        _write(spark, src, f"f{i}", rows)
        _drain(p.keyed_process(read_record_stream(spark, src, recursive=True).select("key"), ["key"], CountRows()), scratch, "s")
        commits.append(last_committed(spark, checkpoint))
    changes = state_changes(spark, checkpoint, *commits, variable="state")
    assert sorted(map(tuple, changes.collect())) == [("a", 1, 2), ("c", None, 1)]
    assert saved_state(spark, checkpoint, variable="state").where("key.key = 'b'").first().value.n == 1
