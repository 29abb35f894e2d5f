import collections
import datetime
import os

import pytest
from pyspark.sql import functions as F

from aerostream.functions.text import split_ascii
from aerostream.operators.keyed import word_counts
from aerostream.sinks.releases import read_released
from aerostream.sinks.writers import last_message_per_key, write_batch
from aerostream.sources.records import read_record_stream
from aerostream.streaming import keyed as sk
from aerostream.streaming.alerts import running_hour_alerts
from aerostream.streaming.runs import run

RECORD = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
T0 = datetime.datetime(2024, 2, 1, 12, 0, 0)

LINES = ["the cat", "The  dog", "", "...", "cat, cat. ", None, "x FILTER y", "dog"]


def _write_records(spark, folder, name, start, count):
    rows = []
    for i in range(start, start + count):
        rows.append((f"k{i % 3}", LINES[i % len(LINES)], "lines", i % 2, i, T0))
    rows.append(rows[0])  # a copy of a record inside the same file
    spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder, max_files=1):
    return read_record_stream(spark, folder, "*.parquet", max_files_per_trigger=max_files,
                              recursive=True)


def _inputs(folder):
    return os.path.join(folder, "in")


def test_copy_resumes_after_last_commit_without_repeats(spark, scratch):
    src = _inputs(scratch)
    _write_records(spark, src, "f0", 0, 10)
    _write_records(spark, src, "f1", 10, 10)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run(sk.copy_records(_stream(spark, src), out, ck))
    assert spark.read.parquet(out).count() == 20
    _write_records(spark, src, "f2", 20, 10)
    run(sk.copy_records(_stream(spark, src), out, ck))
    offsets = [r.offset for r in spark.read.parquet(out).collect()]
    assert sorted(offsets) == list(range(30))
    fresh = os.path.join(scratch, "out2")
    run(sk.copy_records(_stream(spark, src), fresh, os.path.join(scratch, "ck2")))
    assert spark.read.parquet(fresh).count() == 30


def _space_tokens(v):
    if v == "":
        return [""]
    v = v.rstrip(" ")
    return v.split(" ") if v else []


def test_per_batch_word_counts_obey_their_laws(spark, scratch):
    src = _inputs(scratch)
    for n in range(3):
        _write_records(spark, src, f"f{n}", n * 10, 10)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run(sk.word_count_per_batch(_stream(spark, src), out, ck))
    rows = spark.read.parquet(out).collect()
    assert len({r.batch_id for r in rows}) == 3
    keys = [(r.batch_id, r.word) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(int(r["count"]) >= 1 for r in rows)
    totals = collections.Counter()
    for r in rows:
        totals[r.word] += int(r["count"])
    want = collections.Counter(t for i in range(30) if LINES[i % len(LINES)] is not None
                               for t in _space_tokens(LINES[i % len(LINES)]))
    assert totals == want


def test_replayed_batch_replaces_its_output(spark, scratch):
    out = os.path.join(scratch, "out")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n int")
    write_batch(first, 4, out)
    write_batch(spark.createDataFrame([("c", 3)], "word string, n int"), 5, out)
    write_batch(first, 4, out)
    rows = sorted((r.batch_id, r.word) for r in spark.read.parquet(out).collect())
    assert rows == [(4, "a"), (4, "b"), (5, "c")]


def test_stream_word_counts_equal_batch_and_state(spark, scratch):
    src = _inputs(scratch)
    for n in range(3):
        _write_records(spark, src, f"f{n}", n * 10, 10)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run(sk.running_word_counts(_stream(spark, src), out, ck, split_ascii))
    final = {r.word: r["count"] for r in last_message_per_key(spark.read.parquet(out), "word", ["count"]).collect()}
    records = spark.read.option("recursiveFileLookup", "true").parquet(src).dropDuplicates(
        ["topic", "partition", "offset"])
    batch = {r.word: r["count"] for r in word_counts(records, split_ascii).collect()}
    assert final == batch
    state = {r.word: r["count"] for r in sk.read_word_count_state(spark, ck).collect()}
    assert state == batch
    assert {r.word: r["count"] for r in sk.read_word_count_state(spark, ck).collect()} == state


def test_alert_counters_carry_across_batches_and_restarts(spark, scratch):
    src = os.path.join(scratch, "hours")
    batches = [[1] * 4 + [2] * 7, [1] * 3 + [3] * 2, [1] * 5 + [2] * 1 + [3] * 9]
    alerts, counters, ck = (os.path.join(scratch, n) for n in ("alerts", "counters", "ck"))
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("hour", T.IntegerType())])
    for i, hours in enumerate(batches):
        spark.createDataFrame([(h,) for h in hours], schema).coalesce(1).write.parquet(f"{src}/b{i}")
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(src))
        run(running_hour_alerts(stream, alerts, counters, ck, threshold=5))
    got = sorted((r.hour, r["count"]) for r in spark.read.parquet(alerts).collect())
    totals = collections.Counter(h for hours in batches for h in hours)
    assert got == sorted((h, c) for h, n in totals.items() for c in range(6, n + 1))


def test_lost_alert_counters_are_an_error(spark, scratch):
    from aerostream.streaming.alerts import _previous_counters
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        _previous_counters(spark.range(1), os.path.join(scratch, "counters"), 3)


def test_console_prints_every_record(spark, scratch, capsys):
    src = _inputs(scratch)
    _write_records(spark, src, "f0", 0, 50)
    run(sk.to_console(_stream(spark, src, None).select("offset"), checkpoint=os.path.join(scratch, "ck")))
    assert {int(line) for line in capsys.readouterr().out.split()} == set(range(50))


def test_atomic_publish_keeps_every_unit_once(spark, scratch):
    first, second, out = (os.path.join(scratch, n) for n in ("first", "second", "out"))
    _write_records(spark, first, "f0", 0, 10)
    _write_records(spark, second, "f0", 100, 5)
    for i, (src, unit) in enumerate([(first, "a"), (second, "b"), (first, "a")]):
        run(sk.publish_atomically(_stream(spark, src, None), out, os.path.join(scratch, f"ck{i}"), unit))
    offsets = sorted(r.offset for r in read_released(spark, out, sk.UNITS, "offset BIGINT").collect())
    assert offsets == sorted([*range(10), 0, *range(100, 105), 100])


def test_a_unit_of_several_batches_appears_at_once(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    for i in range(3):
        _write_records(spark, src, f"f{i}", 100 * i, 5)
    seen = lambda: sorted(r.offset for r in read_released(spark, out, sk.UNITS, "offset BIGINT").collect())
    want = sorted([*range(5), 0, *range(100, 105), 100, *range(200, 205), 200])
    broken = _stream(spark, src, 1).where(F.when(F.col("offset") == 202, F.raise_error(F.lit("made up to fail"))).otherwise(F.lit(True)))
    with pytest.raises(Exception, match="made up to fail"):
        sk.publish_atomically(broken, out, ck, "a")
    assert seen() == []
    sk.publish_atomically(_stream(spark, src, 1), out, ck, "a")
    assert seen() == want
    for files in (None, 1):  # again, in one batch and in three
        sk.publish_atomically(_stream(spark, src, files), out, f"{ck}-{files}", "a")
        assert seen() == want


def test_portions_hold_every_record_once(spark, scratch):
    src = _inputs(scratch)
    _write_records(spark, src, "f0", 0, 50)
    calls, rows = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def on_rows(portion):
        assert len(portion) <= 20
        calls.add(1)
        rows.add(len(portion))

    run(sk.deliver_portions(_stream(spark, src, None), on_rows, 20, os.path.join(scratch, "ck")))
    assert (calls.value, rows.value) == (3, 51)


def test_foreach_routes_failures_to_the_error_handler(spark, scratch):
    src = _inputs(scratch)
    _write_records(spark, src, "f0", 0, 10)
    errors_dir = os.path.join(scratch, "errors")
    os.makedirs(errors_dir)

    def on_record(row):
        if row.offset == 7:
            raise ValueError("bad record")

    def on_error(row, exc):
        # Local test run: the handler shares the machine, so a file shows it ran.
        with open(os.path.join(errors_dir, f"{row.offset}.txt"), "w") as fh:
            fh.write(str(exc))

    query = sk.deliver(_stream(spark, src, None).coalesce(1), on_record, on_error,
                       checkpoint=os.path.join(scratch, "ck"))
    with pytest.raises(Exception):
        run(query)
    assert os.listdir(errors_dir) == ["7.txt"]


def test_word_count_restart_does_not_double_count(spark, scratch):
    src = _inputs(scratch)
    _write_records(spark, src, "f0", 0, 10)
    _write_records(spark, src, "f1", 10, 10)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run(sk.running_word_counts(_stream(spark, src), out, ck, split_ascii))
    _write_records(spark, src, "f2", 20, 10)
    run(sk.running_word_counts(_stream(spark, src), out, ck, split_ascii))
    final = {r.word: r["count"] for r in last_message_per_key(spark.read.parquet(out), "word", ["count"]).collect()}
    records = spark.read.option("recursiveFileLookup", "true").parquet(src).dropDuplicates(
        ["topic", "partition", "offset"])
    assert final == {r.word: r["count"] for r in word_counts(records, split_ascii).collect()}


def test_delivery_metrics_are_observed_per_batch(spark, scratch):
    src = _inputs(scratch)
    _write_records(spark, src, "f0", 0, 10)
    observed = sk.with_delivery_metrics(_stream(spark, src, None), "delivered")
    query = (observed.writeStream.format("noop").option("checkpointLocation", os.path.join(scratch, "ck"))
             .trigger(availableNow=True).start())
    run(query)
    metrics = query.lastProgress["observedMetrics"]["delivered"]
    assert metrics["records"] == 11 and metrics["first_offset"] == 0 and metrics["last_offset"] == 9


def test_incremental_outer_join_equals_brute_force(spark, scratch):
    s = datetime.timedelta(seconds=1)
    us = datetime.timedelta(microseconds=1)
    left = [("u0", "L:a", 0, 1, T0 + 58 * s), ("u0", "L:b", 0, 2, T0 + 30 * s), ("u1", "L:c", 1, 3, T0),
            ("u2", "L:d", 1, 4, T0 + 2 * s), ("u0", "L:e", 0, 5, T0 + 119 * s), ("u0", "L:f", 0, 6, T0 + 64 * s)]
    right = [("u0", "R:a", 0, 1, T0 + 62 * s), ("u0", "R:b", 0, 2, T0 + 53 * s),
             ("u0", "R:c", 0, 3, T0 + 35 * s + us), ("u1", "R:d", 1, 4, T0 + 6 * s),
             ("u0", "R:e", 0, 5, T0 + 124 * s), ("u3", "R:f", 1, 6, T0), ("u0", "R:g", 0, 7, T0 + 69 * s)]
    left += [(f"h{i % 2}", f"L:h{i}", 2, 100 + i, T0 + i * s) for i in range(40)]
    right += [(f"h{i % 2}", f"R:h{i}", 2, 200 + i, T0 + (i * 3 // 2) * s) for i in range(40)]
    # Far-future records under keys of their own advance the watermark so
    # every test record is flushed; they never join and stay in the state.
    flush_left = [("zl", "L:z", 9, 999, T0 + datetime.timedelta(days=1))]
    flush_right = [("zr", "R:z", 9, 999, T0 + datetime.timedelta(days=1))]
    src = _inputs(scratch)
    rows = [(k, v, "left", p, o, t) for k, v, p, o, t in left + flush_left]
    rows += [(k, v, "right", p, o, t) for k, v, p, o, t in right + flush_right]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(os.path.join(src, "f0"))
    stream = _stream(spark, src, None)
    out = os.path.join(scratch, "out")
    run(sk.windowed_outer_join(stream.where(F.col("topic") == "left"), stream.where(F.col("topic") == "right"),
                               out, os.path.join(scratch, "ck"), within_seconds=5, grace="10 seconds"))
    got = sorted((tuple(r) for r in spark.read.parquet(out).select(
        "key", "left_partition", "left_offset", "right_partition", "right_offset", "value").collect()), key=str)
    from test_keyed import _pairs_brute_force
    assert got == _pairs_brute_force(left, right, 5_000_000)


def test_streaming_jobs_over_an_empty_topic_return_empty_tables(spark, scratch):
    from aerostream.plans import streams
    empty = os.path.join(scratch, "tables")
    spark.createDataFrame([], RECORD).write.parquet(os.path.join(empty, "text_records.parquet"))
    assert streams.stream_update_counts(spark, empty).count() == 0
    assert streams.word_count_exactly_once(spark, empty).count() == 0
    assert streams.source_resume(spark, empty).count() == 0


def test_streams_read_every_file_of_a_table(spark, scratch):
    from aerostream.plans import keyed, streams
    rows = [(f"k{i % 3}", LINES[i % len(LINES)], "lines", i % 2, i, T0) for i in range(30)]
    spark.createDataFrame(rows, RECORD).repartition(3).write.parquet(os.path.join(scratch, "text_records.parquet"))
    assert sorted(r.offset for r in streams.source_resume(spark, scratch).collect()) == list(range(30))
    want = {tuple(r) for r in keyed.records_per_key(spark, scratch).collect()}
    assert {tuple(r) for r in streams.stream_update_counts(spark, scratch).collect()} == want


def test_a_missing_table_is_an_error(spark, scratch):
    from pyspark.errors import AnalysisException
    from aerostream.plans import streams
    with pytest.raises(AnalysisException):
        streams.source_resume(spark, os.path.join(scratch, "nowhere"))


def test_a_copy_in_a_later_batch_is_not_counted_again(spark, scratch):
    src, out = _inputs(scratch), os.path.join(scratch, "out")
    for part in range(3):  # the same records arrive in three batches
        _write_records(spark, src, f"f{part}", 0, 9)
    run(sk.running_key_counts(_stream(spark, src), out, os.path.join(scratch, "ck"), trigger=None))
    last = {}
    for r in spark.read.parquet(out).orderBy("batch_id").collect():
        last[r.key] = r["count"]
    assert last == {"k0": 3, "k1": 3, "k2": 3}


def test_running_counts_under_a_one_second_trigger_stop_cleanly(spark, scratch):
    src = _inputs(scratch)
    for n in range(3):
        _write_records(spark, src, f"f{n}", n * 10, 10)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    query = sk.running_key_counts(_stream(spark, src), out, ck, trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert not query.isActive and query.exception() is None
    final = {r.key: r["count"] for r in last_message_per_key(spark.read.parquet(out), "key", ["count"]).collect()}
    records = spark.read.option("recursiveFileLookup", "true").parquet(src).dropDuplicates(
        ["topic", "partition", "offset"])
    assert final == {r.key: r["count"] for r in records.groupBy("key").count().collect()}


def test_foreach_delivery_stops_cleanly(spark, scratch):
    src = _inputs(scratch)
    _write_records(spark, src, "f0", 0, 10)
    seen_dir = os.path.join(scratch, "seen")
    os.makedirs(seen_dir)

    def on_record(row):
        # Local test run: one marker file per delivered record.
        open(os.path.join(seen_dir, f"{row.partition}-{row.offset}"), "w").close()

    query = sk.deliver(_stream(spark, src, None), on_record, checkpoint=os.path.join(scratch, "ck"),
                       trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert not query.isActive and query.exception() is None
    assert len(os.listdir(seen_dir)) == 10


def test_staged_pairs_reduce_to_the_batch_answer_once_flushed(spark, scratch):
    from aerostream.operators.joins import latest_pair_per_key, window_outer_join
    s = datetime.timedelta(seconds=1)
    left = [(f"k{i % 3}", f"L:{i}", 0, i, T0 + 7 * i * s) for i in range(30)]
    right = [(f"k{i % 4}", f"R:{i}", 1, 100 + i, T0 + (7 * i + 3) * s) for i in range(30)]
    # Made-up far-future records under their own keys flush the watermark.
    flush = [("zl", "L:z", "left", 9, 999, T0 + datetime.timedelta(days=1)),
             ("zr", "R:z", "right", 9, 999, T0 + datetime.timedelta(days=1))]
    rows = [(k, v, "left", p, o, t) for k, v, p, o, t in left] + [(k, v, "right", p, o, t) for k, v, p, o, t in right]
    src = _inputs(scratch)
    spark.createDataFrame(rows + flush, RECORD).coalesce(1).write.parquet(os.path.join(src, "f0"))
    stream = _stream(spark, src, None)
    out = os.path.join(scratch, "staged")
    run(sk.windowed_outer_join(stream.where(F.col("topic") == "left"), stream.where(F.col("topic") == "right"),
                               out, os.path.join(scratch, "ck"), grace="10 seconds"))
    staged = latest_pair_per_key(spark.read.parquet(out))
    batch_rows = spark.createDataFrame(rows, RECORD)
    batch = latest_pair_per_key(window_outer_join(batch_rows.where(F.col("topic") == "left"),
                                                  batch_rows.where(F.col("topic") == "right")))
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, batch.collect()))


def test_records_dropped_as_late_stay_dropped(spark, scratch):
    src, out, ck = _inputs(scratch), os.path.join(scratch, "joined"), os.path.join(scratch, "ck")
    at = lambda seconds: T0 + datetime.timedelta(seconds=seconds)
    batches = [[("k", "L:a", "left", 0, 1, at(0)), ("k", "R:a", "right", 0, 1, at(1)), ("x", "L:x", "left", 0, 2, at(900)), ("x", "R:x", "right", 0, 2, at(950))],
               [("k", "L:late", "left", 0, 3, at(2)), ("y", "R:y", "right", 0, 3, at(960))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
        left, right = (_stream(spark, src).where(F.col("topic") == side) for side in ("left", "right"))
        run(sk.windowed_outer_join(left, right, out, ck, grace="60 seconds"))
    for _ in range(2):
        sk.settle_outer_join(spark, out, ck)
        found = sorted((r.left_offset or 0, r.right_offset or 0) for r in spark.read.parquet(out).collect())
        assert found == [(0, 2), (0, 3), (1, 1), (2, 0)]


def test_a_replayed_batch_neither_loses_nor_repeats_output(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("hour", T.IntegerType())])
    src = os.path.join(scratch, "hours")
    for i, hours in enumerate([[3] * 7, [3] * 4 + [4] * 6]):
        spark.createDataFrame([(h,) for h in hours], schema).coalesce(1).write.parquet(f"{src}/b{i}")
    alerts, counters, ck = (os.path.join(scratch, n) for n in ("alerts", "counters", "ck"))

    def start():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(src))
        run(running_hour_alerts(stream, alerts, counters, ck, threshold=5))

    start()
    before = sorted((r.hour, r["count"], r.batch_id) for r in spark.read.parquet(alerts).collect())
    # Simulate a crash after batch 1 published but before it committed: its
    # commit marker (made by this test's own run) goes, so the batch replays.
    for name in ("1", ".1.crc"):
        path = os.path.join(ck, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    start()
    after = sorted((r.hour, r["count"], r.batch_id) for r in spark.read.parquet(alerts).collect())
    assert after == before
    assert sorted((h, c) for h, c, _ in after) == [(3, 6), (3, 7), (3, 8), (3, 9), (3, 10), (3, 11), (4, 6)]


def test_per_batch_counts_survive_a_lost_commit(spark, scratch):
    src = _inputs(scratch)
    for n in range(2):
        _write_records(spark, src, f"f{n}", n * 10, 10)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run(sk.word_count_per_batch(_stream(spark, src), out, ck))
    before = sorted(map(tuple, spark.read.parquet(out).collect()))
    # Simulate a crash between publishing batch 1 and committing it (files of this test's own run).
    for name in ("1", ".1.crc"):
        path = os.path.join(ck, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    run(sk.word_count_per_batch(_stream(spark, src), out, ck))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == before


def test_state_of_a_running_query_can_be_read_without_stopping_it(spark, scratch):
    src = _inputs(scratch)
    for n in range(2):
        _write_records(spark, src, f"f{n}", n * 10, 10)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    query = sk.running_word_counts(_stream(spark, src), out, ck, split_ascii, trigger="1 second")
    try:
        query.processAllAvailable()
        first = {r.word: r["count"] for r in sk.read_word_count_state(spark, ck).collect()}
        second = {r.word: r["count"] for r in sk.read_word_count_state(spark, ck).collect()}
        assert query.isActive
    finally:
        query.stop()
    records = spark.read.option("recursiveFileLookup", "true").parquet(src).dropDuplicates(
        ["topic", "partition", "offset"])
    assert first == second == {r.word: r["count"] for r in word_counts(records, split_ascii).collect()}


def test_weather_stream_with_frequent_ids_cut_equals_the_batch_join(spark, medium, scratch):
    from aerostream.plans import flights as plans
    from aerostream.streaming.flights import lasting_parts, weather_enrich_stream
    itin = read_record_stream(spark, medium, "itinerary_records.parquet")
    weather = read_record_stream(spark, medium, "weather_records.parquet")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    tables = plans.itinerary_table(spark, medium), plans.weather_table(spark, medium)
    parts = lasting_parts(ck, *tables, tasks=400, least=1)
    assert parts.count() > 0
    again = lasting_parts(ck, *[t.limit(0) for t in tables])  # what was kept, not what the tables say now
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, again.collect()))
    run(weather_enrich_stream(itin, weather, out, ck, parts=parts))
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    want = sorted(map(tuple, plans.flight_weather_enrich(spark, medium).collect()), key=str)
    assert got == want
