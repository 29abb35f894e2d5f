"""The job runner publishes each result with the sink that fits it."""

import glob
import json
import os

import pyarrow.parquet as pq
import pytest

from aerostream.jobs import JOBS, run_job
from aerostream.sinks.writers import replay_messages


def test_every_job_has_a_runner():
    assert len(JOBS) >= 50 and all(callable(j) for j in JOBS.values())


def test_report_is_published_as_json_lines_with_quarantine(spark, small, scratch):
    out = os.path.join(scratch, "delays")
    run_job(spark, "flight_delay_report", small, out)
    lines = [line for f in sorted(glob.glob(f"{out}/part-*")) for line in open(f, encoding="utf-8")]
    assert lines and all(json.loads(line).keys() >= {"flight", "Delay"} for line in lines)
    assert len(lines) == JOBS["flight_delay_report"](spark, small).count()
    assert os.path.isdir(os.path.join(out, "_quarantine"))


def test_shuffled_flights_are_published_in_position_order(spark, small, scratch):
    out = os.path.join(scratch, "published")
    run_job(spark, "publish_schedule_flights", small, out)
    lines = [line for f in sorted(glob.glob(f"{out}/part-*")) for line in open(f, encoding="utf-8")]
    ordered = [r.value for r in JOBS["publish_schedule_flights"](spark, small).orderBy("position").collect()]
    assert [json.loads(line) for line in lines] == [json.loads(v) for v in ordered]


def test_routed_records_land_in_two_folders(spark, small, scratch):
    out = os.path.join(scratch, "routed")
    run_job(spark, "route_even_odd", small, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("route="))
    assert set(folders) <= {"route=0", "route=1", "route=__HIVE_DEFAULT_PARTITION__"}
    assert {"route=0", "route=1"} <= set(folders)


def test_alerts_are_published_as_text(spark, small, scratch):
    out = os.path.join(scratch, "alerts")
    run_job(spark, "running_alerts", small, out)
    lines = [line.strip() for f in glob.glob(f"{out}/part-*") for line in open(f, encoding="utf-8")]
    assert sorted(lines) == sorted(r.message for r in JOBS["running_alerts"](spark, small).collect())


def test_typed_tables_set_undecodable_records_aside(spark, small, scratch):
    for name in ("typed_flights", "typed_itineraries", "typed_weather"):
        out = os.path.join(scratch, name)
        run_job(spark, name, small, out)
        assert "partition" in spark.read.parquet(os.path.join(out, "_quarantine")).columns


def test_merging_the_same_reports_again_changes_nothing(spark, small, scratch):
    first, second = os.path.join(scratch, "flights"), os.path.join(scratch, "merged")
    run_job(spark, "current_flights", small, first)
    run_job(spark, "current_flights", small, second, previous=first)
    rows = [sorted(map(repr, spark.read.parquet(f).collect())) for f in (first, second)]
    assert rows[0] and rows[0] == rows[1]
    with pytest.raises(ValueError):
        run_job(spark, "current_flights", small, first, previous=first)


def test_replayed_topics_lie_in_log_order(spark, small, scratch):
    out = os.path.join(scratch, "replay")
    run_job(spark, "replayed_topics", small, out)
    seen = set()
    for path in glob.glob(f"{out}/part-*"):
        rows = pq.read_table(path, columns=["topic", "partition", "target_offset"]).to_pylist()
        logs = {}
        for r in rows:
            logs.setdefault((r["topic"], r["partition"]), []).append(r["target_offset"])
        assert all(offsets == list(range(len(offsets))) for offsets in logs.values())
        assert not seen & logs.keys()
        seen |= logs.keys()
    assert len(seen) > 20


def test_replay_messages_name_their_origin(spark):
    replay = spark.sql("SELECT 'text_records' source, 'lines' topic, 3 partition, 17L source_offset, 0L target_offset, "
                       "CAST(NULL AS BINARY) key, X'00' value, TIMESTAMP_MICROS(5) timestamp")
    (row,) = replay_messages(replay).collect()
    assert (row.topic, row.partition, row.key, bytes(row.value)) == ("lines", 3, None, b"\0")
    assert {h.key: bytes(h.value) for h in row.headers} == {"source": b"text_records", "source_offset": b"17", "timestamp": b"5"}
