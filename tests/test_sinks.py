import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerostream.functions.codec import decode_strict
from aerostream.plans import flights, keyed
from aerostream.sinks import writers


def test_json_messages_write_nulls_and_keep_order(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    value = writers.json_messages(df).first().value
    assert list(json.loads(value).items()) == [("x", "a"), ("y", None), ("z", 3)]


def test_encoded_messages_decode_to_the_same_values(spark, medium):
    decoded = keyed.json_decode_strict(spark, medium).where(F.col("status") == "ok")
    encoded = keyed.message_encode(spark, medium)
    again = encoded.select("partition", "offset",
                           decode_strict(F.col("payload"), ["message", "version"]).alias("m"))
    rows = again.select("partition", "offset", "m.message", "m.version", "m.status")
    assert rows.where(F.col("status") != "ok").count() == 0
    assert sorted(map(tuple, rows.drop("status").collect()), key=str) == \
        sorted(map(tuple, decoded.drop("status").collect()), key=str)


def test_positional_insert_checks_arity_and_renames(spark):
    df = spark.createDataFrame([("a", "1")], "p string, q string")
    out = writers.conform_by_position(df, "name STRING, n INT")
    assert out.dtypes == [("name", "string"), ("n", "int")] and out.first().n == 1
    with pytest.raises(ValueError):
        writers.conform_by_position(df, "name STRING")


def test_keyed_folders_and_compressed_tables(spark, small, scratch):
    keyed_out = os.path.join(scratch, "keyed")
    writers.write_keyed(keyed.sink_keyed(spark, small), keyed_out, "out_partition")
    folders = sorted(d for d in os.listdir(keyed_out) if d.startswith("out_partition="))
    assert folders and all(0 <= int(d.split("=")[1]) < 8 for d in folders)
    compact_out = os.path.join(scratch, "compact")
    writers.write_compressed(keyed.compact_latest(spark, small), compact_out)
    files = [f for f in os.listdir(compact_out) if f.endswith(".parquet")]
    meta = pq.ParquetFile(os.path.join(compact_out, files[0])).metadata
    assert meta.row_group(0).column(0).compression.startswith("LZ4")


def test_typed_tables_are_queryable_by_name(spark, small):
    flights.itinerary_table(spark, small)
    flights.weather_table(spark, small)
    joined = spark.sql("SELECT count(*) AS n FROM itineraries i JOIN weather w ON i.weatherId = w.id")
    assert joined.first().n == flights.flight_weather_enrich(spark, small).count()


def test_published_flights_are_the_array_elements(spark, small):
    published = flights.publish_schedule_flights(spark, small, seed=11).collect()
    assert sorted(r.position for r in published) == list(range(len(published)))
    raw = spark.read.parquet(f"{small}/schedule_files.parquet").collect()
    fields = ["flight", "aircraft", "airline", "origin", "status",
              "scheduledDepartureGMT", "scheduledArrivalGMT", "arrivalGMT"]
    want = sorted(json.dumps([e.get(f) for f in fields]) for r in raw for e in json.loads(r.content))
    got = sorted(json.dumps([json.loads(r.value).get(f) for f in fields]) for r in published)
    assert got == want


def test_strict_job_fails_on_an_undecodable_message(spark, medium, scratch):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError
    with pytest.raises((PySparkException, Py4JJavaError)):
        keyed.json_decode_strict_or_fail(spark, medium).collect()
    clean = os.path.join(scratch, "tables")
    # Made-up message records for the test: both decode.
    rows = [(None, bytearray(b'{"message": "a", "version": "1"}'), "messages", 0, 1, None),
            (None, bytearray(b'{"version": 2.0}'), "messages", 0, 2, None)]
    spark.createDataFrame(rows, "key string, value binary, topic string, partition int, offset bigint, "
                                "timestamp timestamp").write.parquet(os.path.join(clean, "message_records.parquet"))
    got = sorted(tuple(r) for r in keyed.json_decode_strict_or_fail(spark, clean).collect())
    assert got == [(0, 1, "a", "1", "ok"), (0, 2, None, "2.0", "ok")]


def test_routed_writes_use_all_tasks(spark, scratch):
    out = os.path.join(scratch, "routed")
    rows = spark.range(0, 100, 1, 8).selectExpr("id", "id % 2 AS route")
    writers.write_keyed(rows, out, "route")
    assert len([f for f in os.listdir(os.path.join(out, "route=0")) if f.startswith("part-")]) == 8
    assert spark.read.parquet(out).count() == 100


def test_kafka_writer_gets_rows_and_options(spark, monkeypatch):
    from pyspark.sql import DataFrameWriter
    calls = []
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: calls.append(name) or self)
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **given: calls.append(given) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: calls.append(self._df.collect()))
    rows = writers.kafka_records(spark.range(1), F.lit("k"), F.lit("v"), F.lit(3))
    writers.write_kafka(rows, "host:9092", "alerts", {"kafka.acks": "all"})
    assert calls[0] == "kafka"
    assert calls[1] == {"kafka.bootstrap.servers": "host:9092", "topic": "alerts", "kafka.acks": "all"}
    assert [tuple(r) for r in calls[2]] == [("k", "v", 3)]


def test_readers_see_only_committed_batches(spark, scratch):
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    schema = "id BIGINT, batch_id BIGINT"
    assert writers.read_committed(spark, out, checkpoint, schema).count() == 0
    for batch in range(2):
        writers.write_batch(spark.range(5), batch, out)
    assert writers.read_committed(spark, out, checkpoint, schema).count() == 0
    os.makedirs(os.path.join(checkpoint, "commits"))
    with open(os.path.join(checkpoint, "commits", "0"), "w") as commit:
        commit.write("v1")
    assert {r.batch_id for r in writers.read_committed(spark, out, checkpoint, schema).collect()} == {0}


def test_keyed_tables_are_counted_and_joined_without_a_shuffle(spark, small, scratch):
    from aerostream.operators.keyed import count_per_key
    from aerostream.sources.records import distinct_records, read_table
    records = distinct_records(read_table(spark, small, "text_records")).where("key is not null")
    names = [f"keyed_{os.path.basename(scratch).replace('-', '_')}_{n}" for n in range(2)]
    for name in names:
        writers.save_keyed_table(records, name, os.path.join(scratch, name), 4)
    counts = count_per_key(spark.table(names[0]), "key")
    joined = spark.table(names[0]).hint("merge").join(spark.table(names[1]), "key")
    for df in (counts, joined):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, keyed.records_per_key(spark, small).collect()))
