"""Streaming jobs run over a folder of tables.

Each function streams its input table from the folder (the file source reads
the table's parquet files; in production the same jobs read Kafka), drains
it with an available-now trigger into a fresh run folder below the session's
checkpoint root, and returns what a reader of the output sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostream.functions.text import split_ascii, split_unicode
from aerostream.functions.time import parse_text_time
from aerostream.operators.flights import DEFAULT_THRESHOLD, delay_minutes
from aerostream.operators.keyed import count_per_key, total_length_by_prefix
from aerostream.plans.flights import itinerary_table, weather_table
from aerostream.schemas import RECORD_FIELDS, record_schema
from aerostream.session import new_work_dir
from aerostream.sinks.compacted import add_records, read_compacted
from aerostream.sinks.releases import read_released
from aerostream.sinks.writers import last_committed, last_message_per_key, read_committed, read_published, write_batch
from aerostream.sources.files import raw_schedule_flights
from aerostream.sources.records import distinct_records, read_record_stream, read_table, stream_path, table_path
from aerostream.streaming import keyed as sk
from aerostream.streaming.alerts import running_hour_alerts
from aerostream.streaming.process import Sessions, current_sessions, session_messages
from aerostream.streaming.runs import rocksdb, run, start_batches
from aerostream.streaming.state import state_changes


def _records(spark: SparkSession, base: str, table: str, value_type: str = "string",
             max_files: int | None = None) -> DataFrame:
    return read_record_stream(spark, stream_path(spark, table_path(base, table)), value_type=value_type, max_files_per_trigger=max_files)


def source_resume(spark: SparkSession, base: str, topic: str = "lines") -> DataFrame:
    """Stream the text topic from the earliest record, stop, resume; all rows once."""
    work = new_work_dir(spark, "resume")
    records = _records(spark, base, "text_records")
    records = records.where(F.col("topic") == topic)
    for _ in range(2):  # the second run resumes after the first run's last commit
        run(sk.copy_records(records, f"{work}/out", f"{work}/checkpoint"))
    return read_published(spark, f"{work}/out", record_schema()).select(*RECORD_FIELDS)


def word_count_exactly_once(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch counts of space-separated words, each batch published once."""
    work = new_work_dir(spark, "batch-words")
    run(sk.word_count_per_batch(_records(spark, base, "text_records"),
                                f"{work}/out", f"{work}/checkpoint"))
    out = read_committed(spark, f"{work}/out", f"{work}/checkpoint", "word STRING, count STRING, batch_id BIGINT")
    return out.select("batch_id", "word", "count")


def stream_update_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running counts per key; the last published update per key once drained."""
    work = new_work_dir(spark, "key-counts")
    run(sk.running_key_counts(_records(spark, base, "text_records"),
                              f"{work}/out", f"{work}/checkpoint", trigger=None))
    changelog = read_published(spark, f"{work}/out", "key STRING, count BIGINT, batch_id BIGINT")
    return last_message_per_key(changelog, "key", ["count"])


def keyed_sessions(spark: SparkSession, base: str, gap_seconds: int = 1800) -> DataFrame:
    """Each key's records cut into sessions of activity by logic per key, run over the stream of landed records."""
    work = new_work_dir(spark, "sessions")
    run(sk.copy_records(_records(spark, base, "text_records"), f"{work}/records", f"{work}/landing"))
    landed = spark.readStream.schema(record_schema()).parquet(f"{work}/records")
    with rocksdb(spark):
        query = start_batches(session_messages(landed, gap_seconds), lambda b, i: write_batch(b, i, f"{work}/out"), f"{work}/checkpoint")
    run(query)
    return current_sessions(read_published(spark, f"{work}/out", Sessions.output))


CUT = "2024-02-15 00:00:00 UTC"


def stream_state_changes(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    """What two running aggregates changed in their saved state between a commit before ``cut`` and one after all records."""
    work = new_work_dir(spark, "state-changes")
    records = distinct_records(read_table(spark, base, "text_records"))
    early = F.col("timestamp") < F.lit(cut).cast("timestamp")
    aggregates = {"records_per_key": lambda rows: count_per_key(rows.where("key IS NOT NULL"), "key"),
                  "sum_length_by_prefix": total_length_by_prefix}
    commits = {}
    for part in (records.where(early), records.where(~early)):
        part.write.mode("append").parquet(f"{work}/records")
        for store, aggregate in aggregates.items():
            stream = spark.readStream.schema(record_schema()).parquet(f"{work}/records")
            run(sk.publish_changelog(aggregate(stream), f"{work}/{store}", f"{work}/{store}-checkpoint"))
            commits.setdefault(store, []).append(last_committed(spark, f"{work}/{store}-checkpoint"))
    changes = [state_changes(spark, f"{work}/{store}-checkpoint", *commits[store]).select(F.lit(store).alias("store"), "*")
               for store in aggregates]
    return changes[0].union(changes[1])


def stream_state_query(spark: SparkSession, base: str) -> DataFrame:
    """Word counts read from the saved state of the running word-count query."""
    work = new_work_dir(spark, "word-state")
    run(sk.running_word_counts(_records(spark, base, "text_records"),
                               f"{work}/out", f"{work}/checkpoint", split_ascii))
    return sk.read_word_count_state(spark, f"{work}/checkpoint")


def sink_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Last changelog message per key of the keyed text table."""
    work = new_work_dir(spark, "changelog")
    run(sk.latest_value_changelog(_records(spark, base, "text_records"),
                                  f"{work}/out", f"{work}/checkpoint"))
    changelog = read_published(spark, f"{work}/out", "key STRING, value STRING, batch_id BIGINT")
    return last_message_per_key(changelog, "key", ["value"])


def sink_atomic_batch(spark: SparkSession, base: str) -> DataFrame:
    """Publish the message records as one unit, twice; readers see one copy."""
    work = new_work_dir(spark, "atomic")
    records = _records(spark, base, "message_records", "binary")
    unit = records.select("partition", "offset", "key", "value")  # the topic holds no copies
    run(sk.publish_atomically(unit, f"{work}/out", f"{work}/checkpoint", "messages"))
    # Publishing the same unit again, even from a new checkpoint, adds nothing.
    run(sk.publish_atomically(unit, f"{work}/out", f"{work}/checkpoint-again", "messages"))
    return read_released(spark, f"{work}/out", sk.UNITS, "partition INT, offset BIGINT, key STRING, value BINARY").drop("release")


def compact_latest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Keep a compacted copy of the text log: each batch rewrites only the parts that hold its keys."""
    work = new_work_dir(spark, "compacted")
    run(start_batches(_records(spark, base, "text_records", max_files=8),
                      lambda batch, _: add_records(batch, f"{work}/log"), f"{work}/checkpoint"))
    return read_compacted(spark, f"{work}/log")


def sink_foreach(spark: SparkSession, base: str) -> DataFrame:
    """Deliver every text record to a callback; report delivered and failed counts."""
    delivered = spark.sparkContext.accumulator(0)
    failed = spark.sparkContext.accumulator(0)

    def on_record(row) -> None:
        delivered.add(1)

    def on_error(row, exc) -> None:
        failed.add(1)

    work = new_work_dir(spark, "foreach")
    run(sk.deliver(_records(spark, base, "text_records"), on_record, on_error,
                   checkpoint=f"{work}/checkpoint"))
    schema = T.StructType([T.StructField("delivered", T.LongType()),
                           T.StructField("failed", T.LongType())])
    return spark.createDataFrame([(int(delivered.value), int(failed.value))], schema)


def stream_join_late_data(spark: SparkSession, base: str, grace: str = "24 hours") -> DataFrame:
    """All rows of the five-second outer join of left and right, run incrementally to the end of the input."""
    work = new_work_dir(spark, "late-join")
    records = _records(spark, base, "paired_records")
    left, right = (records.where(F.col("topic") == side) for side in ("left", "right"))
    run(sk.windowed_outer_join(left, right, f"{work}/out", f"{work}/checkpoint", grace=grace))
    sk.settle_outer_join(spark, f"{work}/out", f"{work}/checkpoint")
    return read_published(spark, f"{work}/out", sk.JOINED).drop("batch_id")


_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()), T.StructField("content", T.StringType())])


def _arrival_hours(spark: SparkSession, base: str, only_delayed: bool) -> DataFrame:
    files = (spark.readStream.schema(_FILE_SCHEMA)
             .parquet(stream_path(spark, table_path(base, "schedule_files"))))
    flights = raw_schedule_flights(files)
    arrival = parse_text_time(F.col("arrivalGMT"))
    scheduled = parse_text_time(F.col("scheduledArrivalGMT"))
    kept = flights.where(arrival.isNotNull())
    if only_delayed:
        kept = kept.where(delay_minutes(arrival, scheduled) > 0)
    return kept.select(F.hour(arrival).alias("hour"))


def stream_running_alerts(spark: SparkSession, base: str,
                          threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts of the never-reset per-hour arrival counters, run as a stream."""
    return _alerts(spark, base, threshold, only_delayed=False)


def stream_running_alerts_delayed(spark: SparkSession, base: str,
                                  threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """As :func:`stream_running_alerts`, counting only flights with a positive delay."""
    return _alerts(spark, base, threshold, only_delayed=True)


def _alerts(spark: SparkSession, base: str, threshold: int, only_delayed: bool) -> DataFrame:
    work = new_work_dir(spark, "alerts")
    hours = _arrival_hours(spark, base, only_delayed)
    run(running_hour_alerts(hours, f"{work}/alerts", f"{work}/counters",
                            f"{work}/checkpoint", threshold))
    alerts = read_published(spark, f"{work}/alerts", "hour INT, count BIGINT, message STRING, batch_id BIGINT")
    return alerts.select("hour", "count", "message")


def flight_hourly_disruptions_stream(spark: SparkSession, base: str,
                                     statuses: tuple[str, ...] = ("Late", "Canceled"),
                                     threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Hourly disruption counts as an update-mode stream; last message per hour.

    Counts only grow, so an hour is published from the batch in which it
    first exceeds the threshold onwards, and its last message is the answer.
    """
    work = new_work_dir(spark, "hourly")
    files = (spark.readStream.schema(_FILE_SCHEMA)
             .parquet(stream_path(spark, table_path(base, "schedule_files"))))
    flights = raw_schedule_flights(files)
    hours = (flights.where(F.col("status").isin(*statuses))
             .select(F.hour(parse_text_time(F.col("scheduledArrivalGMT"))).alias("hour"))
             .where(F.col("hour").isNotNull()))
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("count"))
    over = counts.where(F.col("count") > threshold)
    run(start_batches(over, lambda b, i: write_batch(b, i, f"{work}/out"),
                      f"{work}/checkpoint", mode="update"))
    changelog = read_published(spark, f"{work}/out", "hour INT, count BIGINT, batch_id BIGINT")
    return last_message_per_key(changelog, "hour", ["count"])


def flight_delay_report_stream(spark: SparkSession, base: str) -> DataFrame:
    """The delay report run as a stream; returns the published messages decoded."""
    from aerostream.streaming.flights import delay_report_stream
    work = new_work_dir(spark, "delays")
    run(delay_report_stream(_records(spark, base, "flight_records"), f"{work}/out",
                            f"{work}/checkpoint"))
    messages = read_published(spark, f"{work}/out", "value STRING", fmt="text")
    schema = ", ".join(f"{c} STRING" for c in
                       ["flight", "aircraft", "airline", "origin", "status", "scheduledDepartureGMT",
                        "scheduledArrivalGMT", "arrivalGMT", "Delay"])
    return messages.select(F.from_json("value", schema).alias("m")).select("m.*")


def flight_weather_enrich_stream(spark: SparkSession, base: str) -> DataFrame:
    """The weather enrichment run as a stream-stream join into the 15-column sink."""
    from aerostream.schemas import ENRICHED_FLIGHT_DDL
    from aerostream.streaming.flights import lasting_parts, weather_enrich_stream
    work = new_work_dir(spark, "enrich")
    parts = lasting_parts(f"{work}/checkpoint", itinerary_table(spark, base), weather_table(spark, base))
    run(weather_enrich_stream(_records(spark, base, "itinerary_records"), _records(spark, base, "weather_records"),
                              f"{work}/out", f"{work}/checkpoint", parts=parts))
    return read_published(spark, f"{work}/out", ENRICHED_FLIGHT_DDL)


def word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running ASCII-split word counts as a changelog; the last message per word."""
    work = new_work_dir(spark, "words")
    run(sk.running_word_counts(_records(spark, base, "text_records"),
                               f"{work}/out", f"{work}/checkpoint", split_ascii))
    changelog = read_published(spark, f"{work}/out", "word STRING, count BIGINT, batch_id BIGINT")
    return last_message_per_key(changelog, "word", ["count"])


def word_count_unicode_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running Unicode-split word counts as a changelog; the last message per word."""
    work = new_work_dir(spark, "unicode-words")
    run(sk.running_word_counts(_records(spark, base, "text_records"),
                               f"{work}/out", f"{work}/checkpoint", split_unicode))
    changelog = read_published(spark, f"{work}/out", "word STRING, count BIGINT, batch_id BIGINT")
    return last_message_per_key(changelog, "word", ["count"])


def word_count_filtered_stream(spark: SparkSession, base: str, needle: str = "FILTER") -> DataFrame:
    """Running upper-cased word counts of the lines holding ``needle``, as a changelog."""
    work = new_work_dir(spark, "filtered-words")
    run(sk.running_word_counts(_records(spark, base, "text_records"), f"{work}/out",
                               f"{work}/checkpoint", split_ascii, fold=F.upper, needle=needle))
    changelog = read_published(spark, f"{work}/out", "word STRING, count BIGINT, batch_id BIGINT")
    return last_message_per_key(changelog, "word", ["count"])


def sum_length_by_prefix_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running prefix totals as a changelog; the last message per prefix."""
    work = new_work_dir(spark, "prefix-totals")
    run(sk.running_prefix_totals(_records(spark, base, "text_records"),
                                 f"{work}/out", f"{work}/checkpoint"))
    changelog = read_published(spark, f"{work}/out", "prefix STRING, total BIGINT, batch_id BIGINT")
    return last_message_per_key(changelog, "prefix", ["total"])


def typed_flight_table_stream(spark: SparkSession, base: str) -> DataFrame:
    """The flight topic landed as a typed table by a restartable stream."""
    from aerostream.streaming.flights import typed_flights_stream
    work = new_work_dir(spark, "typed-flights")
    run(typed_flights_stream(_records(spark, base, "flight_records"), f"{work}/out", f"{work}/checkpoint"))
    schema = ("partition INT, offset BIGINT, timestamp TIMESTAMP, flight STRING, aircraft STRING, "
              "airline STRING, origin STRING, status STRING, scheduledDepartureGMT BIGINT, "
              "scheduledArrivalGMT BIGINT, arrivalGMT BIGINT")
    return read_published(spark, f"{work}/out", schema)


def join_latest_per_key_staged(spark: SparkSession, base: str, grace: str = "24 hours") -> DataFrame:
    """Newest joined text per key, from pairs the incremental join staged to a table.

    The stream-stream join cannot feed an update-mode aggregate directly, so
    it appends its rows (pairs, and unmatched records once they can no longer
    match) to a staged table, and the newest pair per key is reduced from
    that table.
    """
    from aerostream.operators.joins import latest_pair_per_key
    staged = stream_join_late_data(spark, base, grace)
    return latest_pair_per_key(staged)
