"""Named jobs and how their results are published.

``run_job`` reads the tables of a folder, runs one job and writes its result
to an output folder with the sink that fits it: JSON messages for reports,
a folder per output partition for routed records, lz4 parquet for a
compacted log, and plain parquet otherwise.  Records that cannot be decoded
are written next to the result under ``_quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.plans import flights, keyed, punctuality, streams, topics
from aerostream.schemas import ENRICHED_FLIGHT_DDL, WEATHER_WINDOW_DDL
from aerostream.sinks import writers
from aerostream.sources.boards import board_quarantine
from aerostream.sources.records import read_table
from aerostream.sources.typed import flight_quarantine

JOBS = {
    "flight_delay_report": flights.flight_delay_report,
    "flight_schedule_normalize": flights.flight_schedule_normalize,
    "airport_board_delay_report": flights.airport_board_delay_report,
    "flight_weather_enrich": flights.flight_weather_enrich,
    "flight_weather_enrich_latest": flights.flight_weather_enrich_latest,
    "flight_hourly_disruptions": flights.flight_hourly_disruptions,
    "flight_delay_minutes": flights.flight_delay_minutes,
    "late_flights_by_hour": flights.late_flights_by_hour,
    "running_alerts": streams.stream_running_alerts,
    "running_alerts_delayed": streams.stream_running_alerts_delayed,
    "typed_flights": flights.typed_flight_table,
    "typed_itineraries": flights.itinerary_table,
    "typed_weather": flights.weather_table,
    "schedule_file_flights": flights.schedule_file_flights,
    "board_arrivals": flights.board_arrivals,
    "publish_schedule_flights": flights.publish_schedule_flights,
    "subscribe": keyed.source_subscribe,
    "assign_partition": keyed.source_assign_partition,
    "decode_messages": keyed.json_decode_strict,
    "decode_messages_strict": keyed.json_decode_strict_or_fail,
    "typed_flights_stream": streams.typed_flight_table_stream,
    "encode_messages": keyed.message_encode,
    "word_count": keyed.word_count,
    "word_count_unicode": keyed.word_count_unicode,
    "word_count_filtered": keyed.word_count_filtered,
    "join_window_outer": keyed.join_window_outer,
    "join_latest_per_key": keyed.join_latest_per_key,
    "table_latest": keyed.table_latest,
    "changelog_latest": keyed.changelog_latest,
    "compact_latest": keyed.compact_latest,
    "population_latest": keyed.population_latest,
    "population_rows": keyed.record_to_row,
    "records_per_key": keyed.records_per_key,
    "keyed_partitions": keyed.sink_keyed,
    "route_even_odd": keyed.route_even_odd,
    "delivery_report": keyed.delivery_report,
    "next_offsets": keyed.next_offsets,
    "shuffle_rows": keyed.shuffle_rows,
    "sum_length_by_prefix": keyed.sum_length_by_prefix,
    "resume_copy": streams.source_resume,
    "word_count_per_batch": streams.word_count_exactly_once,
    "running_key_counts": streams.stream_update_counts,
    "word_count_state": streams.stream_state_query,
    "keyed_sessions": streams.keyed_sessions,
    "state_changes": streams.stream_state_changes,
    "changelog": streams.sink_changelog,
    "compact_latest_stream": streams.compact_latest_stream,
    "atomic_publish": streams.sink_atomic_batch,
    "foreach_delivery": streams.sink_foreach,
    "late_data_join": streams.stream_join_late_data,
    "join_latest_staged": streams.join_latest_per_key_staged,
    "hourly_disruptions_stream": streams.flight_hourly_disruptions_stream,
    "delay_report_stream": streams.flight_delay_report_stream,
    "weather_enrich_stream": streams.flight_weather_enrich_stream,
    "word_count_stream": streams.word_count_stream,
    "word_count_unicode_stream": streams.word_count_unicode_stream,
    "word_count_filtered_stream": streams.word_count_filtered_stream,
    "prefix_totals_stream": streams.sum_length_by_prefix_stream,
    "flight_quarantine": flights.flight_records_quarantine,
    "board_quarantine": flights.airport_boards_quarantine,
    "population_quarantine": keyed.population_quarantine,
    "itinerary_weather_quarantine": flights.itinerary_weather_quarantine,
    "current_flights": punctuality.current_flights,
    "flight_day_releases": punctuality.flight_day_releases,
    "airline_punctuality": punctuality.airline_punctuality,
    "airport_delay_bursts": punctuality.airport_delay_bursts,
    "weather_delay_windows": punctuality.weather_delay_windows,
    "missed_connections": punctuality.missed_connections,
    "replayed_topics": topics.replayed_topics,
    "topic_lateness": topics.topic_lateness,
}

# Jobs whose rows go out as one JSON message each.
MESSAGE_JOBS = {"flight_delay_report", "flight_schedule_normalize", "airport_board_delay_report",
                "airport_delay_bursts"}


def _quarantine(spark: SparkSession, tables: str, name: str) -> DataFrame | None:
    if name in ("flight_delay_report", "typed_flights"):
        return flight_quarantine(read_table(spark, tables, "flight_records"))
    if name in ("flight_schedule_normalize", "airport_board_delay_report", "board_arrivals"):
        return board_quarantine(read_table(spark, tables, "airport_boards"))
    if name == "population_rows":
        return keyed.population_quarantine(spark, tables)
    if name in ("flight_weather_enrich", "flight_weather_enrich_latest"):
        return flights.itinerary_weather_quarantine(spark, tables)
    if name in ("typed_itineraries", "typed_weather"):
        return flights.itinerary_weather_quarantine(spark, tables, [f"{'itinerary' if name == 'typed_itineraries' else 'weather'}_records"])
    if name == "current_flights":
        return punctuality.unreadable_reports(spark, tables)
    if name == "decode_messages":
        return keyed.json_decode_strict(spark, tables).where(F.col("status") == "error")
    return None


def publish(name: str, result: DataFrame, output: str, brokers: str | None = None) -> None:
    """Write a job's result with the sink that fits the job.

    Replayed topics go to ``brokers`` where given, else to the output folder.
    """
    if name == "replayed_topics" and brokers:
        writers.write_kafka(writers.replay_messages(result), brokers, None)
    elif name == "replayed_topics":
        writers.in_log_order(result).write.mode("overwrite").parquet(output)
    elif name == "weather_delay_windows":
        writers.conform_by_position(result, WEATHER_WINDOW_DDL).write.mode("overwrite").parquet(output)
    elif name in MESSAGE_JOBS:
        writers.write_messages(writers.json_messages(result), output, mode="overwrite")
    elif name in ("running_alerts", "running_alerts_delayed"):
        writers.write_messages(result.select(F.col("message").alias("value")), output, mode="overwrite")
    elif name == "publish_schedule_flights":
        result.orderBy("position").select("value").write.mode("overwrite").text(output)
    elif name == "flight_weather_enrich":
        writers.conform_by_position(result, ENRICHED_FLIGHT_DDL).write.mode("overwrite").parquet(output)
    elif name in ("compact_latest", "compact_latest_stream"):
        writers.write_compressed(result, output, "lz4_raw")
    elif name == "keyed_partitions":
        writers.write_keyed(result, output, "out_partition", mode="overwrite")
    elif name == "route_even_odd":
        writers.write_keyed(result, output, "route", mode="overwrite")
    else:
        result.write.mode("overwrite").parquet(output)


def run_job(spark: SparkSession, name: str, tables: str, output: str, previous: str | None = None,
            brokers: str | None = None) -> None:
    """Run job ``name`` over the tables folder and publish it under ``output``.

    ``previous`` is the output of an earlier run of ``current_flights`` that
    new reports are merged into; the merged table needs a folder of its own.
    """
    if previous and name != "current_flights":
        raise ValueError(f"{name} does not merge into an earlier result")
    if previous and previous.rstrip("/") == output.rstrip("/"):
        raise ValueError("the merged table cannot replace the one it reads")
    result = punctuality.merged_flights(spark, tables, previous) if previous else JOBS[name](spark, tables)
    publish(name, result, output, brokers)
    bad = _quarantine(spark, tables, name)
    if bad is not None:
        bad.write.mode("overwrite").parquet(f"{output.rstrip('/')}/_quarantine")
