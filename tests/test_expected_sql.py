import os

import pytest

from aerostream.plans import flights, keyed, punctuality, streams, topics
from aerostream.plans.expected_sql import load

from sql_compare import compare, duckdb_over

# Job -> statement that states its expected result.
CASES = [
    (flights.flight_delay_report, "flight_delay_report"),
    (flights.flight_schedule_normalize, "flight_schedule_normalize"),
    (flights.airport_board_delay_report, "airport_board_delay_report"),
    (flights.flight_weather_enrich, "flight_weather_enrich"),
    (flights.flight_weather_enrich_latest, "flight_weather_enrich_latest"),
    (flights.flight_hourly_disruptions, "flight_hourly_disruptions"),
    (flights.running_alerts, "running_alerts"),
    (flights.running_alerts_delayed, "running_alerts_delayed"),
    (flights.flight_delay_minutes, "flight_delay_minutes"),
    (flights.late_flights_by_hour, "late_flights_by_hour"),
    (flights.typed_flight_table, "typed_flight_records"),
    (flights.itinerary_table, "itinerary_table"),
    (flights.weather_table, "weather_table"),
    (flights.schedule_file_flights, "schedule_file_flights"),
    (flights.board_arrivals, "board_arrivals"),
    (keyed.source_subscribe, "source_subscribe"),
    (keyed.source_assign_partition, "source_assign_partition"),
    (keyed.json_decode_strict, "json_decode_strict"),
    (keyed.word_count, "word_count"),
    (keyed.word_count_unicode, "word_count_unicode"),
    (keyed.word_count_filtered, "word_count_filtered"),
    (keyed.join_window_outer, "join_window_outer"),
    (keyed.join_latest_per_key, "join_latest_per_key"),
    (keyed.table_latest, "table_latest"),
    (keyed.changelog_latest, "changelog_latest"),
    (keyed.compact_latest, "compact_latest"),
    (keyed.population_latest, "population_latest"),
    (keyed.record_to_row, "record_to_row"),
    (keyed.records_per_key, "records_per_key"),
    (keyed.route_even_odd, "route_even_odd"),
    (keyed.delivery_report, "delivery_report"),
    (keyed.next_offsets, "next_offsets"),
    (keyed.sum_length_by_prefix, "sum_length_by_prefix"),
    (keyed.population_quarantine, "population_quarantine"),
    (flights.flight_records_quarantine, "flight_records_quarantine"),
    (flights.airport_boards_quarantine, "airport_boards_quarantine"),
    (flights.itinerary_weather_quarantine, "itinerary_weather_quarantine"),
    (punctuality.current_flights, "current_flights"),
    (punctuality.airline_punctuality, "airline_punctuality"),
    (punctuality.airport_delay_bursts, "airport_delay_bursts"),
    (punctuality.weather_delay_windows, "weather_delay_windows"),
    (punctuality.missed_connections, "missed_connections"),
    (topics.replayed_topics, "replayed_topics"),
    (topics.topic_lateness, "topic_lateness"),
    (punctuality.flight_day_releases, "flight_day_releases"),
]

STREAM_CASES = [
    (streams.stream_running_alerts, "running_alerts"),
    (streams.stream_running_alerts_delayed, "running_alerts_delayed"),
    (streams.source_resume, "source_subscribe"),
    (streams.stream_update_counts, "records_per_key"),
    (streams.stream_state_query, "word_count"),
    (streams.sink_changelog, "changelog_latest"),
    (streams.keyed_sessions, "keyed_sessions"),
    (streams.stream_state_changes, "stream_state_changes"),
    (streams.sink_atomic_batch, "atomic_message_set"),
    (streams.compact_latest_stream, "compact_latest"),
    (streams.flight_hourly_disruptions_stream, "flight_hourly_disruptions"),
    (streams.flight_delay_report_stream, "flight_delay_report"),
    (streams.flight_weather_enrich_stream, "flight_weather_enrich"),
    (streams.word_count_stream, "word_count"),
    (streams.stream_join_late_data, "late_data_join"),
    (streams.join_latest_per_key_staged, "join_latest_per_key"),
    (streams.word_count_unicode_stream, "word_count_unicode"),
    (streams.word_count_filtered_stream, "word_count_filtered"),
    (streams.sum_length_by_prefix_stream, "sum_length_by_prefix"),
    (streams.typed_flight_table_stream, "typed_flight_records"),
]


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duckdb_over(f) for f in _folders(data_root)}


ZONE_SENSITIVE = [(flights.flight_delay_report, "flight_delay_report"),
                  (flights.late_flights_by_hour, "late_flights_by_hour"),
                  (flights.flight_hourly_disruptions, "flight_hourly_disruptions"),
                  (flights.flight_delay_minutes, "flight_delay_minutes"),
                  (keyed.join_window_outer, "join_window_outer")]


ODD_STREAMS = [(streams.keyed_sessions, "keyed_sessions"), (streams.stream_state_changes, "stream_state_changes"),
               (streams.source_resume, "source_subscribe"), (streams.sink_changelog, "changelog_latest"),
               (streams.word_count_stream, "word_count")]


@pytest.mark.parametrize("job,sql", ODD_STREAMS, ids=[c[0].__name__ for c in ODD_STREAMS])
def test_stream_jobs_on_odd_tables(spark, connections, job, sql):
    odd = [f for f in connections if f.endswith("odd")]
    if not odd:
        pytest.skip("no odd tables")
    compare(job(spark, odd[0]), connections[odd[0]], load(sql))
