"""Physical plans: JVM-only batch jobs, pushed-down predicates and pruned scans."""

import contextlib
import io

import pytest

from aerostream.plans import flights, keyed

BATCH_JOBS = [
    flights.flight_delay_report, flights.flight_schedule_normalize, flights.airport_board_delay_report,
    flights.flight_weather_enrich, flights.flight_weather_enrich_latest, flights.flight_hourly_disruptions,
    flights.running_alerts, flights.flight_delay_minutes, flights.late_flights_by_hour,
    flights.typed_flight_table, flights.itinerary_table, flights.weather_table,
    flights.schedule_file_flights, flights.board_arrivals,
    keyed.source_subscribe, keyed.source_assign_partition, keyed.json_decode_strict, keyed.message_encode,
    keyed.word_count, keyed.word_count_unicode, keyed.word_count_filtered, keyed.join_window_outer,
    keyed.join_latest_per_key, keyed.table_latest, keyed.compact_latest, keyed.population_latest,
    keyed.record_to_row, keyed.records_per_key, keyed.sink_keyed, keyed.route_even_odd,
    keyed.delivery_report, keyed.next_offsets, keyed.sum_length_by_prefix,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_run_without_python(spark, small, job):
    plan = _plan(job(spark, small))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_partition_predicate_reaches_the_scan(spark, small):
    plan = _plan(keyed.source_assign_partition(spark, small))
    assert "EqualTo(partition,0)" in plan and "EqualTo(topic,lines)" in plan


def test_word_count_reads_only_the_columns_it_needs(spark, small):
    plan = _plan(keyed.word_count(spark, small))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("key" not in s and "timestamp" not in s for s in schemas)


def test_delay_report_reads_only_value_and_position(spark, small):
    plan = _plan(flights.flight_delay_report(spark, small))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas == ["ReadSchema: struct<value:string,topic:string,partition:int,offset:bigint>"]


def test_outer_join_of_two_topics_is_planned_once(spark, small):
    plan = keyed.join_window_outer(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join FullOuter") == 1 and plan.count("Relation [") == 2
