"""Flight-operations jobs over topic dumps, stored boards and landing files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.functions.time import epoch_hour_of_day
from aerostream.operators import flights as fl
from aerostream.operators.joins import enrich_with_weather, latest_weather, weather_parts
from aerostream.operators.ordering import shuffle_rows
from aerostream.functions.codec import encode_object
from aerostream.schemas import EPOCH_FLIGHT_FIELDS
from aerostream.sources.boards import arrivals
from aerostream.sources.files import raw_schedule_flights, schedule_flights
from aerostream.sources.records import distinct_records, read_table
from aerostream.sources.typed import register, typed_flights, typed_itineraries, typed_weather

POSITION = ["partition", "offset"]
RECORD_POSITION = ["topic", "partition", "offset"]


# --- epoch flight feed -------------------------------------------------------

def typed_flight_table(spark: SparkSession, base: str) -> DataFrame:
    """The flight topic as a typed table, one row per distinct valid record."""
    records = read_table(spark, base, "flight_records")
    typed = distinct_records(typed_flights(records))
    return typed.select(*POSITION, "timestamp", *EPOCH_FLIGHT_FIELDS)


def flight_delay_report(spark: SparkSession, base: str,
                        late_seconds: int = fl.DEFAULT_LATE_SECONDS) -> DataFrame:
    """Late or cancelled flights of the feed as nine display strings.

    Decoding and the lateness test run per record before anything moves;
    only the reported flights are de-duplicated, so the one shuffle carries a
    small share of the feed.
    """
    records = read_table(spark, base, "flight_records")
    late = fl.filter_late_or_canceled(typed_flights(records, RECORD_POSITION), late_seconds)
    return fl.delay_report(distinct_records(late))


def late_flights_by_hour(spark: SparkSession, base: str,
                         late_seconds: int = fl.DEFAULT_LATE_SECONDS) -> DataFrame:
    """Late and cancelled flights per hour of day of scheduled arrival (UTC)."""
    records = read_table(spark, base, "flight_records")
    late = fl.filter_late_or_canceled(typed_flights(records, RECORD_POSITION), late_seconds)
    late = late.where(F.col("scheduledArrivalGMT").isNotNull()).select(
        *RECORD_POSITION, epoch_hour_of_day(F.col("scheduledArrivalGMT")).alias("hour"),
        (F.col("arrivalGMT") == fl.NO_ARRIVAL).alias("canceled"))
    distinct = distinct_records(late)
    return distinct.groupBy("hour").agg(
        F.count_if(~F.col("canceled")).alias("late"),
        F.count_if(F.col("canceled")).alias("canceled"))


# --- stored airport boards ---------------------------------------------------

def board_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """One row per arrival of the stored boards with its raw leaf values."""
    return arrivals(read_table(spark, base, "airport_boards"))


def flight_schedule_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Airport boards to epoch flights: the input of the delay report."""
    return fl.normalize_arrivals(board_arrivals(spark, base))


def airport_board_delay_report(spark: SparkSession, base: str,
                               late_seconds: int = fl.DEFAULT_LATE_SECONDS) -> DataFrame:
    """Boards straight to the late-or-cancelled report, keyed by board and position."""
    flights = fl.filter_late_or_canceled(flight_schedule_normalize(spark, base), late_seconds)
    return fl.delay_report(flights, keep=["board_id", "position"])


# --- itineraries and weather -------------------------------------------------

def itinerary_table(spark: SparkSession, base: str, name: str = "itineraries") -> DataFrame:
    """The itinerary topic as a typed table registered for SQL under ``name``.

    Positions are unique in this topic, so no de-duplication is needed.
    """
    return register(spark, typed_itineraries(read_table(spark, base, "itinerary_records")), name)


def weather_table(spark: SparkSession, base: str, name: str = "weather") -> DataFrame:
    """The weather topic as a typed table registered for SQL under ``name``."""
    return register(spark, typed_weather(read_table(spark, base, "weather_records")), name)


def flight_weather_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every itinerary paired with every weather report of its weather id."""
    itineraries, weather = itinerary_table(spark, base), weather_table(spark, base)
    return enrich_with_weather(itineraries, weather, parts=weather_parts(itineraries, weather))


def flight_weather_enrich_latest(spark: SparkSession, base: str) -> DataFrame:
    """Every itinerary paired with only the newest report of its weather id."""
    itineraries, newest = itinerary_table(spark, base), latest_weather(weather_table(spark, base))
    return enrich_with_weather(itineraries, newest, keep=POSITION, parts=weather_parts(itineraries))


# --- landing files of text-time flights --------------------------------------

def schedule_file_flights(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per array element of every landing file."""
    return schedule_flights(read_table(spark, base, "schedule_files"))


def flight_hourly_disruptions(spark: SparkSession, base: str,
                              statuses: tuple[str, ...] = ("Late", "Canceled"),
                              threshold: int = fl.DEFAULT_THRESHOLD) -> DataFrame:
    """Hours of day with more than ``threshold`` late or cancelled flights."""
    flights = schedule_file_flights(spark, base)
    hours = flights.where(F.col("status").isin(*statuses)).select(
        F.hour("scheduledArrivalGMT").alias("hour")).where(F.col("hour").isNotNull())
    return fl.hours_over_threshold(hours, threshold)


def _arrival_alerts(flights: DataFrame, threshold: int) -> DataFrame:
    counts = (flights.groupBy(F.hour("arrivalGMT").alias("hour"))
              .agg(F.count(F.lit(1)).alias("after")))
    return fl.expand_alerts(counts.withColumn("before", F.lit(0).cast("bigint")), threshold)


def running_alerts(spark: SparkSession, base: str,
                   threshold: int = fl.DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts of the per-hour arrival counters after all files have been read."""
    flights = schedule_file_flights(spark, base).where(F.col("arrivalGMT").isNotNull())
    return _arrival_alerts(flights, threshold)


def running_alerts_delayed(spark: SparkSession, base: str,
                           threshold: int = fl.DEFAULT_THRESHOLD) -> DataFrame:
    """As :func:`running_alerts`, counting only flights with a positive delay."""
    flights = schedule_file_flights(spark, base)
    delay = fl.delay_minutes(F.col("arrivalGMT"), F.col("scheduledArrivalGMT"))
    return _arrival_alerts(flights.where(delay > 0), threshold)


def flight_delay_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Delay in minutes per flight and the rule setting ``delay_minute`` when positive."""
    flights = schedule_file_flights(spark, base)
    with_delay = flights.select(
        "file_id", "position", "flight", "status",
        fl.delay_minutes(F.col("arrivalGMT"), F.col("scheduledArrivalGMT")).alias("delay"))
    return fl.apply_rule(with_delay, F.col("delay") > 0, {"delay_minute": F.col("delay")})


def publish_schedule_flights(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Flights of the landing files as JSON messages in a seeded shuffled order."""
    raw = raw_schedule_flights(read_table(spark, base, "schedule_files"))
    messages = raw.select(encode_object({n: F.col(n) for n in EPOCH_FLIGHT_FIELDS}).alias("value"))
    return shuffle_rows(messages, seed)



# --- quarantined input -------------------------------------------------------

def flight_records_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Flight records that cannot be typed (not a JSON object or a bad time), once each."""
    from aerostream.sources.typed import flight_quarantine
    records = read_table(spark, base, "flight_records")
    bad = flight_quarantine(records, [*RECORD_POSITION, "timestamp"])
    return distinct_records(bad).select(*POSITION, "timestamp", "value")


def airport_boards_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Boards whose stored document does not parse."""
    from aerostream.sources.boards import board_quarantine
    return board_quarantine(read_table(spark, base, "airport_boards"))


def itinerary_weather_quarantine(spark: SparkSession, base: str,
                                 tables: Sequence[str] = ("itinerary_records", "weather_records")) -> DataFrame:
    """Itinerary and weather records the enrichment sets aside, with the reason.

    ``not an object`` for values that are not JSON objects (null, malformed,
    truncated); ``invalid field`` for objects with a field that fails its
    declared type (such as a weather id of ``''`` or ``'n/a'``).
    """
    from aerostream.functions.codec import decode_object
    from aerostream.schemas import ITINERARY_TYPES, WEATHER_TYPES
    parts = []
    for table, decode, names in (("itinerary_records", typed_itineraries, list(ITINERARY_TYPES)),
                                 ("weather_records", typed_weather, list(WEATHER_TYPES))):
        if table not in tables:
            continue
        records = read_table(spark, base, table)
        not_object = records.where(decode_object(F.col("value"), names).isNull()).select(
            "topic", "partition", "offset", F.lit("not an object").alias("reason"))
        invalid = decode(records, ["topic", "partition", "offset"]).where(~F.col("valid")).select(
            "topic", "partition", "offset", F.lit("invalid field").alias("reason"))
        parts += [not_object, invalid]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
