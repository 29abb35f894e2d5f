"""Flight rules as DataFrame steps.

The ``...GMT`` fields of epoch flights hold destination-local wall time: the
destination's UTC offset is added when boards are normalised, and the report
prints the result as if it were UTC.  The delay prints modulo one day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostream.functions.time import format_duration_of_day, format_epoch
from aerostream.schemas import EPOCH_FLIGHT_TEXT, EPOCH_FLIGHT_TIMES

NO_ARRIVAL = -1
CANCELED = "CANCELED"
DEFAULT_LATE_SECONDS = 600
DEFAULT_THRESHOLD = 5
ALERT_FORMAT = "Alert: %d flights delayed in hour %d"


def effective_arrival(state: Column, real: Column, estimated: Column, offset: Column) -> Column:
    """Arrival chosen by flight state, shifted by the destination offset.

    ``canceled`` has none, ``landed`` uses the real arrival, any other state
    (null included) the estimate.  A missing or zero arrival gives ``-1``
    with no offset added.
    """
    chosen = (F.when(state == "canceled", F.lit(None).cast("bigint"))
              .when(state == "landed", real)
              .otherwise(estimated))
    usable = F.nullif(chosen, F.lit(0))
    return F.when(usable.isNull(), F.lit(NO_ARRIVAL).cast("bigint")).otherwise(usable + offset)


def normalize_arrivals(arrivals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw arrival leaves to epoch flights with the destination offset added."""
    o = F.col("tz_offset")
    return arrivals.select(
        "board_id", "position", *keep,
        F.col("flight_number").alias("flight"),
        F.col("aircraft_model").alias("aircraft"),
        F.col("airline_short").alias("airline"),
        F.col("origin_name").alias("origin"),
        F.col("status_text").alias("status"),
        (F.col("scheduled_departure") + o).alias("scheduledDepartureGMT"),
        (F.col("scheduled_arrival") + o).alias("scheduledArrivalGMT"),
        effective_arrival(F.col("generic_status"), F.col("real_arrival"),
                          F.col("estimated_arrival"), o).alias("arrivalGMT"),
    )


def is_late_or_canceled(arrival: Column, scheduled: Column,
                        late_seconds: int = DEFAULT_LATE_SECONDS) -> Column:
    """``arrival = -1`` or ``arrival - scheduled > late_seconds``; null is false."""
    return F.coalesce((arrival == NO_ARRIVAL) | (arrival - scheduled > late_seconds), F.lit(False))


def filter_late_or_canceled(flights: DataFrame, late_seconds: int = DEFAULT_LATE_SECONDS) -> DataFrame:
    """Keep cancelled flights and flights more than ``late_seconds`` late.

    Exactly ``late_seconds`` is not late; ``status`` is not consulted.
    """
    return flights.where(is_late_or_canceled(F.col("arrivalGMT"), F.col("scheduledArrivalGMT"),
                                             late_seconds))


def delay_report(flights: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nine display strings per flight: five texts, three times and ``Delay``.

    With no arrival (``-1``) both ``arrivalGMT`` and ``Delay`` read
    ``CANCELED``; otherwise ``Delay`` is the lateness modulo one day.
    """
    arrival, scheduled = F.col("arrivalGMT"), F.col("scheduledArrivalGMT")
    canceled = arrival == NO_ARRIVAL
    return flights.select(
        *(keep or []),
        *EPOCH_FLIGHT_TEXT,
        format_epoch(F.col("scheduledDepartureGMT")).alias("scheduledDepartureGMT"),
        format_epoch(scheduled).alias("scheduledArrivalGMT"),
        F.when(canceled, F.lit(CANCELED)).otherwise(format_epoch(arrival)).alias("arrivalGMT"),
        F.when(canceled, F.lit(CANCELED))
         .otherwise(format_duration_of_day(arrival - scheduled)).alias("Delay"),
    )


def apply_rule(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """When ``condition`` holds set each assigned column, else leave it (or null)."""
    out = df
    for name, value in assignments.items():
        previous = F.col(name) if name in df.columns else F.lit(None).cast("double")
        out = out.withColumn(name, F.when(condition, value).otherwise(previous))
    return out


def delay_minutes(arrival_ntz: Column, scheduled_ntz: Column) -> Column:
    """Arrival minus scheduled arrival in minutes, fractions kept."""
    from aerostream.functions.time import ntz_seconds
    return ((ntz_seconds(arrival_ntz) - ntz_seconds(scheduled_ntz)) / 60.0).cast("double")


def hours_over_threshold(hours: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Count rows per ``hour`` and keep hours whose count exceeds ``threshold``.

    The count is a partial aggregate: each task pre-counts its own rows, so
    even a single hot hour moves only one row per task through the shuffle.
    """
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") > threshold)


def expand_alerts(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                  chunk: int = 1 << 20, partitions: int | None = None) -> DataFrame:
    """One alert row per count value beyond ``threshold``.

    ``counts`` holds ``hour``, ``before`` (the counter before) and ``after``
    (the counter after).  Each hour yields rows for counts
    ``max(before, threshold) + 1 .. after``.  The range is cut into chunks of
    at most ``chunk`` values that are spread over tasks before they are
    expanded, so a busy hour never lands in one task.
    """
    lo = F.greatest(F.col("before"), F.lit(threshold)) + 1
    ranged = counts.select("hour", lo.alias("lo"), F.col("after").alias("hi")).where(F.col("hi") >= F.col("lo"))
    starts = ranged.select("hour", "hi", F.explode(
        F.sequence(F.col("lo"), F.col("hi"), F.lit(chunk).cast("bigint"))).alias("start"))
    if partitions:
        starts = starts.repartition(partitions, "hour", "start")
    else:
        starts = starts.repartition("hour", "start")
    values = starts.select("hour", F.explode(F.sequence(
        F.col("start"), F.least(F.col("start") + (chunk - 1), F.col("hi")))).alias("count"))
    return values.select(F.col("hour").cast("int").alias("hour"),
                         F.col("count").cast("bigint").alias("count"),
                         F.format_string(ALERT_FORMAT, F.col("count"), F.col("hour")).alias("message"))
