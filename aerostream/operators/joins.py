"""Joins: flights with weather, and the time-bounded full outer join.

The time-bounded join never compares all records of a key with each other.
Each side is cut into time buckets (longer than the join window), the left
side is copied into every bucket its window touches (one or two), and the
equi-join runs on (key, bucket).  A hot key is thus spread over its buckets,
and the band condition only checks records that are close in time.  A burst,
which is a bucket holding more rows than a task should, is cut further: see
:mod:`aerostream.operators.skew`.

A record without a partner comes out of each of its copies.  Outside bursts
only left records have copies, and a window over a left record's rows tells
whether any of them met a partner.  For bursts the answer is known before the
join, from the first and last time of the other side per key and slot of time
as long as the join window: few rows, however many records the burst has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostream.functions.text import format_pair
from aerostream.operators.skew import LEAST_ROWS, dealt, heavy_keys, part_table, salted_join

ENRICH_ITINERARY = ["flightNumber", "airline", "departureCity", "departureAirport",
                    "arrivalCity", "arrivalAirport"]
ENRICH_WEATHER = ["temperature", "humidity", "visibility", "windSpeed", "windDegree"]

MICROS = 1_000_000


def enrich_with_weather(itineraries: DataFrame, weather: DataFrame, keep: list[str] | None = None,
                        parts: DataFrame | None = None) -> DataFrame:
    """Pair every itinerary with every weather report of its weather id.

    Null and unmatched ids give nothing.  ``parts`` names the weather ids that
    too many rows share for one task and into how many parts each is cut (see
    :func:`weather_parts`).  Adaptive execution may still broadcast the weather
    side once it has measured it below the broadcast threshold.
    """
    i = itineraries.where(F.col("weatherId").isNotNull())
    w = weather.where(F.col("id").isNotNull())
    w = w.select(*[F.col(c).alias(f"w_{c}") for c in w.columns])
    if parts is None:
        joined = i.join(w, F.col("weatherId") == F.col("w_id"), "inner")
    else:
        joined = salted_join(i, w, "weatherId", "w_id", [F.col("partition"), F.col("offset")],
                             [F.col("w_partition"), F.col("w_offset")], parts)
    return joined.select(
        *[F.col(c) for c in (keep or [])],
        *[F.col(c) for c in ENRICH_ITINERARY],
        F.col("departureDateTime").alias("departureTime"),
        F.col("statusNewArrivalTime"), F.col("statusDescription"),
        F.col("w_main").alias("mainWeather"),
        *[F.col(f"w_{c}").alias(c) for c in ENRICH_WEATHER],
    )


def weather_parts(itineraries: DataFrame, weather: DataFrame | None = None, least: int = LEAST_ROWS) -> DataFrame | None:
    """The weather ids that need cutting, or None where no id is that frequent.

    Without ``weather``, its ids are taken to be unique.
    """
    left = heavy_keys(itineraries, "weatherId", least=least)
    right = heavy_keys(weather, "id", least=least) if weather is not None else {}
    return part_table(itineraries.sparkSession, left, right, "int") if left or right else None


def latest_weather(weather: DataFrame) -> DataFrame:
    """The newest report per weather id (highest offset); null ids ignored."""
    cols = [c for c in weather.columns if c != "id"]
    newest = F.max_by(F.struct(*cols), F.struct("offset", "partition"))
    latest = weather.where(F.col("id").isNotNull()).groupBy("id").agg(newest.alias("_w"))
    return latest.select("id", *[F.col(f"_w.{c}").alias(c) for c in cols])


def _side(records: DataFrame, prefix: str) -> DataFrame:
    return records.select(
        F.col("key").alias("key"),
        F.col("partition").alias(f"{prefix}_partition"),
        F.col("offset").alias(f"{prefix}_offset"),
        F.col("value").alias(f"{prefix}_value"),
        F.col("timestamp").alias(f"{prefix}_ts"),
        F.unix_micros("timestamp").alias(f"{prefix}_us"),
    )


def _times_around(rows: DataFrame, key: str, time: str, window: int) -> DataFrame:
    """Per key and slot of ``window``: whether the slot has a record, the last time before it and the first one after."""
    slots = rows.groupBy(F.col(key).alias("near_key"), F.floor(F.col(time) / window).alias("slot")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"))
    seen = slots.select("near_key", "slot", "first", "last", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("step"))
    return seen.groupBy("near_key", (F.col("slot") + F.col("step")).alias("near_slot")).agg(
        F.max(F.col("step") == 0).alias("within"), F.max(F.when(F.col("step") == 1, F.col("last"))).alias("before"),
        F.min(F.when(F.col("step") == -1, F.col("first"))).alias("after"))


def _with_partner(rows: DataFrame, key: str, time: str, near: DataFrame, w: int, slot: int, name: str) -> DataFrame:
    """Add ``name``: whether a record of ``near`` has the row's key and lies within ``w`` microseconds."""
    found = rows.join(F.broadcast(near), (F.col(key) == F.col("near_key"))
                      & (F.floor(F.col(time) / slot) == F.col("near_slot")), "left")
    met = F.col("within") | (F.col("before") >= F.col(time) - w) | (F.col("after") <= F.col(time) + w)
    return found.withColumn(name, F.coalesce(met, F.lit(False))).drop(*near.columns)


def _bucketed_full_join(left: DataFrame, right: DataFrame, within_seconds: float, bucket_seconds: float,
                        least: int) -> DataFrame:
    w = int(round(within_seconds * MICROS))
    slot = max(w, 1)
    b = min(max(int(round(bucket_seconds * MICROS)), 2 * slot), 64 * slot)
    l = _side(left.where(F.col("key").isNotNull()), "left").withColumnRenamed("key", "left_key")
    r = _side(right.where(F.col("key").isNotNull()), "right").withColumnRenamed("key", "right_key")
    low, high = (F.floor((F.col("left_us") + d) / b) for d in (-w, w))

    def copies(rows: DataFrame) -> DataFrame:
        """A left record in every bucket its window touches; a right record sits in the one bucket of its own time."""
        return rows.withColumn("_low", low).withColumn("_lb", F.explode(F.sequence("_low", high))).withColumn(
            "_lcell", F.xxhash64("left_key", "_lb"))

    r = r.withColumn("_rb", F.floor(F.col("right_us") / b)).withColumn("_rcell", F.xxhash64("right_key", "_rb"))
    same = ((F.col("left_key") == F.col("right_key")) & (F.col("_lb") == F.col("_rb"))
            & F.col("right_us").between(F.col("left_us") - w, F.col("left_us") + w))
    bursts = heavy_keys(copies(l), "_lcell", least=least), heavy_keys(r, "_rcell", least=least)
    if not any(bursts):
        return copies(l).withColumn("_left_met", F.lit(False)).join(r.withColumn("_right_met", F.lit(False)), same, "full_outer")

    parts = part_table(l.sparkSession, *bursts, "bigint")

    def in_bursts(rows: DataFrame, cell: str, side: str) -> DataFrame:
        return rows.join(F.broadcast(parts.where(F.col(f"{side}_parts") > 1)), F.col(cell) == F.col("heavy"), "left_semi")

    near_left = _times_around(in_bursts(copies(l), "_lcell", "left"), "left_key", "left_us", slot)
    near_right = _times_around(in_bursts(r, "_rcell", "right"), "right_key", "right_us", slot)
    l = copies(_with_partner(l, "left_key", "left_us", near_right, w, slot, "_left_met"))
    r = _with_partner(r, "right_key", "right_us", near_left, w, slot, "_right_met")
    # Only records that have a partner in a burst are copied for the other side's parts.
    l = dealt(l, "_lcell", [F.col("left_partition"), F.col("left_offset")], parts, "left", F.col("_left_met"))
    r = dealt(r, "_rcell", [F.col("right_partition"), F.col("right_offset")], parts, "right", F.col("_right_met"))
    l = l.withColumnsRenamed({"left_part": "_l1", "right_part": "_r1"})
    r = r.withColumnsRenamed({"left_part": "_l2", "right_part": "_r2"})
    return l.join(r, same & (F.col("_l1") == F.col("_l2")) & (F.col("_r1") == F.col("_r2")), "full_outer")


LEFT_COLS = ["left_partition", "left_offset", "left_value", "left_ts"]
RIGHT_COLS = ["right_partition", "right_offset", "right_value", "right_ts"]


def window_outer_join(left: DataFrame, right: DataFrame, within_seconds: float = 5.0,
                      bucket_seconds: float = 60.0, least: int = LEAST_ROWS) -> DataFrame:
    """Full outer time-bounded join on key.

    Returns matched pairs plus every left and every right record without a
    partner, one row each, with columns ``key``, ``left_*`` and ``right_*``
    (partition, offset, value, ts) and the joined text ``value``.  Bounds are
    inclusive at microsecond precision; null keys never match.  A bucket of a
    key with more than ``least`` rows is cut once it exceeds one task's share.

    Both sides' keys and times are read once beforehand to find bursts.
    """
    joined = _bucketed_full_join(left, right, within_seconds, bucket_seconds, least)
    has_left, has_right = F.col("left_offset").isNotNull(), F.col("right_offset").isNotNull()
    # Copies of a record that is known to have a partner elsewhere say nothing.
    joined = joined.where((has_left & has_right) | (has_left & ~F.col("_left_met")) | (has_right & ~F.col("_right_met")))
    # Rows that stand whatever else the left record met are kept apart by the right record's position.
    settled = F.when(~has_left | F.col("_left_met"), F.struct("right_partition", "right_offset"))
    copies = Window.partitionBy("left_key", "left_partition", "left_offset", settled)
    rows = (joined.withColumn("_met", F.max(has_right).over(copies))
            .where(has_right | (~F.col("_met") & (F.col("_lb") == F.col("_low"))))
            .select(F.coalesce("left_key", "right_key").alias("key"), *LEFT_COLS, *RIGHT_COLS))
    return rows.withColumn("value", format_pair(F.col("left_value"), F.col("right_value")))


def latest_pair_per_key(joined: DataFrame) -> DataFrame:
    """Per key, the text of the newest pair.

    Newest by the later of its two times, ties broken by the larger left
    offset and then the larger right offset; a missing side ranks lowest.
    """
    order = F.struct(F.greatest("left_ts", "right_ts").alias("t"),
                     F.coalesce("left_offset", F.lit(-1)).alias("lo"),
                     F.coalesce("right_offset", F.lit(-1)).alias("ro"))
    return joined.groupBy("key").agg(F.max_by("value", order).alias("value"))
