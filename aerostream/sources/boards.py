"""Stored airport arrival boards.

A board is one fetch of an airport's arrivals, stored as a JSON document.
Arrivals sit at ``airport.pluginData.schedule.arrivals.data[].flight``; only the
leaves that the flight jobs use are read from the parsed document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostream.functions.codec import decode_document


ARRIVALS = "$.airport.pluginData.schedule.arrivals.data"

# Output column -> path under each arrival's ``flight``.
ARRIVAL_LEAVES = {
    "flight_number": "identification.number.default",
    "aircraft_model": "aircraft.model.text",
    "airline_short": "airline.short",
    "origin_name": "airport.origin.name",
    "status_text": "status.text",
    "generic_status": "status.generic.status.text",
    "scheduled_departure": "time.scheduled.departure",
    "scheduled_arrival": "time.scheduled.arrival",
    "real_arrival": "time.real.arrival",
    "estimated_arrival": "time.estimated.arrival",
    "tz_offset": "airport.destination.timezone.offset",
}
WHOLE_NUMBERS = {"scheduled_departure", "scheduled_arrival", "real_arrival", "estimated_arrival", "tz_offset"}


def board_quarantine(boards: DataFrame) -> DataFrame:
    """Boards whose document is not one JSON object, with their ``board_id``."""
    return boards.where(decode_document(F.col("payload")).isNull()).select("board_id").dropDuplicates(["board_id"])


def arrivals(boards: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per arrival element with its raw leaf values and the board columns ``keep``.

    A value of an unexpected kind, such as a text where an object belongs,
    costs only the fields below it.  Repeated loads of a board are whole copies, so duplicates are dropped
    after the document has been reduced to the eleven leaves: the shuffle
    carries a few columns, not whole documents, and equal rows are found by a
    hash aggregate.
    """
    elements = F.try_variant_get(decode_document(F.col("payload")), ARRIVALS, "array<variant>")
    exploded = boards.select("board_id", *keep, F.posexplode(elements).alias("position", "element"))
    cols = []
    for name, path in ARRIVAL_LEAVES.items():
        c = F.try_variant_get("element", f"$.flight.{path}", "string")
        if name in WHOLE_NUMBERS:
            c = c.try_cast("decimal(38, 6)").try_cast("bigint")
        cols.append(c.alias(name))
    rows = exploded.select("board_id", F.col("position").cast("int").alias("position"), *keep, *cols)
    return rows.distinct()
