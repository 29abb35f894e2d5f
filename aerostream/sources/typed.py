"""Topics exposed as declared, typed tables.

Each decoder turns records (``value`` holding JSON text) into typed rows.
Values that are not JSON objects never become rows; they can be set aside
with :func:`quarantine`.  Fields that fail their declared type become null and
clear the ``valid`` flag, so bad data is visible instead of silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.functions.codec import decode_object, object_fields, whole_number
from aerostream.schemas import (EPOCH_FLIGHT_FIELDS, EPOCH_FLIGHT_TEXT, EPOCH_FLIGHT_TIMES,
                                ITINERARY_TYPES, WEATHER_TYPES)

# Declared text layouts of typed fields.
SQL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

DECODED = "_decoded"


def typed_value(text: Column, sql_type: str) -> Column:
    """Convert decoded JSON text to a declared type; failures give null."""
    if sql_type == "string":
        return text
    if sql_type in ("int", "bigint"):
        return whole_number(text, sql_type)
    if sql_type in ("float", "double"):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(sql_type))
    if sql_type == "timestamp_ntz":
        return F.when(text.rlike(SQL_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    raise ValueError(f"unsupported declared type {sql_type}")


def decode_declared(records: DataFrame, types: dict[str, str],
                    keep: list[str] | None = None) -> DataFrame:
    """Decode ``value`` into the declared columns plus a ``valid`` flag.

    One row per record whose value is a JSON object.  A field that is present
    and non-null but fails its type becomes null and sets ``valid`` false.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    decoded = _fields(records, keep, list(types))
    typed, flags = [], []
    for name, sql_type in types.items():
        text = F.col(_text(name))
        value = typed_value(text, sql_type)
        typed.append(value.alias(name))
        flags.append(text.isNull() | value.isNotNull())
    valid = flags[0]
    for flag in flags[1:]:
        valid = valid & flag
    return decoded.select(*keep, *typed, valid.alias("valid"))


def _text(name: str) -> str:
    return f"{DECODED}_{name}"


def _fields(records: DataFrame, keep: list[str], names: list[str]) -> DataFrame:
    """Records that are JSON objects, with their leaves as text columns (one parse)."""
    fields = records.select(*keep, object_fields(F.col("value"), names))
    return fields.select(*keep, *[F.col(n).alias(_text(n)) for n in names])


def quarantine(records: DataFrame, names: list[str]) -> DataFrame:
    """Records whose value is null or not a JSON object, with their position."""
    decoded = decode_object(F.col("value"), names)
    return (records.where(decoded.isNull())
            .select("topic", "partition", "offset", "timestamp", "value"))


def _flight_columns(text_of) -> tuple[list[Column], Column]:
    """Typed flight columns and the validity test, from a function giving each leaf's text."""
    ok = F.lit(True)
    cols = [text_of(n).alias(n) for n in EPOCH_FLIGHT_TEXT]
    for name in EPOCH_FLIGHT_TIMES:
        text = text_of(name)
        value = whole_number(text)
        ok = ok & (text.isNull() | value.isNotNull())
        cols.append(value.alias(name))
    return cols, ok


def typed_flights(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Epoch-second flights with the declared schema.

    Times are whole epoch seconds, bare or quoted; a record whose value is not
    a JSON object, or whose times are not whole numbers, gives no row.  Each
    value is parsed once.
    """
    keep = keep if keep is not None else ["topic", "partition", "offset", "timestamp"]
    fields = _fields(records, keep, EPOCH_FLIGHT_FIELDS)
    cols, ok = _flight_columns(lambda n: F.col(_text(n)))
    typed = fields.select(*keep, *cols, ok.alias("_valid"))
    return typed.where(F.col("_valid")).select(*keep, *EPOCH_FLIGHT_FIELDS)


def _decode_flights(records: DataFrame, keep: list[str]) -> DataFrame:
    decoded = records.select(*keep, "value",
                             F.explode(F.array(decode_object(F.col("value"), EPOCH_FLIGHT_FIELDS))).alias(DECODED))  # parsed once
    cols, ok = _flight_columns(lambda n: F.col(f"{DECODED}.{n}"))
    ok = F.col(DECODED).isNotNull() & ok
    return decoded.select(*keep, "value", *cols, ok.alias("_valid"))


def flight_quarantine(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flight records that cannot be typed: null, not an object, or a bad time.

    Decided by the same per-record tests as :func:`typed_flights`, so valid
    and quarantined records partition the input without a join.
    """
    keep = keep if keep is not None else ["topic", "partition", "offset", "timestamp"]
    decoded = _decode_flights(records, keep)
    return decoded.where(~F.col("_valid")).select(*keep, "value")


def typed_itineraries(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The itinerary topic as sixteen declared columns plus ``valid``."""
    return decode_declared(records, ITINERARY_TYPES, keep)


def typed_weather(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The weather topic as eleven declared columns plus ``valid``."""
    return decode_declared(records, WEATHER_TYPES, keep)


def register(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Register a typed table under ``name`` so that SQL can query it."""
    table.createOrReplaceTempView(name)
    return spark.table(name)
