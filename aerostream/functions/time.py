"""Time functions that do not depend on the session time zone.

Epoch seconds are formatted through ``TIMESTAMP_NTZ`` arithmetic, and text
times are parsed to ``TIMESTAMP_NTZ``; neither reads the session zone, so a
cluster configured for any zone prints the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Text times accepted by the flight files: date and time separated by a space
# or by 'T', to the second, without zone.
TEXT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds read as UTC wall-clock time, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def format_epoch(seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the epoch second read as UTC; null stays null.

    A cast of ``TIMESTAMP_NTZ`` to text never consults the session zone.
    """
    return epoch_to_ntz(seconds).cast("string")


def format_duration_of_day(seconds: Column) -> Column:
    """Seconds modulo one day as ``HH:mm:ss``: 90,000 s prints ``01:00:00``."""
    wrapped = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.format_string("%02d:%02d:%02d",
                           F.floor(wrapped / 3600).cast("int"),
                           F.floor((wrapped % 3600) / 60).cast("int"),
                           (wrapped % 60).cast("int"))


def epoch_hour_of_day(seconds: Column) -> Column:
    """Hour of day (0-23) of an epoch second read in UTC."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def parse_text_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` as ``TIMESTAMP_NTZ``.

    Sentinels such as ``CANCELED``, other layouts and impossible dates give
    null instead of failing the job.
    """
    return F.when(text.rlike(TEXT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def ntz_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch of a ``TIMESTAMP_NTZ``, zone-free."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), ts)


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a ``TIMESTAMP``."""
    return F.unix_micros(ts)
