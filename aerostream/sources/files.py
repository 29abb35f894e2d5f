"""Landing folders of JSON-array flight files.

A file holds one JSON array; every element is one flight with text times.
The files of a folder are read in parallel, one file per row, and the arrays
are exploded with their 0-based positions.  The element schema is declared.
An element that is no flight costs its file no other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostream.functions.time import parse_text_time
from aerostream.schemas import EPOCH_FLIGHT_TEXT, EPOCH_FLIGHT_TIMES, SCHEDULE_FLIGHT_FIELDS

ELEMENT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in SCHEDULE_FLIGHT_FIELDS])


def read_landing_folder(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """One row per file of a landing folder: ``path``, ``modified_at``, ``content``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(F.col("path"), F.col("modificationTime").alias("modified_at"),
                        F.col("content").cast("string").alias("content"))


def elements(content: Column) -> Column:
    """The elements of a JSON array as structs of text; null for anything but an array.

    A file is decoded in one go.  Only if that fails, its elements are taken
    one by one, and those that are no objects have null fields.
    """
    one_by_one = F.transform(F.from_json(content, T.ArrayType(T.StringType())), lambda e: F.from_json(e, ELEMENT_SCHEMA))
    return F.when(content.rlike(r"^\s*\["), F.coalesce(F.from_json(content, T.ArrayType(ELEMENT_SCHEMA)), one_by_one))


def raw_schedule_flights(files: DataFrame, id_col: str = "file_id", keep: Sequence[str] = ()) -> DataFrame:
    """One row per array element with every field as the text it holds.

    ``position`` is the element's 0-based index; empty or unreadable arrays
    give no rows.
    """
    exploded = files.select(id_col, *keep, F.posexplode(elements(F.col("content"))))
    return exploded.select(id_col, F.col("pos").cast("int").alias("position"), *keep,
                           *[F.col(f"col.{n}").alias(n) for n in SCHEDULE_FLIGHT_FIELDS])


def schedule_flights(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Typed flights from JSON-array files, text times parsed.

    Times read ``yyyy-MM-dd HH:mm:ss`` or with ``T``; ``CANCELED``, null and
    unreadable text become null instead of failing the job.
    """
    raw = raw_schedule_flights(files, id_col)
    return raw.select(id_col, "position", *EPOCH_FLIGHT_TEXT,
                      *[parse_text_time(F.col(n)).alias(n) for n in EPOCH_FLIGHT_TIMES])
