"""A compacted log that additions change only where their keys lie.

The log keeps the newest record of every key.  It is cut into parts by a hash
of the key, and every part is published on its own (see
:mod:`aerostream.sinks.releases`).  Adding records merges the parts that hold
their keys and leaves the files of all others alone; readers see all of an
addition or none of it.  Adding records again changes nothing.

A deleted key leaves a mark, so that an older record of it that comes late
does not bring it back.  Marks go when their part is next merged after their
time is up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.operators.keyed import latest_per_key
from aerostream.schemas import RECORD_FIELDS
from aerostream.sinks.releases import commit, new_version, read_released, stage, visible

LOG = "log"
RECORD = "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
MARKS_KEPT = 7 * 86_400
MICROS = 1_000_000


def _part(key: Column, parts: int) -> Column:
    return F.format_string("%d-of-%d", F.pmod(F.xxhash64(key), F.lit(parts)), F.lit(parts))


def _parts_of(spark: SparkSession, path: str) -> int | None:
    """Into how many parts the log at ``path`` is cut, None where there is none yet."""
    known = visible(spark, path).select("release").first()
    return int(known["release"].rpartition("-")[2]) if known else None


def add_records(records: DataFrame, path: str, parts: int = 256, marks_kept: int = MARKS_KEPT) -> list[str]:
    """Merge ``records`` into the log at ``path`` and return the names of the parts that were written anew.

    Records with a null key are ignored.  ``parts`` counts when the log is
    first written; choose it so that rewriting one part is cheap.  Marks of
    deleted keys are kept for ``marks_kept`` seconds up to the newest record
    of the addition.  One job at a time may add to a log.
    """
    spark = records.sparkSession
    parts = _parts_of(spark, path) or parts
    added = records.where(F.col("key").isNotNull()).select(*RECORD_FIELDS)
    found = added.agg(F.collect_set(_part(F.col("key"), parts)).alias("parts"), F.max(F.unix_micros("timestamp")).alias("newest")).first()
    touched = sorted(found["parts"])  # at most ``parts`` names
    if not touched:
        return []
    kept = read_released(spark, path, LOG, RECORD).where(F.col("release").isin(touched)).select(*RECORD_FIELDS)
    merged = latest_per_key(kept.unionByName(added))
    if found["newest"] is not None:
        expired = F.col("value").isNull() & (F.unix_micros("timestamp") < found["newest"] - marks_kept * MICROS)
        merged = merged.where(~F.coalesce(expired, F.lit(False)))
    merged = merged.withColumn("release", _part(F.col("key"), parts))
    # By part and key, in equal ranges: small parts share a task, a large one is written by several.
    in_order = merged.repartitionByRange("release", "key").sortWithinPartitions("release", "key")
    version = new_version()
    stage(in_order, path, LOG, version)
    commit(spark.createDataFrame([(name,) for name in touched], "release STRING"), path, [LOG], version)
    return touched


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The newest whole record of every key that is not deleted."""
    return read_released(spark, path, LOG, RECORD).where(F.col("value").isNotNull()).select(*RECORD_FIELDS)
