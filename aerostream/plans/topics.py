"""Jobs over all archived topics: replaying them and measuring their disorder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.operators.ranks import over_smaller_offsets, percentile, with_running_count
from aerostream.sources.records import distinct_records, read_table

RECORD_TABLES = ["text_records", "flight_records", "itinerary_records", "weather_records", "paired_records",
                 "population_records", "message_records"]
LOG = ["source", "topic", "partition"]


def _all_records(spark: SparkSession, base: str, columns: list) -> DataFrame:
    tables = [distinct_records(read_table(spark, base, name).select("topic", "partition", "offset", "timestamp", *columns))
              .select(F.lit(name).alias("source"), "*") for name in RECORD_TABLES]
    return reduce(DataFrame.unionByName, tables)


def replayed_topics(spark: SparkSession, base: str) -> DataFrame:
    """Every archived record as a message for an empty topic, numbered without gaps in its old order."""
    records = _all_records(spark, base, [F.col(c).cast("binary").alias(c) for c in ("key", "value")])
    numbered = over_smaller_offsets(records, LOG, F.sum, F.lit(1), "_earlier")
    return numbered.select(*LOG, F.col("offset").alias("source_offset"), F.coalesce("_earlier", F.lit(0)).cast("bigint").alias("target_offset"),
                           "key", "value", "timestamp")


def topic_lateness(spark: SparkSession, base: str, grace_seconds: int = 86_400) -> DataFrame:
    """How far the records of each topic partition lie behind the newest time before them.

    Lateness is counted per value before percentiles are taken, so the many
    records in order are one row.
    """
    records = _all_records(spark, base, []).withColumn("us", F.unix_micros("timestamp")).drop("timestamp")
    behind = over_smaller_offsets(records, LOG, F.max, F.col("us"), "newest")
    late = F.greatest(F.col("newest") - F.col("us"), F.lit(0))
    counts = behind.groupBy(*LOG, late.alias("late")).agg(F.count(F.lit(1)).alias("n"))

    def beyond(seconds: int):
        return F.coalesce(F.sum(F.when(F.col("late") > seconds * 1_000_000, F.col("n"))), F.lit(0))

    return with_running_count(counts, LOG, "late").groupBy(*LOG).agg(
        F.sum("n").alias("records"), beyond(0).alias("behind"), beyond(grace_seconds).alias("beyond_grace"),
        (F.max("late") / 1e6).alias("max_lateness"), (percentile("late", 99) / 1e6).alias("p99_lateness"))
