"""Keyed-record operators: latest value per key, counts, routing, progress.

Aggregations here are partial aggregates (``count``, ``sum``, ``max``,
``max_by``): every task combines its own rows before the shuffle, so a key
holding a large share of the records moves one row per task, not its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostream.functions.text import lower_prefix, utf16_length

RECENCY = ["offset", "partition"]


def latest_per_key(records: DataFrame, key: str = "key", columns: list[str] | None = None,
                   recency: list[str] | None = None) -> DataFrame:
    """The newest record of every non-null key, by highest offset.

    A key lives in one partition, so offsets order its records; the partition
    only breaks ties if that ever fails.  Repeated copies of a record do not
    change the answer, so no de-duplication is needed first.  The newest
    record is kept even when its value is null (a delete marker).
    """
    columns = columns or [c for c in records.columns if c != key]
    recency = recency or RECENCY
    newest = F.max_by(F.struct(*[F.col(c) for c in columns]),
                      F.struct(*[F.col(c) for c in recency]))
    latest = records.where(F.col(key).isNotNull()).groupBy(key).agg(newest.alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def table_snapshot(records: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Upsert view of a keyed topic: newest value per key, deleted keys absent."""
    latest = latest_per_key(records.select(key, value, *RECENCY), key, [value])
    return latest.where(F.col(value).isNotNull())


def changelog_snapshot(records: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Last changelog message per key: newest value, deletes kept as null."""
    return latest_per_key(records.select(key, value, *RECENCY), key, [value])


def count_per_key(records: DataFrame, key: Column | str, name: str = "key",
                  count_name: str = "count") -> DataFrame:
    """Number of rows per key expression."""
    k = F.col(key) if isinstance(key, str) else key
    return records.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def tokens(records: DataFrame, splitter, text: Column, name: str = "word",
           keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``text`` (duplicates and empty tokens kept).

    Columns in ``keep`` (such as the record key) are repeated on every token.
    """
    return records.select(*(keep or []), F.explode(splitter(text)).alias(name))


def rekey_upper(records: DataFrame, value: str = "value") -> DataFrame:
    """Re-key every record by its value and upper-case the value: ``(v, upper(v))``."""
    return records.select(F.col(value).alias("key"), F.upper(F.col(value)).alias("value"))


def word_counts(records: DataFrame, splitter, fold=F.lower, value: str = "value") -> DataFrame:
    """Count tokens of case-folded values; null values are skipped."""
    kept = records.where(F.col(value).isNotNull())
    words = tokens(kept, splitter, fold(F.col(value)))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def total_length_by_prefix(records: DataFrame, value: str = "value") -> DataFrame:
    """Sum of UTF-16 lengths per lower-cased two-code-point prefix."""
    v = F.col(value)
    kept = records.where(v.isNotNull())
    return (kept.groupBy(lower_prefix(v).alias("prefix"))
            .agg(F.coalesce(F.sum(utf16_length(v)), F.lit(0)).cast("bigint").alias("total")))


def even_odd_route(key: Column) -> Column:
    """0 for a key of even UTF-16 length, 1 for odd; null key gives null."""
    return (utf16_length(key) % 2).cast("int")


def hash_route(key: Column, partitions: int, fallback: list[Column] | None = None) -> Column:
    """Output partition from the key's hash: equal keys always share one.

    Records without a key are spread by ``fallback`` columns (their position).
    """
    by_key = F.pmod(F.xxhash64(key), F.lit(partitions))
    if fallback:
        by_key = F.when(key.isNotNull(), by_key).otherwise(F.pmod(F.xxhash64(*fallback), F.lit(partitions)))
    return by_key.cast("int")


def next_offsets(records: DataFrame) -> DataFrame:
    """Next offset to read per topic partition: the largest offset plus one."""
    return (records.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset")))


def delivery_report(records: DataFrame) -> DataFrame:
    """Distinct records and offset range per topic partition of written records."""
    return (records.groupBy("topic", "partition")
            .agg(F.count_distinct("offset").alias("records"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))
