"""Keyed-stream jobs over topic dumps in the broker's record shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.functions.codec import decode_strict, encode_object, int32_big_endian
from aerostream.functions.text import split_ascii, split_unicode
from aerostream.operators import keyed as kd
from aerostream.operators.joins import latest_pair_per_key, window_outer_join
from aerostream.operators.ordering import shuffle_rows as seeded_shuffle
from aerostream.schemas import MESSAGE_FIELDS, POSITION, RECORD_FIELDS
from aerostream.sources.records import assign_partition, distinct_records, read_table, subscribe

TEXT = "text_records"


def _text(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TEXT)


# --- sources -----------------------------------------------------------------

def source_subscribe(spark: SparkSession, base: str, topic: str = "lines") -> DataFrame:
    """Every record of a topic over all partitions, once."""
    return subscribe(_text(spark, base), topic)


def source_assign_partition(spark: SparkSession, base: str, topic: str = "lines",
                            partition: int = 0) -> DataFrame:
    """The records of one assigned partition only."""
    return assign_partition(_text(spark, base), topic, partition)


# --- word counts -------------------------------------------------------------

def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased word counts, words split on ASCII non-word characters."""
    records = distinct_records(_text(spark, base).select(*POSITION, "value"))
    return kd.word_counts(records, split_ascii)


def word_count_unicode(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased word counts, words split on Unicode non-word characters."""
    records = distinct_records(_text(spark, base).select(*POSITION, "value"))
    return kd.word_counts(records, split_unicode)


def word_count_filtered(spark: SparkSession, base: str, needle: str = "FILTER") -> DataFrame:
    """Upper-cased word counts over the lines whose upper-cased text holds ``needle``.

    The needle test runs before de-duplication, so only matching lines are
    shuffled.
    """
    records = _text(spark, base).where(F.col("value").isNotNull())
    kept = records.where(F.upper(F.col("value")).contains(needle)).select(*POSITION, "value")
    rekeyed = kd.rekey_upper(distinct_records(kept))
    words = kd.tokens(rekeyed, split_ascii, F.col("value"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sum_length_by_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Total UTF-16 length of the values per lower-cased two-character prefix."""
    records = distinct_records(_text(spark, base).select(*POSITION, "value"))
    return kd.total_length_by_prefix(records)


def records_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Records per key, deletes included, to expose key skew."""
    records = distinct_records(_text(spark, base).where(F.col("key").isNotNull())
                               .select(*POSITION, "key"))
    return kd.count_per_key(records, "key")


# --- tables from keyed topics ------------------------------------------------

def table_latest(spark: SparkSession, base: str) -> DataFrame:
    """Newest value per key with deletes applied."""
    return kd.table_snapshot(_text(spark, base))


def changelog_latest(spark: SparkSession, base: str) -> DataFrame:
    """Last changelog message per key: newest value, null for a deleted key."""
    return kd.changelog_snapshot(_text(spark, base))


def compact_latest(spark: SparkSession, base: str) -> DataFrame:
    """The newest whole record per key, deleted keys dropped."""
    latest = kd.latest_per_key(_text(spark, base), "key",
                               [c for c in RECORD_FIELDS if c != "key"])
    return latest.where(F.col("value").isNotNull()).select(*RECORD_FIELDS)


def population_latest(spark: SparkSession, base: str) -> DataFrame:
    """Current population per country; deletes applied, bad payloads ignored.

    Values that are neither null nor four bytes are dropped before the newest
    record is chosen, so they never hide an older valid update.
    """
    records = read_table(spark, base, "population_records")
    usable = records.where(F.col("value").isNull() | (F.octet_length("value") == 4))
    typed = usable.select("key", "partition", "offset",
                          int32_big_endian(F.col("value")).alias("population"),
                          F.col("value").isNull().alias("deleted"))
    latest = kd.latest_per_key(typed, "key", ["population", "deleted"])
    return latest.where(~F.col("deleted")).select(F.col("key").alias("country"), "population")


def record_to_row(spark: SparkSession, base: str) -> DataFrame:
    """Every population update as a typed (country, population) row."""
    records = read_table(spark, base, "population_records")
    return records.where(F.octet_length("value") == 4).select(
        "partition", "offset", F.col("key").alias("country"),
        int32_big_endian(F.col("value")).alias("population"))


def population_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Population records whose value is not exactly four bytes."""
    records = read_table(spark, base, "population_records")
    return records.where(F.col("value").isNotNull() & (F.octet_length("value") != 4))


# --- routing and progress ----------------------------------------------------

def sink_keyed(spark: SparkSession, base: str, partitions: int = 8) -> DataFrame:
    """Records with the output partition that their key hashes to."""
    records = distinct_records(_text(spark, base))
    route = kd.hash_route(F.col("key"), partitions, [F.col("partition"), F.col("offset")])
    return records.select(F.col("partition").alias("source_partition"),
                          F.col("offset").alias("source_offset"), "key", "value",
                          route.alias("out_partition"))


def route_even_odd(spark: SparkSession, base: str) -> DataFrame:
    """Records routed to partition 0 or 1 by the parity of their key length."""
    records = distinct_records(_text(spark, base).select(*POSITION, "key"))
    return records.select("partition", "offset", "key", kd.even_odd_route(F.col("key")).alias("route"))


def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Where written records landed: count and offset range per topic partition."""
    return kd.delivery_report(read_table(spark, base, "flight_records"))


def next_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Next offset to read in every topic partition of the text topic."""
    return kd.next_offsets(_text(spark, base))


def shuffle_rows(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Every text record row in a seeded pseudo-random order with its position."""
    return seeded_shuffle(_text(spark, base).select(*RECORD_FIELDS), seed)


# --- messages ----------------------------------------------------------------

def json_decode_strict(spark: SparkSession, base: str) -> DataFrame:
    """Strictly decoded messages with a per-record status."""
    records = read_table(spark, base, "message_records")
    decoded = records.select("partition", "offset",
                             F.explode(F.array(decode_strict(F.col("value"), MESSAGE_FIELDS))).alias("m"))  # decoded once
    return decoded.select("partition", "offset", "m.message", "m.version", "m.status")


def json_decode_strict_or_fail(spark: SparkSession, base: str) -> DataFrame:
    """Strictly decoded messages; the job fails on the first record that does not decode."""
    decoded = json_decode_strict(spark, base)
    failure = F.raise_error(F.format_string(
        "message at partition %s offset %s is not a valid message", F.col("partition"), F.col("offset")))
    checked = F.when(F.col("status") == "error", failure).otherwise(F.col("status"))
    return decoded.select("partition", "offset", "message", "version", checked.alias("status"))


def message_encode(spark: SparkSession, base: str) -> DataFrame:
    """Messages that decoded strictly, encoded back to UTF-8 JSON."""
    decoded = json_decode_strict(spark, base).where(F.col("status") == "ok")
    payload = encode_object({n: F.col(n) for n in MESSAGE_FIELDS})
    return decoded.select("partition", "offset", F.encode(payload, "UTF-8").alias("payload"))


# --- joins of paired topics --------------------------------------------------

def _paired(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    records = read_table(spark, base, "paired_records").where(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    return (records.where(F.col("topic") == "left"), records.where(F.col("topic") == "right"))


def join_window_outer(spark: SparkSession, base: str, within_seconds: float = 5.0) -> DataFrame:
    """All rows of the time-bounded full outer join of the left and right topics."""
    left, right = _paired(spark, base)
    joined = window_outer_join(left, right, within_seconds)
    return joined.select("key", "left_partition", "left_offset",
                         "right_partition", "right_offset", "value")


def join_latest_per_key(spark: SparkSession, base: str, within_seconds: float = 5.0) -> DataFrame:
    """Newest joined text per key of the time-bounded full outer join."""
    left, right = _paired(spark, base)
    return latest_pair_per_key(window_outer_join(left, right, within_seconds))
