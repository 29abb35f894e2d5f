"""Streaming jobs over keyed record topics.

Each job takes a record stream (Kafka or a folder of record files), a
checkpoint location and an output folder.  Checkpoints keep the input
position and the operator state; outputs are written so that a replayed
micro-batch replaces itself, so a restarted job neither loses nor repeats
anything.
"""

from __future__ import annotations

import uuid
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostream.functions.text import format_pair, split_ascii, split_space
from aerostream.operators.keyed import total_length_by_prefix, word_counts
from aerostream.schemas import RECORD_FIELDS
from aerostream.sinks.releases import commit, stage
from aerostream.sinks.writers import last_committed, read_published, write_batch
from aerostream.sources.records import stream_distinct_records
from aerostream.streaming.process import new_positions
from aerostream.streaming.runs import rocksdb, run, start_batches, trigger_args

#: The table that holds atomically published units.
UNITS = "units"


def copy_records(records: DataFrame, output: str, checkpoint: str,
                 trigger: str | None = None) -> StreamingQuery:
    """Land every record once in a parquet folder, resuming after the last commit.

    A new checkpoint starts at the earliest record; a restart with the same
    checkpoint continues after the last committed batch.  The file sink lists
    committed files in its own log, so readers never see a partial batch and
    a replayed batch is not written twice.  Copies are known by one bit per offset, however late they come.
    """
    distinct = new_positions(records.select(*RECORD_FIELDS))
    with rocksdb(records.sparkSession):
        return (distinct.writeStream.format("parquet").option("path", output)
                .option("checkpointLocation", checkpoint).outputMode("append")
                .trigger(**trigger_args(trigger)).start())


def word_count_per_batch(records: DataFrame, output: str, checkpoint: str,
                         trigger: str | None = None) -> StreamingQuery:
    """Count space-separated words of each micro-batch from zero.

    Rows ``(batch_id, word, count)`` with the count as decimal text are
    published per batch; the batch's output and its input position commit
    together, and a replay replaces its own partition.
    """
    distinct = stream_distinct_records(records).select("value")

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = word_counts(batch, split_space, fold=lambda c: c)
        write_batch(counts.select("word", F.col("count").cast("string").alias("count")),
                    batch_id, output)

    return start_batches(distinct, publish, checkpoint, trigger=trigger)


def publish_changelog(table: DataFrame, output: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode and publish each batch's changes.

    Every micro-batch writes the rows whose aggregate changed under its batch
    id; a replayed batch replaces its own rows.  The last message per key is
    the current answer (:func:`aerostream.sinks.writers.last_message_per_key`).
    """
    return start_batches(table, lambda b, i: write_batch(b, i, output), checkpoint,
                         mode="update", trigger=trigger)


def running_key_counts(records: DataFrame, output: str, checkpoint: str,
                       trigger: str | None = "1 second") -> StreamingQuery:
    """Running record count per key, publishing changed keys at every trigger.

    State lives in the checkpoint and survives restarts; several changes of
    one key inside a micro-batch merge into one update.
    """
    counts = (stream_distinct_records(records).where(F.col("key").isNotNull())
              .groupBy("key").agg(F.count(F.lit(1)).alias("count")))
    return publish_changelog(counts, output, checkpoint, trigger)


def running_word_counts(records: DataFrame, output: str, checkpoint: str,
                        splitter=split_ascii, trigger: str | None = None,
                        fold=F.lower, needle: str | None = None) -> StreamingQuery:
    """Running case-folded word counts published as a keyed changelog.

    With ``needle``, only records whose folded text contains it are counted.
    """
    kept = stream_distinct_records(records).where(F.col("value").isNotNull())
    if needle is not None:
        kept = kept.where(fold(F.col("value")).contains(needle))
    counts = word_counts(kept, splitter, fold=fold)
    return publish_changelog(counts, output, checkpoint, trigger)


def running_prefix_totals(records: DataFrame, output: str, checkpoint: str,
                          trigger: str | None = None) -> StreamingQuery:
    """Running UTF-16 length totals per lower-cased prefix, as a keyed changelog."""
    totals = total_length_by_prefix(stream_distinct_records(records))
    return publish_changelog(totals, output, checkpoint, trigger)


def latest_value_changelog(records: DataFrame, output: str, checkpoint: str,
                           trigger: str | None = None) -> StreamingQuery:
    """Publish ``(key, newest value)`` whenever a key's newest record changes.

    A delete (null value) is published as a null value, so the last message
    per key is always the current answer.  Copies of a record carry the same
    offset and value, so they cannot change the newest value: no
    de-duplication state is needed.
    """
    newest = F.max_by(F.col("value"), F.struct("offset", "partition"))
    table = (records.where(F.col("key").isNotNull())
             .groupBy("key").agg(newest.alias("value")))
    return publish_changelog(table, output, checkpoint, trigger)


def read_word_count_state(spark: SparkSession, checkpoint: str,
                          batch_id: int | None = None) -> DataFrame:
    """Read the word-count state of a streaming query without touching it.

    The state of the last committed batch is read (or of ``batch_id``);
    the running query is neither stopped nor changed.
    """
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", int(batch_id))
    state = reader.load(checkpoint)
    return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("count"))


def publish_atomically(records: DataFrame, output: str, checkpoint: str, unit: str) -> StreamingQuery:
    """Publish a set of records as one unit that readers see whole or not at all, in however many batches it comes.

    Batches are staged; when the input is drained, one commit makes the unit
    visible to :func:`aerostream.sinks.releases.read_released`.  If the stream
    fails, its error is raised and nothing shows; a restart with the same checkpoint
    goes on.  Publishing a unit again replaces it, and units of other names stay as they are.
    """
    version = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex
    query = run(records.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
                .foreachBatch(lambda batch, batch_id: stage(batch, output, UNITS, version, batch_id, unit)).start())
    spark = records.sparkSession
    last = last_committed(spark, checkpoint)
    commit(spark.range(1).select(F.lit(unit).alias("release")), output, [UNITS], version, -1 if last is None else last)
    return query


def deliver(records: DataFrame, on_record, on_error=None, checkpoint: str | None = None,
            trigger: str | None = None) -> StreamingQuery:
    """Hand every record to ``on_record(row)``; a failure goes to ``on_error``.

    ``on_error(row, exc)`` is called and the failure is raised again, which
    ends the query; ``query.exception()`` reports it and ``query.stop()``
    stops a healthy query cleanly.
    """

    def handle(row):
        try:
            on_record(row)
        except Exception as exc:
            if on_error is not None:
                on_error(row, exc)
            raise

    writer = records.writeStream.foreach(handle).trigger(**trigger_args(trigger))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def deliver_portions(records: DataFrame, on_rows, size: int = 1000, checkpoint: str | None = None,
                     trigger: str | None = None) -> StreamingQuery:
    """Hand the records to ``on_rows(list of rows)`` in portions of up to ``size``, in many tasks at once.

    One call serves a whole portion, such as one request to a service.  A failure ends the query; after a restart the
    micro-batch it belongs to is handed over again.
    """
    def hand_over(rows) -> None:
        rows = iter(rows)
        while portion := list(islice(rows, size)):
            on_rows(portion)

    return start_batches(records, lambda batch, batch_id: batch.foreachPartition(hand_over), checkpoint, trigger=trigger)


def with_delivery_metrics(records: DataFrame, name: str = "delivery") -> DataFrame:
    """Attach live delivery counts to a stream: records and offset range per batch.

    The metrics appear in ``query.lastProgress["observedMetrics"][name]`` after
    every micro-batch, without a second pass over the data.
    """
    return records.observe(name, F.count(F.lit(1)).alias("records"),
                           F.min("offset").alias("first_offset"),
                           F.max("offset").alias("last_offset"))


def to_console(records: DataFrame, trigger: str | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Print every record of every micro-batch (for watching a topic by eye), one partition at a time."""

    def show(batch: DataFrame, batch_id: int) -> None:
        for row in batch.toLocalIterator():
            print(*row, sep="\t")

    writer = records.writeStream.foreachBatch(show).trigger(**trigger_args(trigger))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


#: What the time-bounded join publishes.
JOINED = ("key STRING, left_partition INT, left_offset BIGINT, right_partition INT, right_offset BIGINT, "
          "left_ts TIMESTAMP, right_ts TIMESTAMP, value STRING, batch_id BIGINT")
SETTLED = -1  # batch id of the rows published once the input has ended


def windowed_outer_join(left: DataFrame, right: DataFrame, output: str, checkpoint: str,
                        within_seconds: int = 5, grace: str = "24 hours",
                        bucket_seconds: int = 60, trigger: str | None = None) -> StreamingQuery:
    """Time-bounded full outer join run incrementally.

    Out-of-order records still join while they are within ``grace`` of the
    newest time seen; older records are dropped (and counted by Spark as
    dropped by the watermark).  A record without a partner is emitted only
    once the watermark shows it can no longer match.

    State is keyed by (key, time bucket) rather than by key alone, so a hot
    key is spread over its buckets and a new record is only compared with
    records close to it in time.  A left record is copied into the one or two
    buckets its window touches.  Both copies carry the same time, so they
    leave the join state in the same micro-batch; that batch's copies without
    a partner are counted per record, and the record is published as
    unmatched only when none of its copies found one.  Each micro-batch is
    published under its batch id and replaced if it is replayed.
    """
    w = int(within_seconds)
    b_us = max(int(bucket_seconds), 2 * w) * 1_000_000
    w_us = w * 1_000_000
    valid = F.col("key").isNotNull() & F.col("value").isNotNull()
    l = (left.where(valid)
         .select(F.col("key").alias("lkey"), F.col("partition").alias("left_partition"),
                 F.col("offset").alias("left_offset"), F.col("value").alias("left_value"),
                 F.col("timestamp").alias("left_ts")))
    buckets = F.sequence(F.floor((F.unix_micros("left_ts") - w_us) / b_us),
                         F.floor((F.unix_micros("left_ts") + w_us) / b_us))
    l = (l.withColumn("_copies", F.size(buckets)).withColumn("_lb", F.explode(buckets))
         .withWatermark("left_ts", grace))
    r = (right.where(valid)
         .select(F.col("key").alias("rkey"), F.col("partition").alias("right_partition"),
                 F.col("offset").alias("right_offset"), F.col("value").alias("right_value"),
                 F.col("timestamp").alias("right_ts"))
         .withColumn("_rb", F.floor(F.unix_micros("right_ts") / b_us))
         .withWatermark("right_ts", grace))
    band = F.expr(f"right_ts BETWEEN left_ts - INTERVAL {w} SECONDS AND left_ts + INTERVAL {w} SECONDS")
    cond = (F.col("lkey") == F.col("rkey")) & (F.col("_lb") == F.col("_rb")) & band
    joined = l.join(r, cond, "full_outer")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds three branches; materialise it once so the join
        # (and its state update) runs a single time per micro-batch.
        batch = batch.persist()
        try:
            _publish_join_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _publish_join_batch(batch: DataFrame, batch_id: int) -> None:
        has_left, has_right = F.col("left_offset").isNotNull(), F.col("right_offset").isNotNull()
        left_cols = ["left_partition", "left_offset", "left_value", "left_ts"]
        right_cols = ["right_partition", "right_offset", "right_value", "right_ts"]
        pairs = batch.where(has_left & has_right).select(
            F.col("lkey").alias("key"), *left_cols, *right_cols)
        lone_right = batch.where(~has_left).select(F.col("rkey").alias("key"), *right_cols)
        lone_left = (batch.where(has_left & ~has_right)
                     .groupBy(F.col("lkey").alias("key"), *left_cols, "_copies")
                     .agg(F.count(F.lit(1)).alias("_unmatched"))
                     .where(F.col("_unmatched") == F.col("_copies"))
                     .select("key", *left_cols))
        rows = (pairs.unionByName(lone_left, allowMissingColumns=True)
                .unionByName(lone_right, allowMissingColumns=True))
        out = rows.select("key", "left_partition", "left_offset", "right_partition", "right_offset",
                          "left_ts", "right_ts",
                          format_pair(F.col("left_value"), F.col("right_value")).alias("value"))
        write_batch(out, batch_id, output)

    return start_batches(joined, publish, checkpoint, mode="append", trigger=trigger)


def settle_outer_join(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Once input has ended, publish every record that :func:`windowed_outer_join` still holds back.

    These are the records in the join's saved state without a published row:
    they can find no partner any more, so they are published as unmatched.
    Records that came too late were never taken in; they stay dropped, and the query's progress counts them
    (``numRowsDroppedByWatermark``).  The rows form a batch of their own; a repeated call replaces it.
    """
    published = read_published(spark, output, JOINED).where(F.col("batch_id") != SETTLED)

    def held_back(side: str) -> DataFrame:
        position = [f"{side}_partition", f"{side}_offset"]
        state = spark.read.format("statestore").option("joinSide", side).load(checkpoint).select("value.*")
        rows = state.select(F.col(f"{side[0]}key").alias("key"), *position, f"{side}_ts", f"{side}_value").distinct()
        return rows.join(published.select(*position), position, "left_anti")

    rows = held_back("left").unionByName(held_back("right"), allowMissingColumns=True)
    value = format_pair(F.col("left_value"), F.col("right_value")).alias("value")
    write_batch(rows.select("key", "left_partition", "left_offset", "right_partition", "right_offset", "left_ts", "right_ts", value),
                SETTLED, output)
