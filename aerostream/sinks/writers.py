"""Batch and per-micro-batch writers.

Every writer targets a folder (or Kafka, where a broker is available).  The
per-batch writers are idempotent on the batch id: a replayed micro-batch
replaces its own output instead of adding to it, which is what makes a
checkpointed stream exactly-once end to end.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostream.functions.codec import encode_object


def json_messages(df: DataFrame, columns: list[str] | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """One JSON text message per row, fields in declared order, nulls written."""
    cols = columns or df.columns
    value = encode_object({c: F.col(c) for c in cols})
    return df.select(*(keep or []), value.alias("value"))


def write_messages(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write a ``value`` column of text messages, one per line."""
    df.select("value").write.mode(mode).text(path)


def write_keyed(df: DataFrame, path: str, partition_col: str, mode: str = "append") -> None:
    """Write keyed messages into one folder per output partition.

    Meant for few output partitions: rows stay in the tasks they are in, and
    each task adds one file to every folder, so all tasks share the writing.
    """
    df.write.mode(mode).partitionBy(partition_col).parquet(path)


def save_keyed_table(df: DataFrame, name: str, path: str, buckets: int, key: str = "key") -> None:
    """Save rows as table ``name`` with its files under ``path`` cut into ``buckets`` by key.

    Later counts per key, and joins on the key with tables cut alike, read it
    without a shuffle.  All rows of a key lie in one bucket: choose
    :func:`write_keyed` for keys too frequent for one task.
    """
    (df.repartition(buckets, key).write.mode("overwrite").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Publish one micro-batch under ``batch_id=<id>``, replacing a replay.

    Dynamic partition overwrite stages the files and then moves the whole
    partition into place, so readers see the batch whole or not at all and
    a replayed batch never doubles its rows.
    """
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_published(spark, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read what a job published under ``path``; a job that has written nothing yet reads as empty.

    ``schema`` is a DDL string or a ``StructType``; it is declared, never inferred.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def last_committed(spark, checkpoint: str) -> int | None:
    """The last batch whose input position the job at ``checkpoint`` has committed."""
    commits = read_published(spark, f"{checkpoint}/commits", "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
                             "binaryFile")
    return commits.select(F.max(F.element_at(F.split("path", "/"), -1).try_cast("bigint"))).first()[0]


def read_committed(spark, path: str, checkpoint: str, schema) -> DataFrame:
    """Read the batches under ``path`` whose input position the job at ``checkpoint`` has committed.

    A batch that was written but not committed stays hidden until its replay is.
    """
    return read_published(spark, path, schema).where(F.col("batch_id") <= F.lit(last_committed(spark, checkpoint)))


def last_message_per_key(changelog: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last published message per key of a changelog written by :func:`write_batch`."""
    last = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id"))
    return changelog.groupBy(key).agg(last.alias("_m")).select(
        key, *[F.col(f"_m.{c}").alias(c) for c in columns])


def write_compressed(df: DataFrame, path: str, codec: str = "lz4_raw", mode: str = "overwrite") -> None:
    """Store a table as parquet with the given compression codec.

    ``lz4_raw`` is Parquet's standard LZ4 block codec, readable by every
    Parquet reader; ``lz4`` selects the older Hadoop framing.
    """
    df.write.mode(mode).option("compression", codec).parquet(path)


def kafka_records(df: DataFrame, key: Column | None, value: Column,
                  partition: Column | None = None) -> DataFrame:
    """Shape rows for the Kafka sink: ``key``, ``value`` and optional ``partition``."""
    cols = [value.cast("string").alias("value")]
    if key is not None:
        cols.insert(0, key.cast("string").alias("key"))
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols)


def write_kafka(records: DataFrame, bootstrap: str, topic: str | None, options: dict | None = None) -> None:
    """Publish rows shaped by :func:`kafka_records` to a Kafka topic.

    Without ``topic``, a ``topic`` column names it per row.  Streams call this
    for every micro-batch.  Needs the Kafka connector on the classpath;
    ``options`` are passed to it.
    """
    settings = {"kafka.bootstrap.servers": bootstrap} | ({"topic": topic} if topic else {}) | (options or {})
    records.write.format("kafka").options(**settings).save()


def in_log_order(replay: DataFrame) -> DataFrame:
    """Replayed records with each topic partition in one task, by target offset, as a log is written."""
    return replay.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "target_offset")


def replay_messages(replay: DataFrame) -> DataFrame:
    """Shape replayed records for the Kafka sink, in log order.

    Headers carry where a record comes from, so that readers recognise
    repeats, and its old time in microseconds, which the sink cannot set.
    """
    header = {"source": F.col("source"), "source_offset": F.col("source_offset"), "timestamp": F.unix_micros("timestamp")}
    headers = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").cast("binary").alias("value")) for k, v in header.items()])
    return in_log_order(replay).select("topic", "partition", "key", "value", headers.alias("headers"))


def conform_by_position(df: DataFrame, ddl: str) -> DataFrame:
    """Match columns to a declared sink schema by position, as an INSERT does.

    The arity must agree; each column takes the sink's name and type.
    """
    from pyspark.sql.types import _parse_datatype_string
    schema = _parse_datatype_string(ddl)
    if len(schema.fields) != len(df.columns):
        raise ValueError(f"sink expects {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, schema.fields)])
