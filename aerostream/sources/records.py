"""Topic records: batch dumps and streams in the broker's record shape.

A topic is read either from Kafka (``format("kafka")``) or from a folder of
files that hold the same columns.  Batch and stream readers return the same
columns, so every downstream job serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.schemas import POSITION, RECORD_FIELDS, record_schema


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one parquet table from a folder of tables."""
    return spark.read.parquet(table_path(base, name))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record position (topic, partition, offset).

    A position is immutable, so rows repeating a position are whole copies.
    De-duplicating the full row (which must include the position) therefore
    equals de-duplicating on the position, and it runs as a hash aggregate
    instead of the sort-based aggregate that keeping text columns by position
    needs.  The shuffle is spread by the row hash, whatever the key skew.
    Select only the columns a job needs first; they are all that moves.
    """
    missing = [c for c in POSITION if c not in records.columns]
    if missing:
        raise ValueError(f"record position columns missing: {missing}")
    return records.distinct()


def subscribe(records: DataFrame, topic: str) -> DataFrame:
    """Every record of ``topic`` over all partitions, once, in record shape."""
    return distinct_records(records.where(F.col("topic") == topic).select(*RECORD_FIELDS))


def assign_partition(records: DataFrame, topic: str, partition: int) -> DataFrame:
    """Only the records of one partition of ``topic``.

    Both predicates reach the parquet scan, and a dump laid out with
    ``partitionBy("partition")`` prunes whole folders.
    """
    one = records.where((F.col("topic") == topic) & (F.col("partition") == partition))
    return distinct_records(one.select(*RECORD_FIELDS))


def read_kafka(spark: SparkSession, bootstrap: str, topic: str, *, stream: bool = True,
               partition: int | None = None, starting: str = "earliest",
               options: dict | None = None) -> DataFrame:
    """Read a Kafka topic as records with text key and value.

    ``partition`` assigns one partition instead of subscribing to all.
    Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    if partition is None:
        reader = reader.option("subscribe", topic)
    else:
        reader = reader.option("assign", f'{{"{topic}":[{int(partition)}]}}')
    reader = reader.option("startingOffsets", starting)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"),
                      "topic", "partition", "offset", "timestamp")


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` in a form that file streams accept for a single file and for a folder of files alike.

    The stream source takes a plain path for a folder, but a pattern for either.
    A pattern that matches nothing would be an empty stream, so a missing path
    is an error here.
    """
    spark.read.schema("any INT").parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def read_record_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       value_type: str = "string",
                       max_files_per_trigger: int | None = None,
                       recursive: bool = False) -> DataFrame:
    """Stream the record files of ``folder`` that match ``file_glob``.

    The schema is declared, never inferred.  A new checkpoint starts at the
    earliest file; a restarted query resumes after its last committed batch.
    ``recursive`` also picks up files in sub-folders of ``folder``.
    """
    from pyspark.sql import types as T
    vtype = T.BinaryType() if value_type == "binary" else T.StringType()
    reader = (spark.readStream.schema(record_schema(vtype))
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(folder)


def stream_distinct_records(records: DataFrame) -> DataFrame:
    """Drop repeated positions from a record stream, however late a copy arrives.

    The state keeps every position seen, so it grows with the number of
    records (three small values each).  A stream read straight from Kafka has
    unique positions and needs no such step.
    """
    return records.dropDuplicates(POSITION)
