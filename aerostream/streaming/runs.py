"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def trigger_args(trigger: str | None) -> dict:
    """``None`` or ``"available-now"`` drains what is there; else a processing interval."""
    if trigger in (None, "available-now"):
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, as logic per key with timers needs; the session's setting comes back."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before:
            spark.conf.set(STATE_STORE, before)
        else:
            spark.conf.unset(STATE_STORE)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a draining query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def start_batches(stream: DataFrame, handler, checkpoint: str | None, mode: str = "append",
                  trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch of ``stream``."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).trigger(**trigger_args(trigger))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.start()
