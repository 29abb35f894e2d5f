"""A table of what the batches of running streams did.

Add a :class:`BatchLog` to the session's listeners, and every batch of every
stream leaves one row: how many records it took, where it began and ended in
each source, and how long it ran.  A batch that failed leaves its error.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from aerostream.sinks.writers import read_published

PLACE = ["query", "batch", "outcome"]
ROW = "name STRING, run STRING, records BIGINT, millis BIGINT, began STRING, ended STRING, error STRING, query STRING, batch BIGINT, outcome STRING"
DONE, FAILED = "done", "failed"


class BatchLog(StreamingQueryListener):
    """Writes the table under ``path``.

    A row is kept per stream, batch and outcome, so a batch that a restarted
    stream reports again replaces its row, and a batch that fails and then
    succeeds has one of each.  ``query`` is the id that a stream keeps with
    its checkpoint.  Each row is a small file of its own; streams with very
    short triggers should have the table rewritten now and then.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def _write(self, **values) -> None:
        names = [column.split()[0] for column in ROW.split(", ")]
        row = self.spark.createDataFrame([tuple(values.get(n) for n in names)], ROW).coalesce(1)
        row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PLACE).parquet(self.path)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if "addBatch" not in p.durationMs:  # looked for new records and found none
            return
        began, ended = (json.dumps([getattr(s, side) for s in p.sources]) for side in ("startOffset", "endOffset"))
        self._write(name=p.name, run=str(p.runId), records=p.numInputRows, millis=p.batchDuration, began=began, ended=ended,
                    query=str(p.id), batch=p.batchId, outcome=DONE)

    def onQueryTerminated(self, event) -> None:
        if event.exception is None:
            return
        done = batches(self.spark, self.path).where((F.col("query") == str(event.id)) & (F.col("outcome") == DONE))
        last = done.agg(F.max("batch")).first()[0]
        self._write(run=str(event.runId), error=event.exception, query=str(event.id), batch=0 if last is None else last + 1, outcome=FAILED)


def batches(spark: SparkSession, path: str) -> DataFrame:
    """The table that a :class:`BatchLog` writes under ``path``."""
    return read_published(spark, path, ROW)
