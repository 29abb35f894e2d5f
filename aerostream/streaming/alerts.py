"""Running per-hour alert counters over a stream of flights.

Every flight adds one to the counter of its hour of day; counters are never
reset.  Each flight that lifts its hour beyond the threshold raises one
alert, so an hour whose counter goes from ``before`` to ``after`` in a
micro-batch yields the alerts ``max(before, threshold)+1 .. after``.

Per micro-batch the flights are first counted per hour (a partial
aggregate, so no hour's flights gather in one task), the counters of the
previous batch are added, the alerts are expanded in bounded chunks, and the
alerts and the new counters are published under the batch id.  A replayed
batch recomputes from the previous batch's counters and replaces its own
output, so restarts neither lose nor repeat an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostream.operators.flights import DEFAULT_THRESHOLD, expand_alerts
from aerostream.sinks.writers import write_batch
from aerostream.streaming.runs import start_batches


def _previous_counters(batch: DataFrame, counters: str, batch_id: int) -> DataFrame | None:
    """The counters after the batch before; an error if they are lost, since counting anew would repeat alerts."""
    if batch_id == 0:
        return None
    return batch.sparkSession.read.parquet(f"{counters}/batch_id={batch_id - 1}").where("hour IS NOT NULL")


def advance_counters(hours: DataFrame, previous: DataFrame | None) -> DataFrame:
    """New counters per hour: ``hour, before, after`` for every known hour."""
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    if previous is None:
        return counts.select("hour", F.lit(0).cast("bigint").alias("before"),
                             F.col("n").alias("after"))
    prev = previous.select("hour", F.col("count").alias("before"))
    merged = prev.join(counts, "hour", "full_outer")
    before = F.coalesce(F.col("before"), F.lit(0)).cast("bigint")
    return merged.select("hour", before.alias("before"),
                         (before + F.coalesce(F.col("n"), F.lit(0))).alias("after"))


def running_hour_alerts(hours: DataFrame, alerts: str, counters: str, checkpoint: str,
                        threshold: int = DEFAULT_THRESHOLD,
                        trigger: str | None = None) -> StreamingQuery:
    """Start the alert job over a stream with an ``hour`` column."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The counters are one row per hour; keep them for both writes.
        batch = batch.where("hour IS NOT NULL")
        state = advance_counters(batch, _previous_counters(batch, counters, batch_id)).cache()
        try:
            write_batch(expand_alerts(state, threshold), batch_id, alerts)
            # A row without an hour marks the batch as written, also when no flight has come yet.
            marker = batch.sparkSession.range(1).select(F.lit(None).cast(batch.schema["hour"].dataType), F.lit(0).cast("bigint"))
            write_batch(state.select("hour", F.col("after").alias("count")).union(marker), batch_id, counters)
        finally:
            state.unpersist()

    return start_batches(hours.select("hour"), publish, checkpoint, trigger=trigger)
