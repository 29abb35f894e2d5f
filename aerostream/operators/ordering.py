"""Gap-free positions in a seeded pseudo-random order.

Publishing records out of time order needs a permutation that depends only
on a seed and on the rows, never on how the input happens to be split.  The
order is the 64-bit hash of (seed, row), ties between different rows broken
by the row's own columns.  Identical rows are interchangeable, so a random
tie-breaker among them only balances the range partitions (a group of copies
may be very large) without changing the result.

Positions ``0..n-1`` come from a distributed sort plus per-partition counts:
the sorted rows are materialised once in the checkpoint folder, each sort
partition is counted, and a prefix sum over the (few) partition counts gives
every partition its first position.  No step gathers rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostream.session import checkpoint_root


def seeded_order_key(df: DataFrame, seed: int, columns: list[str] | None = None):
    cols = columns or df.columns
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def assign_positions(df: DataFrame, order: list, position: str = "position") -> DataFrame:
    """Add 0-based gap-free ``position`` following the sort order ``order``."""
    checkpoint_root(df.sparkSession)  # the sorted rows are materialised below it
    sorted_rows = df.orderBy(*order)
    tagged = (sorted_rows.withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # One row per sort partition: bounded by the partition count, not the data.
    placed = tagged.join(F.broadcast(starts), "_pid")
    pos = (F.col("_start") + F.col("_row") - F.col("_first")).cast("bigint").alias(position)
    return placed.select(pos, *[c for c in df.columns])


def shuffle_rows(df: DataFrame, seed: int, position: str = "position") -> DataFrame:
    """Every row once, with its place in the pseudo-random order fixed by ``seed``."""
    cols = df.columns
    order = [seeded_order_key(df, seed, cols), *[F.col(c) for c in cols], F.rand(int(seed))]
    return assign_positions(df, order, position)
