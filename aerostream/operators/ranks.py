"""Running values and exact percentiles that no single task has to hold a whole group for."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OFFSET_BLOCK = 1 << 20


def over_smaller_offsets(records: DataFrame, log: Sequence[str], aggregate: Callable[[Column], Column],
                         value: Column, name: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``name``: the aggregate of ``value`` over the records of the same log with a smaller offset.

    ``aggregate`` is ``F.max`` or ``F.sum``.  Offsets are cut into blocks, so
    the records of one log are sorted by many tasks; only one row per block
    is sorted for the whole log.  Offsets must be unique within a log.
    """
    rows = records.withColumns({"_value": value, "_block": F.floor(F.col("offset") / block)})
    blocks = rows.groupBy(*log, "_block").agg(aggregate(F.col("_value")).alias("_all"))
    earlier = Window.partitionBy(*log).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*[F.col(c).alias(f"_{c}") for c in log], F.col("_block").alias("_of"),
                           aggregate(F.col("_all")).over(earlier).alias("_blocks"))
    within = Window.partitionBy(*log, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", aggregate(F.col("_value")).over(within))
    same = F.col("_block") == F.col("_of")
    for c in log:
        same = same & (F.col(c) == F.col(f"_{c}"))
    # One of the two is null at the start of a log and of a block.
    total = F.greatest("_blocks", "_within") if aggregate is F.max else F.coalesce(
        F.col("_blocks") + F.col("_within"), "_blocks", "_within")
    return rows.join(blocks, same).select(*records.columns, total.alias(name))


def with_running_count(counts: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add ``_up_to`` and ``_known``: rows of the group with a value up to this one, and with any value.

    ``counts`` holds one row per group and value with the number of rows ``n``.
    """
    known = F.when(F.col(value).isNotNull(), F.col("n"))
    rows = Window.partitionBy(*group)
    return counts.withColumns({"_up_to": F.sum(known).over(rows.orderBy(value)), "_known": F.sum(known).over(rows)})


def percentile(value: str, percent: int) -> Column:
    """Aggregate over :func:`with_running_count`: the smallest value that ``percent`` % of the values don't exceed."""
    return F.min(F.when(F.col("_up_to") * 100 >= F.col("_known") * percent, F.col(value)))
