"""Consecutive places of rows inside their groups, whatever the size of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostream.llm.tables import stored


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``place``, from 0 within each value of ``group``, and ``members``, the group's number of rows.

    ``group`` must not be null.  Rows are sorted into ranges, so a large group
    is spread over tasks; ranges are counted per group, and only these counts
    meet.  Rows that agree in ``order`` share out their places in any way.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()))
    keys = [group, *order, "_row"]
    rows = stored(rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                  .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()))
    ahead = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select(group, "_part", (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) - F.col("_first")).alias("_shift"),
                      F.sum("_n").over(Window.partitionBy(group)).alias("members")))
    return (rows.join(counts, [group, "_part"]).withColumn("place", F.col("_row") + F.col("_shift"))
            .drop("_row", "_part", "_shift"))
