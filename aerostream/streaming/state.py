"""The saved state of any stream, as of any commit, read without touching the stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def saved_state(spark: SparkSession, checkpoint: str, commit: int | None = None, operator: int = 0, variable: str | None = None) -> DataFrame:
    """``key`` and ``value`` (structs) of every entry of a stateful operator, as of the last commit or an earlier one.

    Operators are numbered from the source on; logic per key names its state by ``variable``.  ``where`` on ``key`` looks up single entries.
    """
    reader = spark.read.format("statestore").option("operatorId", operator)
    if variable is not None:
        reader = reader.option("stateVarName", variable)
    if commit is not None:
        reader = reader.option("batchId", int(commit))
    return reader.load(checkpoint).select("key", "value")


def state_changes(spark: SparkSession, checkpoint: str, first: int, last: int, operator: int = 0, variable: str | None = None) -> DataFrame:
    """The keys whose value differs between two commits: ``key, before, after``; null where there is no entry.

    Keys and values of a single field stand for themselves, others are structs.
    """
    def plain(entries: DataFrame, part: str) -> Column:
        fields = entries.schema[part].dataType.fieldNames()
        return F.col(part)[fields[0]] if len(fields) == 1 else F.col(part)

    def at(commit: int, name: str) -> DataFrame:
        entries = saved_state(spark, checkpoint, commit, operator, variable)
        return entries.select(plain(entries, "key").alias("key"), F.struct(plain(entries, "value").alias("value")).alias(name))

    old, new = at(first, "old").alias("a"), at(last, "new").alias("b")
    changed: Column = ~F.col("old").eqNullSafe(F.col("new"))
    return old.join(new, F.col("a.key").eqNullSafe(F.col("b.key")), "full_outer").where(changed).select(
        F.coalesce("a.key", "b.key").alias("key"), F.col("old.value").alias("before"), F.col("new.value").alias("after"))
