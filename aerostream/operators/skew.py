"""Equi-joins that stay balanced when a few keys hold most of the rows.

A join sends every row of a key to one task, so a key holding a third of the
rows would make one task do a third of the work.  Here each side's heavy keys
are found with a summary of frequent items: every task keeps a small one and
Spark merges them, so no rows move.  A heavy key is cut into as many parts as
its share of the rows calls for, on either side, and the join works on pairs
of parts: a row lies in one part of its own side and is copied for each part
of the other side.  Every pair of rows still meets exactly once.

The shares only steer how work is spread, never the result, so estimates do.
Both sides must see the same shares, though, which is why they are fetched:
there are at most as many heavy keys as tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_ROWS = 100_000  # a part this small is not worth cutting
MOST_TRACKED = 1_000_000  # the most keys that Spark's summary can follow

Parts = dict[object, int]


def heavy_keys(rows: DataFrame, key: str, tasks: int | None = None, least: int = LEAST_ROWS) -> Parts:
    """The keys that hold more rows than one of ``tasks`` equal tasks would, with the number of parts for each.

    ``tasks`` is the session's number of shuffle partitions unless given.
    Null keys are ignored; no key with ``least`` rows or fewer is heavy.
    """
    tasks = min(tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MOST_TRACKED)
    summary = F.call_function("approx_top_k", F.col(key), F.lit(tasks), F.lit(min(50 * tasks, MOST_TRACKED)))
    found = rows.where(F.col(key).isNotNull()).agg(F.count(F.lit(1)).alias("rows"), summary.alias("top")).first()
    room = max(found["rows"] / tasks, least)
    return {k["item"]: math.ceil(k["count"] / room) for k in found["top"] if k["count"] > room}


def part_table(spark: SparkSession, left: Parts, right: Parts, key_type: str) -> DataFrame:
    """The heavy keys of both sides as a table ``heavy, left_parts, right_parts``."""
    rows = [(k, left.get(k, 1), right.get(k, 1)) for k in sorted(left.keys() | right.keys())]
    return spark.createDataFrame(rows, f"heavy {key_type}, left_parts int, right_parts int")


def dealt(rows: DataFrame, key: str, identity: Sequence[Column], parts: DataFrame, side: str,
          copied: Column | None = None) -> DataFrame:
    """Add the pair of parts, ``left_part`` and ``right_part``, in which a row takes part.

    ``side`` is ``left`` or ``right``.  ``identity`` decides a row's part on its
    own side, so a repeated task deals alike.  Rows that are not ``copied``
    stay single.
    """
    other = "right" if side == "left" else "left"
    found = rows.join(F.broadcast(parts), F.col(key) == F.col("heavy"), "left")
    own = F.pmod(F.xxhash64(*identity), F.coalesce(f"{side}_parts", F.lit(1))).cast("int")
    last = F.coalesce(f"{other}_parts", F.lit(1)) - 1
    if copied is not None:
        last = F.when(copied, last).otherwise(0)
    return found.withColumns({f"{side}_part": own, f"{other}_part": F.explode(F.sequence(F.lit(0), last))}).drop(*parts.columns)


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_identity: Sequence[Column],
                right_identity: Sequence[Column], parts: DataFrame) -> DataFrame:
    """Inner equi-join ``left_key == right_key`` with heavy keys cut as ``parts`` says; returns the columns of both sides.

    Works on tables and on streams; a stream must be given the same ``parts``
    whenever it starts again, since its saved state is laid out by them.
    """
    l = dealt(left, left_key, left_identity, parts, "left").withColumnsRenamed({"left_part": "_l1", "right_part": "_r1"})
    r = dealt(right, right_key, right_identity, parts, "right").withColumnsRenamed({"left_part": "_l2", "right_part": "_r2"})
    same = (F.col(left_key) == F.col(right_key)) & (F.col("_l1") == F.col("_l2")) & (F.col("_r1") == F.col("_r2"))
    return l.join(r, same, "inner").drop("_l1", "_r1", "_l2", "_r2")
