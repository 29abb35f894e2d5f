"""Connected components of a large graph: the smallest node that each node can reach."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostream.llm.tables import stored


def _join_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node of one partition's edges straight to the smallest node it reaches within them."""
    low: dict[int, int] = {}

    def root(node: int) -> int:
        while low.setdefault(node, node) != node:
            low[node] = low[low[node]]
            node = low[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            low[max(a, b)] = min(a, b)
    found = [(node, root(node)) for node in low]
    yield pa.record_batch({"a": pa.array([n for n, r in found if n != r], pa.int64()),
                           "b": pa.array([r for n, r in found if n != r], pa.int64())})


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` (longs) between different nodes.

    Edges become stars around the smallest node, first inside each partition,
    then across partitions: every node passes the smallest neighbour on to its
    larger ones and to itself.  A graph that fits one partition needs no second
    round.  Neighbour lists are never gathered.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    while True:
        edges = stored(edges.distinct().mapInArrow(_join_stars, "a long, b long").distinct())
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
        open_ = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("n")).where("up > 1 OR (up = 1 AND n > 1)")
        if open_.isEmpty():
            break
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low")).where("a > b")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
