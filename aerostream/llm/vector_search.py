"""Exact top-k inner products with a uniform threshold in three phases.

Vectors are cut into ``SEGMENTS`` runs of components.  A score is the sum of one
partial score per segment, so a total of t needs some partial score of t /
SEGMENTS or more.

1. Every block of vectors lists its best partial scores for each query with
   their totals.  The k-th best total of a query is a safe cutoff.
2. The cutoffs go back to all blocks, which collect each vector with a partial
   score of at least the cutoff's share.
3. Their totals are computed exactly, and the k best are the answer.

Queries and vectors meet in blocks, one pair of blocks per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostream.llm.tables import stored, table

K = 20
SEGMENTS = 2
BLOCK = 4096  # vectors
SCALE = 64


def _matrix(vectors: pa.ListScalar, rows: int) -> np.ndarray:
    return vectors.values.to_numpy().reshape(rows, -1).astype(np.float64)


def _partial(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Partial scores: segment by query by vector.  Integers below 2**53 stay exact in floating point."""
    cuts = np.linspace(0, vectors.shape[1], SEGMENTS + 1).astype(int)
    return np.stack([queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:], strict=True)])


def _pairs(pick: Callable[[np.ndarray, np.ndarray, np.ndarray | None], np.ndarray]):
    """Apply ``pick`` to every pair of blocks and send on the chosen entries with their totals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, asking = batch["ids"][i].values.to_numpy(), batch["q_ids"][i].values.to_numpy()
                vectors, queries = _matrix(batch["vectors"][i], len(ids)), _matrix(batch["q_vectors"][i], len(asking))
                cutoffs = batch["q_cutoffs"][i].values.to_numpy() if "q_cutoffs" in batch.schema.names else None
                for at in range(0, len(asking), 256):
                    part = _partial(queries[at:at + 256], vectors)
                    own = asking[at:at + 256, None] == ids
                    part[:, own] = -np.inf
                    query, vector = np.nonzero(pick(part, own, None if cutoffs is None else cutoffs[at:at + 256]))
                    yield pa.record_batch({"query_id": asking[at + query], "vec_id": ids[vector],
                                           "score": part[:, query, vector].sum(axis=0).astype(np.int64)})
    return run


def _best_partial(k: int):
    def pick(part: np.ndarray, own: np.ndarray, _) -> np.ndarray:
        if part.shape[2] <= k:
            return ~own
        chosen = np.zeros(part.shape[1:], bool)
        for scores in part:
            np.put_along_axis(chosen, np.argpartition(scores, -k, axis=1)[:, -k:], True, axis=1)
        return chosen & ~own
    return pick


def _above_share(part: np.ndarray, own: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    return (part.max(axis=0) * SEGMENTS >= cutoffs[:, None]) & ~own


def _blocks(vectors: DataFrame, blocks: int, prefix: str = "", *more: str) -> DataFrame:
    """One row per block of about BLOCK vectors."""
    rows = F.collect_list(F.struct("vec_id", "vector", *more))
    packed = vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(f"{prefix}block")).agg(rows.alias("rows"))
    return packed.select(f"{prefix}block", F.col("rows.vec_id").alias(f"{prefix}ids"), F.flatten("rows.vector").alias(f"{prefix}vectors"),
                         *[F.col(f"rows.{c}").alias(f"{prefix}{c}s") for c in more])


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """Each query's ``k`` best other rows: ``query_id, rank, vec_id, score``.

    ``vectors`` has unique ``vec_id`` and ``embedding``.  Components are taken as
    ``floor(64 * x)``; a score is the inner product of these integers, and ties go
    to the smaller ``vec_id``.  Vectors that are null, empty or hold a null or
    infinite component take no part, nor do those of another length than most.
    With fewer than ``k`` other vectors a query gets them all.
    """
    wide = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    valid = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), wide.alias("vector"), is_query.alias("asks"))
    valid = stored(valid)
    width = valid.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return valid.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    valid = valid.where(F.size("vector") == width[0])
    n, asking = valid.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = -(-n // BLOCK), max(1, -(-asking // BLOCK))
    candidates = stored(_blocks(valid, blocks))
    queries = valid.where("asks")

    def meet(asked: DataFrame) -> DataFrame:
        everywhere = asked.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
        return candidates.repartition(max(blocks, 1), "block").join(everywhere, "block")

    found = "query_id long, vec_id long, score long"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = meet(_blocks(queries, query_blocks, "q_")).mapInArrow(_pairs(_best_partial(k)), found)
    ranked = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # A query with fewer than k entries has seen all vectors there are.
    cutoffs = ranked.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score").cast("double")).alias("cutoff"))
    known = queries.join(cutoffs, queries["vec_id"] == cutoffs["query_id"], "left").select(
        "vec_id", "vector", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff"))
    second = meet(_blocks(known, query_blocks, "q_", "cutoff")).mapInArrow(_pairs(_above_share), found)
    return (second.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The most similar embeddings of every twentieth one."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
