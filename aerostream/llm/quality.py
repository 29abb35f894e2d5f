"""Choose training documents by importance resampling on hashed n-grams (n = 1).

Two models of hashed words are compared: one of target texts (labelled good and
harmless) and one of all raw texts.  The logarithm of their ratio, added up over
a passage, says how much likelier the passage is among target texts.  Words
count once as written, which shows odd symbols, and once as bare letters and
digits, which shows bad words whatever stands around them.  A document weighs as
much as its worst passage in either form, so neither length nor a good rest hides
one bad paragraph.  Adding Gumbel noise to the weights and keeping the highest is
sampling without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.llm.tables import stored, table
from aerostream.llm.words import ALNUM, SPACED, words

FORMS = (SPACED, ALNUM)
BUCKETS = 1 << 20  # for each form
PASSAGE = 64  # words
SMOOTHING = 2.0
#: Weights are taken to this power, so that fewer doubtful documents are drawn.
SHARPNESS = 3.0
#: About so many target documents, at most, teach the target model; their ids are sent to every task.
TARGETS = 1 << 17


def _buckets(hashes: np.ndarray, form: int) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64) + form * BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, len(FORMS) * BUCKETS), np.int64)
    for batch in batches:
        wanted = batch["target"].to_numpy(zero_copy_only=False)
        for form, inside in enumerate(FORMS):
            for part in words(batch["text"], inside):
                buckets = _buckets(part.hashes, form)
                np.add.at(raw, buckets, 1)
                of_target = np.repeat(wanted[part.first_row:part.first_row + len(part.limits) - 1], np.diff(part.limits))
                np.add.at(target, buckets[of_target], 1)
    used = np.flatnonzero(raw)
    yield pa.record_batch({"bucket": used, "raw": raw[used], "target": target[used]})


def log_ratios(documents: DataFrame) -> np.ndarray:
    """Per bucket, the logarithm of target frequency over raw frequency, from all rows of ``text`` and ``target``.

    Rare buckets are drawn towards 0.  The driver gets one row per bucket.
    """
    counts = (documents.select("text", "target").mapInArrow(_count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow().to_pandas())
    raw, target = np.zeros((2, len(FORMS) * BUCKETS))
    raw[counts["bucket"].astype(int)], target[counts["bucket"].astype(int)] = counts["raw"], counts["target"]
    expected = raw * (target.sum() / max(1.0, raw.sum()))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def _weigh(ratios):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = np.full(batch.num_rows, np.inf)
            for form, inside in enumerate(FORMS):
                for part in words(batch["text"], inside):
                    sizes = np.diff(part.limits)
                    passages = -(-sizes // PASSAGE)
                    row = np.repeat(np.arange(len(sizes)), passages)
                    number = np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)
                    if len(row):
                        value = ratios.value[_buckets(part.hashes, form)]
                        np.minimum.at(weight, part.first_row + row, np.add.reduceat(value, part.limits[row] + number * PASSAGE))
            weight[np.isinf(weight)] = -np.inf
            yield batch.drop_columns(["text"]).append_column("log_weight", pa.array(weight))
    return weigh


def uniform(seed: int, *columns: str) -> Column:
    """A number between 0 and 1 fixed by the seed and the row's values."""
    return (F.xxhash64(F.lit(seed), *columns).cast("double") / 2.0**64 + 0.5) * (1 - 2e-16) + 1e-16


def _teachers(targets: DataFrame, seed: int) -> DataFrame:
    """All distinct ids of target documents, or a random choice of about ``TARGETS`` where there are more."""
    ids = targets.select("doc_id").where("doc_id IS NOT NULL").distinct()
    return ids.where(uniform(seed + 1, "doc_id") <= TARGETS / max(TARGETS, ids.count()))


def resample(documents: DataFrame, targets: DataFrame, share: float, seed: int = 23) -> DataFrame:
    """Sample ``share`` of the documents: ``doc_id, log_weight`` of each one kept.

    ``documents`` has ``doc_id`` and ``text``, ``targets`` the ``doc_id`` of target
    documents.  The model of raw text counts all documents, that of target text up
    to about ``TARGETS``, so texts are never shuffled.  Texts that are null, empty
    or without words have no weight and are never kept.  Without target texts all
    weights are about equal and the sample is uniform.  Ties go by ``doc_id``; rows
    that repeat are drawn together.
    """
    rows = documents.select("doc_id", "text")
    taught = rows.join(F.broadcast(_teachers(targets, seed).withColumn("target", F.lit(True))), "doc_id", "left").withColumn(
        "target", F.coalesce("target", F.lit(False)))
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(taught))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(_weigh(ratios), f"doc_id {id_type}, log_weight double")
    key = F.col("log_weight") * SHARPNESS - F.log(-F.log(uniform(seed, "doc_id")))
    keyed = stored(weighed.withColumn("key", key))
    return top_share(keyed, "key", share).select("doc_id", "log_weight")


def top_share(rows: DataFrame, key: str, share: float) -> DataFrame:
    """The given share of the rows with the highest finite keys, found by halving the range of keys.

    Each step counts the rows above a few hundred bounds at once, so no task or driver sorts them.
    """
    n, low, high = rows.agg(F.count(F.lit(1)), F.min(F.when(F.col(key) > -np.inf, F.col(key))), F.max(key)).first()
    wanted = round(n * share)
    if not wanted or low is None:
        return rows.limit(0)
    above, cut = 0, low
    while high > low:
        width = (high - low) / 256
        step = F.least(F.floor((F.col(key) - low) / width), F.lit(255))
        inside = rows.where((F.col(key) >= low) & (F.col(key) <= high)).groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
        for part in inside:
            if above + part["count"] >= wanted:
                break
            above += part["count"]
        else:
            break
        cut = low + part.step * width
        if part["count"] == 1 or not low < cut + width < high:
            break
        low, high = cut, cut + width
    return rows.where(F.col(key) >= cut)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents to train on: as many as the labels say are good and harmless, and like those."""
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("target"))
    share = labels.agg(F.avg(F.col("target").cast("double"))).first()[0]
    return resample(table(spark, folder, "documents"), labels.where("target"), share or 0.0)
