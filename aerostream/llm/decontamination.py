"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW`` consecutive words (an item
with fewer words is one window).  Seen as a set of short word shingles, a
window can only occur where all its shingles do, so it is enough to look for
its rarest one: that is the prefix needed for full containment.  One pass over
the documents counts how frequent the windows' shingles are, a second emits the
places of each window's rarest shingle with the words around it.  These join
the windows; places where the window would not fit into the text fall away,
and the words themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostream.llm.tables import hash_filter, packed, passes, stored, table
from aerostream.llm.words import ALNUM, count_words, shingles, starts_within, words

WINDOW = 10
SHINGLE = 3


def _signed(hashes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(hashes).view(np.int64)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["item_id"].to_pylist()
        for part in words(batch["text"], ALNUM):
            rows = []
            for i, (start, end) in enumerate(zip(part.limits[:-1], part.limits[1:], strict=True)):
                size = min(WINDOW, end - start)
                for at in range(start, end - size + 1) if size else ():
                    found = part.hashes[at:at + size]
                    rows.append((ids[part.first_row + i], _signed(found), _signed(shingles(found, min(SHINGLE, size)))))
            kinds = pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["item_id", "words", "shingles"])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.drop_columns(["text"]).append_column("n_words", pa.array(count_words(batch["text"], ALNUM)))


def _places(found: np.ndarray, hashes: np.ndarray, limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word positions and hashes of all shingles that the filter lets pass."""
    for size in range(1, SHINGLE + 1):
        at = starts_within(limits, size)
        if len(at):
            tokens = shingles(hashes, size)[at]
            kept = passes(found, tokens)
            yield at[kept], tokens[kept]


def _count(found):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [t for part in words(batch["text"], ALNUM) for _, t in _places(found.value, part.hashes, part.limits)]
            distinct, n = np.unique(np.concatenate(tokens or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.record_batch({"shingle": _signed(distinct), "n": n.astype(np.int64)})
    return count


def _occurrences(found):
    """Places of wanted shingles: position, words in the text, and the words that a window around it could have."""
    reach = WINDOW - 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch["text"], ALNUM):
                padded = np.concatenate([np.zeros(reach, np.uint64), part.hashes, np.zeros(reach, np.uint64)])
                for at, tokens in _places(found.value, part.hashes, part.limits):
                    row = np.searchsorted(part.limits, at, "right") - 1
                    around = padded[at[:, None] + np.arange(2 * reach + 1)]
                    take = pa.array(part.first_row + row)
                    yield pa.record_batch({
                        "doc_id": batch["doc_id"].take(take), "text_hash": batch["text_hash"].take(take),
                        "shingle": _signed(tokens), "at": at - part.limits[row],
                        "n_words": part.limits[row + 1] - part.limits[row],
                        "around": pa.ListArray.from_arrays(
                            pa.array(np.arange(len(at) + 1, dtype=np.int32) * (2 * reach + 1)), pa.array(_signed(around.ravel())))})
    return find


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of a window: ``doc_id, text_hash, start, length`` (in words) and ``item_id``, which may be null."""
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = stored(items.mapInArrow(_item_windows, "item_id string, words array<long>, shingles array<long>").distinct())
    wanted = windows.select("item_id", "words", F.posexplode("shingles").alias("offset", "shingle"))

    found = spark.sparkContext.broadcast(hash_filter(wanted.select("shingle")))
    counts = (texts.select("text").mapInArrow(_count(found), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    rarest = stored(wanted.join(counts, "shingle", "left").groupBy("item_id", "words")
                    .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("key"))
                    .where("key.n > 0").select("item_id", "words", "key.shingle", "key.offset"))

    found = spark.sparkContext.broadcast(hash_filter(rarest.select("shingle")))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    places = texts.mapInArrow(_occurrences(found), f"doc_id {id_type}, text_hash long, shingle long, at long, n_words long, around array<long>")
    start, length = F.col("at") - F.col("offset"), F.size("words")
    fits = (start >= 0) & (start + length <= F.col("n_words"))
    same = F.slice("around", WINDOW - F.col("offset"), length) == F.col("words")
    return places.join(rarest, "shingle").where(fits & same).select(
        "doc_id", "text_hash", start.alias("start"), length.cast("long").alias("length"), "item_id")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, text_hash, n_words, n_hit, n_items, items_sha256, contaminated``.

    A word is hit if it lies in an occurrence of any window.  Null and empty
    texts have no words; documents or items that repeat give the same answer
    each time; items without an id or without words are left out.  Empty tables
    are fine on either side.
    """
    hits = benchmark_hits(documents, benchmark.where("item_id IS NOT NULL"))
    key = ["doc_id", "text_hash"]
    found = hits.groupBy(*key, "start", "length").agg(F.collect_set("item_id").alias("items"))
    end = F.col("start") + F.col("length")
    before = Window.partitionBy(*key).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    items = F.sort_array(F.array_distinct(F.flatten(F.collect_set("items"))))
    per_text = (found.withColumn("fresh", fresh).groupBy(*key)
                .agg(F.sum("fresh").alias("n_hit"), items.alias("items"))
                .select(*[F.col(c).alias(f"_{c}") for c in key], "n_hit", "items"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    counted = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _sizes, f"doc_id {id_type}, text_hash long, n_words long")
    joined = counted.join(per_text, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                         F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                         F.col("n_hit").isNotNull().alias("contaminated"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns; items without an id count too."""
    leaks = benchmark_hits(documents, benchmark).select("doc_id", "text_hash").distinct().alias("leak")
    keyed = packed(documents, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")).alias("all")
    same = F.col("all.doc_id").eqNullSafe(F.col("leak.doc_id")) & (F.col("all.text_hash") == F.col("leak.text_hash"))
    return keyed.join(leaks, same, "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, to keep test answers out of training data."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_hash")
