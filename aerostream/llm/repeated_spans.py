"""Remove passages that repeat across documents: runs of consecutive sentences.

A run has at least ``SENTENCES`` sentences and ``WORDS`` words; a sentence
counts once more for every ``LONG_SENTENCE`` words.  For every sentence, the
shortest run that starts with it and the shortest one that ends with it are
hashed, so these cover each sentence of any longer run.  Runs with equal words
anywhere in the corpus are copies.  The first one (by document id, then place)
stays, and all sentences that any later one covers go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.llm.tables import hash_filter, packed, passes, stored, table
from aerostream.llm.words import SPACED, Words, run_hashes, words

SENTENCES = 2
WORDS = 12
LONG_SENTENCE = 25


def sentence_limits(part: Words) -> np.ndarray:
    """Word positions at which sentences start, and the end of the last one.

    A sentence ends after a word with ``.``, ``!`` or ``?`` at its end, at a line feed and at the end of its text.
    """
    last = np.isin(part.text[part.ends - 1], np.frombuffer(b".!?", np.uint8))
    lines = np.searchsorted(part.starts, np.flatnonzero(part.text == 10))
    first = np.zeros(len(part.starts) + 1, bool)
    first[1:] = last
    first[lines] = True
    first[part.limits] = True
    return np.flatnonzero(first)


def _spans(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row of the chunk, first sentence in its text, number of sentences and hash of every run."""
    limits = sentence_limits(part)
    none = np.zeros(0, np.int64)
    if len(limits) < 2:
        return none, none, none, np.zeros(0, np.uint64)
    sizes = np.diff(limits)
    weight = np.concatenate([[0], np.cumsum(1 + sizes // LONG_SENTENCE)])
    start = np.arange(len(sizes))
    end = np.maximum(np.searchsorted(weight, weight[:-1] + SENTENCES), np.searchsorted(limits, limits[:-1] + WORDS))
    row = np.searchsorted(part.limits, limits[:-1], "right") - 1
    text_start = np.searchsorted(limits, part.limits)
    fits = end <= text_start[row + 1]

    last_end = start + 1
    last_start = np.minimum(np.searchsorted(weight, weight[1:] - SENTENCES, "right"), np.searchsorted(limits, limits[1:] - WORDS, "right")) - 1
    new = (last_start >= text_start[row]) & (end[last_start] != last_end)  # the others are there by their first sentence
    start, end, row = (np.concatenate(both) for both in ((start[fits], last_start[new]), (end[fits], last_end[new]), (row[fits], row[new])))
    return row, start - text_start[row], end - start, run_hashes(part.hashes, limits[start], limits[end])


def _find(found=None):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch["text"], SPACED):
                row, start, size, span = _spans(part)
                if found is not None:
                    kept = passes(found.value, span)
                    row, start, size, span = row[kept], start[kept], size[kept], span[kept]
                take = pa.array(part.first_row + row)
                yield pa.record_batch({"span": span.view(np.int64), "doc_id": batch["doc_id"].take(take),
                                       "text_hash": batch["text_hash"].take(take),
                                       "start": start.astype(np.int32), "size": size.astype(np.int32)})
    return find


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Every run that is not the first of its kind: ``doc_id, text_hash, start, size`` (in sentences)."""
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = f"span long, doc_id {documents.schema['doc_id'].dataType.simpleString()}, text_hash long, start int, size int"
    place = F.struct("doc_id", "text_hash", "start")
    first = stored(texts.mapInArrow(_find(), schema).groupBy("span")
                   .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    found = documents.sparkSession.sparkContext.broadcast(hash_filter(first.select("span"), bits=24))
    again = texts.mapInArrow(_find(found), schema)
    return again.join(first, "span").where(~place.eqNullSafe(F.col("first"))).select("doc_id", "text_hash", "start", "size")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, covered = batch["text"].to_pylist(), batch["covered"]
        count, removed = np.zeros((2, len(texts)), np.int64)
        for part in words(batch["text"], SPACED):
            limits = sentence_limits(part)
            text_start = np.searchsorted(limits, part.limits)
            count[part.first_row:part.first_row + len(part.limits) - 1] = np.diff(text_start)
            for i in range(len(part.limits) - 1):
                row = part.first_row + i
                if not covered[row].is_valid:
                    continue
                gone = np.zeros(text_start[i + 1] - text_start[i], bool)
                gone[covered[row].values.to_numpy()] = True
                removed[row] = gone.sum()
                first = part.starts[limits[text_start[i]:text_start[i + 1]]]
                raw = texts[row].encode()
                edges = np.append(first - first[0] + len(raw) - len(raw.lstrip(b" \t\n\v\f\r")), len(raw))
                texts[row] = b"".join(raw[a:b] for a, b, g in zip(edges[:-1], edges[1:], gone, strict=True) if not g).decode()
        out = batch.drop_columns(["covered"])
        out = out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        yield out.append_column("n_sentences", pa.array(count)).append_column("n_removed", pa.array(removed))


def remove_repeated_spans(documents: DataFrame) -> DataFrame:
    """All documents with their columns, repeated passages cut out, and ``n_sentences`` and ``n_removed``.

    Texts without repeated passages stay as they are, null and empty ones
    included.  An exact copy of an earlier document loses all its sentences if
    together they are long enough for a run.  Rows equal in ``doc_id`` and text count as one document.
    """
    covered = repeated_spans(documents).groupBy("doc_id", "text_hash").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("size") - 1)))).alias("covered")).alias("found")
    rows = documents.drop("n_sentences", "n_removed", "covered")
    keyed = packed(rows, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")).alias("all")
    same = F.col("all.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.col("all.text_hash") == F.col("found.text_hash"))
    marked = keyed.join(covered, same, "left").select("row.*", "covered")
    return marked.mapInArrow(_cut, rows.schema.add("n_sentences", "long").add("n_removed", "long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document already has."""
    return remove_repeated_spans(table(spark, folder, "documents").select("doc_id", "text"))
