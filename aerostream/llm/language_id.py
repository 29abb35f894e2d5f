"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text inside the tasks and adds
the counts up in Spark.  The driver gets one number per language and hash
bucket, whatever the size of the corpus, and broadcasts the logarithms; texts
are scored in numpy, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.llm.tables import table
from aerostream.llm.words import chunks, text_buffer

NGRAMS = (2, 3)
BUCKETS = 1 << 15
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray  # language by bucket


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, limits of the rows and n-gram buckets (a row of them per n-gram size) of some texts at a time.

    Every text is framed by null characters, so that its first and last letters count as such.
    """
    data, limits = text_buffer(texts)
    for row, end in chunks(limits):
        part = data[limits[row]:limits[end]]
        lead = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])  # characters before each byte
        edges = lead[limits[row:end + 1] - limits[row]] + np.arange(end - row + 1) * 2
        chars = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)
        upper = ((chars >= 65) & (chars <= 90)) | ((chars >= 0xC0) & (chars <= 0xDE))
        framed = np.zeros(edges[-1] + max(NGRAMS), np.uint32)
        framed[np.arange(len(chars)) + np.repeat(np.arange(end - row) * 2 + 1, np.diff(edges) - 2)] = chars + upper * np.uint32(32)
        buckets = []
        for size in NGRAMS:
            h = np.full(edges[-1], size, np.uint32)
            for i in range(size):
                h = h * np.uint32(0x9E3779B1) + framed[i:i + edges[-1]]
            buckets.append((h * np.uint32(0x85EBCA6B)) >> np.uint32(32 - (BUCKETS - 1).bit_length()))
        yield row, edges, np.stack(buckets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        codes = batch["language"].dictionary_encode()
        names, codes = codes.dictionary.to_pylist(), codes.indices.to_numpy()
        for row, edges, buckets in _features(batch["text"]):
            of = np.repeat(codes[row:row + len(edges) - 1], np.diff(edges))
            for code in np.unique(codes[row:row + len(edges) - 1]):
                total = counts.setdefault(names[code], np.zeros(BUCKETS, np.int64))
                total += np.bincount(buckets[:, of == code].ravel(), minlength=BUCKETS)
        for code, n in zip(*np.unique(codes, return_counts=True), strict=True):
            texts[names[code]] = texts.get(names[code], 0) + int(n)
    for name, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.record_batch({"language": pa.array([name] * (len(used) + 1)), "bucket": np.append(used, -1),
                               "n": np.append(total[used], texts[name])})


def train(labelled: DataFrame) -> LanguageModel:
    """Fit the model to rows of ``text`` and ``language``; rows without either are left out.

    Languages are codes: few, whatever the number of texts.  Without any
    labelled text the model knows no language and answers ``und``.
    """
    rows = (labelled.where("text IS NOT NULL AND language IS NOT NULL").select("text", "language")
            .mapInArrow(_count, "language string, bucket long, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(rows["language"].unique())
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[np.searchsorted(languages, rows["language"]) if len(rows) else [], rows["bucket"].astype(int)] = rows["n"]
    grams, texts = counts[:, :-1] + 0.5, counts[:, -1]
    return LanguageModel(languages, np.log(texts / max(1, texts.sum())), np.log(grams / grams.sum(axis=1, keepdims=True)))


def _classify(model):
    def classify(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        languages, log_prior, log_prob = model.value
        best, sure = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for row, edges, buckets in _features(texts):
            scores = np.stack([np.add.reduceat(lp[buckets].sum(axis=0), edges[:-1]) for lp in log_prob], axis=1) + log_prior
            at = slice(row, row + len(scores))
            best[at] = scores.argmax(axis=1)
            sure[at] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return best, sure

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.value.languages, UNKNOWN], object)
        for batch in batches:
            letters = batch["_letters"].to_numpy(zero_copy_only=False).astype(bool)
            if len(names) == 1:
                letters[:] = False
            best, sure = classify(batch["text"]) if len(names) > 1 else (np.zeros(len(letters), int), np.zeros(len(letters)))
            kept = batch.drop_columns(["_letters"])
            yield kept.append_column("lang_pred", pa.array(names[np.where(letters, best, len(names) - 1)], pa.string())) \
                .append_column("score", pa.array(np.where(letters, sure, 0.0)))
    return run


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the posterior probability) to documents with a ``text``.

    Null, empty and letterless texts get ``und`` and score 0.  Columns of the
    input named like the new ones are replaced.  Repeated rows all stay.
    """
    rows = documents.drop("lang_pred", "score", "_letters")
    schema = rows.schema.add("lang_pred", "string").add("score", "double")
    known = documents.sparkSession.sparkContext.broadcast(model)
    return rows.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(_classify(known), schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents is kept from training, to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train_on_documents(documents: DataFrame) -> LanguageModel:
    """Learn from the labelled documents that are not held out."""
    return train(documents.where(~held_out(F.col("doc_id"))).select("text", F.col("lang").alias("language")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by its text alone, and whether the document was kept from training."""
    documents = table(spark, folder, "documents")
    texts = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify(texts, train_on_documents(documents)).select("doc_id", "held_out", "lang_pred", "score")
