"""Prepare a corpus of documents for training: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes ``(spark, documents, folder of tables)`` and returns the rows
for the next one, which are written as Parquet and read again in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostream.llm import decontamination, language_id, mixing, similar_documents, token_files
from aerostream.llm.tables import packed, table
from aerostream.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled documents have."""
    named = language_id.identify(packed(docs, text=docs["text"]), language_id.train_on_documents(docs))
    return named.where(named["lang_pred"] != language_id.UNKNOWN).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return similar_documents.one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_benchmark(docs, table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document lies in the token files."""
    return token_files.index_of_written(docs)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
