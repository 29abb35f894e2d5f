"""The corpus pipeline from raw documents to token files, on rows made up to be odd."""

import tempfile

import numpy as np
import pytest

import corpus_pipeline
from aerostream.llm import decontamination, mixing, repeated_spans, similar_documents

HELPERS = ["_id", "_hash", "_order", "copies", "row", "key", "text_hash", "score", "lang_pred", "part", "covered"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} int" for c in HELPERS)


def prose(seed, words=60):
    """Made-up prose in one of two made-up languages."""
    letters = ["aeinst", "oukzwy"][seed % 2]
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def scratch_folder():
    return tempfile.mkdtemp(prefix="aerostream-corpus-")


@pytest.fixture(scope="module")
def documents(spark):
    extra = list(range(len(HELPERS)))
    texts = [prose(i) for i in range(60)]
    texts += [texts[4], texts[4] + " more", None, "", "12 34", prose(1, 4000)]
    rows = [(i, t, "xy"[i % 2] if t and t[0].isalpha() else None, ("a", "b", None)[i % 3], *extra) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], rows[7], (8, texts[8], "x", "other", *extra)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("q1", " ".join(prose(9).split()[20:40])), (None, prose(11)), ("q2", None)], "item_id string, text string")


def test_stages_keep_rows_whole(spark, documents, benchmark, scratch_folder):
    documents.write.parquet(f"{scratch_folder}/documents.parquet")
    benchmark.write.parquet(f"{scratch_folder}/benchmark.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_folder)
        assert docs.columns == documents.columns, name
    kept = docs.collect()
    assert all(list(r)[4:] == list(range(len(HELPERS))) for r in kept)
    assert {r.doc_id for r in kept} <= set(range(60)) | {65} - {9, 11}
    index = corpus_pipeline.run(spark, scratch_folder).collect()
    assert sorted(r.doc_id for r in index) == sorted(r.doc_id for r in kept)
    ordered = sorted(index, key=lambda r: r.start)
    assert [r.start for r in ordered] == [sum(x.n_tokens for x in ordered[:i]) for i in range(len(ordered))]


def test_empty_tables_pass_through(spark, documents, benchmark, scratch_folder):
    documents.where("false").write.parquet(f"{scratch_folder}/empty/documents.parquet")
    benchmark.where("false").write.parquet(f"{scratch_folder}/empty/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_folder}/empty").count() == 0


def test_columns_named_like_helpers_stay(documents, benchmark):
    for kept in (decontamination.without_benchmark(documents, benchmark), mixing.mixed_documents(documents),
                 similar_documents.one_of_each_group(documents)):
        assert kept.columns == documents.columns and list(kept.first())[4:] == list(range(len(HELPERS)))
    assert repeated_spans.remove_repeated_spans(documents).count() == documents.count()


def test_one_document_in_two_sources_is_taken_from_each_as_planned(spark):
    # A made-up document in a source of little weight and one of much.
    rows = [(1, "w " * 50, "a"), (1, "w " * 50, "c")] + [(i, "x " * 50, "abc"[i % 3]) for i in range(2, 90)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = {(r.doc_id, r.source): r.copies for r in mixing.mix(table).collect()}
    taken = mixing.mixed_documents(table).groupBy("doc_id", "source").count().collect()
    assert {(r.doc_id, r.source): r["count"] for r in taken} == {k: n for k, n in planned.items() if n}
