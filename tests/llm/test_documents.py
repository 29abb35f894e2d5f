"""Operators on documents against plain Python over a few rows, odd ones included."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerostream.llm import (components, decontamination, encoding, language_id, mixing, quality, repeated_spans, similar_documents,
                            token_files, words)

SCHEMA = "doc_id long, text string, lang string, source string, score int"
FOLD = {c: c + 32 for c in range(65, 91)}


def prose(seed, words=60, vocabulary=400):
    """Made-up prose of numbered words, six to a sentence."""
    rng = np.random.default_rng(seed)
    chosen = [f"w{i}" for i in rng.integers(0, vocabulary, words)]
    return " ".join(w + "." if i % 6 == 5 else w for i, w in enumerate(chosen))


@pytest.fixture(scope="module")
def rows():
    base = [prose(i, 30 + 10 * (i % 5)) for i in range(24)]
    near = base[3].replace("w1", "v1", 1), base[3].replace("w2", "v2", 2), base[7] + " one more"
    texts = [*base, base[3], base[3], *near, None, "", "  \t ", "one", "one", "One two", "Ü ß x", "... !!", prose(99, 20_000)]
    return [(i, t, ("en", "de", None)[i % 3], ("b", "a", None, "c")[i % 4], i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_components_of_chains_circles_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100)] + [(200, i) for i in range(201, 220)] + [(5, 5)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 103), 100), **dict.fromkeys(range(200, 220), 200)}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_documents_match_all_pairs(documents, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # as many rounds as the longest chain could need
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_documents(documents).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = similar_documents.one_of_each_group(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {i for i in group if group[i] == i}


def test_one_row_of_each_group_stays(spark):
    # Made-up rows that repeat ids and texts.
    a, b = prose(1), prose(2)
    rows = [(1, a, "x"), (1, a, "y"), (1, a + " more", "x"), (1, b, "x"), (2, a, "x"), (None, b, "x"), (3, None, "x"), (3, None, "x"), (4, "", "x")]
    found = similar_documents.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)).collect()
    assert sorted((r.doc_id, (r.text or "")[:20]) for r in found) == sorted([(1, a[:20]), (1, b[:20]), (3, ""), (3, ""), (4, "")])


def test_groups_are_opened_for_members_of_any_size(spark):
    sizes = spark.range(1, 41).select(F.col("id").alias("n"))
    least, most = (sizes.withColumnRenamed("n", name) for name in ("least", "most"))
    cases = (sizes.crossJoin(least).crossJoin(most).where("least <= most").crossJoin(spark.range(1, 4).withColumnRenamed("id", "shared"))
             .withColumn("m", F.explode(F.sequence("least", "most"))))
    missed = cases.where(similar_documents._reachable(F.col("shared"), F.col("n"), F.col("m"))).where(
        ~similar_documents._group_reachable(*[F.col(c) for c in ("shared", "n", "least", "most")]))
    assert missed.count() == 0


def test_contamination_matches_brute_force(spark, documents, rows):
    benchmark = [(1, " ".join(rows[2][1].split()[5:25])), (2, "one"), (3, None), (4, ""), (10, rows[2][1]), (None, rows[5][1])]
    found = decontamination.contamination(documents, spark.createDataFrame(benchmark, "item_id long, text string"))
    found = {r.doc_id: (r.n_words, r.n_hit, r.items_sha256) for r in found.collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    for i, text, *_ in rows:
        words, hit, items = split(text), set(), set()
        for item, wanted in benchmark:
            w = split(wanted)
            size = min(10, len(w))
            windows = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w and item is not None else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    items.add(str(item))
        assert found[i] == (len(words), len(hit), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest())


def test_passages_of_items_without_id_leave_the_documents(spark):
    texts = spark.createDataFrame([(1, prose(1)), (2, prose(2)), (3, prose(3))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, prose(1)), (7, prose(2))], "item_id long, text string")
    assert [r.doc_id for r in decontamination.without_benchmark(texts, benchmark).collect()] == [3]


def test_mix_comes_near_its_targets(spark, documents):
    many = spark.createDataFrame([(i, "x " * (1 + i % 7), "en", "abcd"[min(3, i % 9)], 0) for i in range(3000)], SCHEMA)
    plan = mixing.mix(many).toPandas()
    per_source = plan.groupby("source").agg({"target": "first", "taken": "sum", "size": "sum"})
    assert abs(per_source["target"].sum() - plan["size"].sum()) < 1e-6 * plan["size"].sum()
    assert ((per_source["taken"] - per_source["target"]).abs() <= 30).all()
    assert (per_source["target"] <= 3 * per_source["size"] + 1e-6).all() and (plan["taken"] <= 3 * plan["size"]).all()
    again = mixing.mix(many.repartition(5)).toPandas().set_index("doc_id")["taken"]
    assert (again.sort_index() == plan.set_index("doc_id")["taken"].sort_index()).all()
    odd = mixing.mix(documents).toPandas()
    assert len(odd) == documents.count() and (odd.loc[odd["size"] == 0, "taken"] == 0).all()
    assert mixing.mixed_documents(documents).columns == documents.columns


def test_token_files_round_trip(spark, documents, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    start, want = 0, {}
    for i, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.index_of_written(documents, path).collect()} == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("places", [1 << 22, 4])
def test_pieces_encode_like_whole_texts(name, places):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, plain = encoding.PieceEncoder(path, places), Tokenizer.from_file(path)
    texts = ["a   b", "é  　x ", "x<|endoftext|> y", "a <|endoftext|> b", "don't  we'll\t\tx \r\n z", "日本 語 語  z", "a\x1c b", "a\x85 b  c  ", " ", "",
             "İ i ẞ ΑΣ b", "e \u0301x a\u0301 b", "ab" * 2048 + " " + "ba" * 2048 + " x", prose(3, 3000)]
    for _ in range(2):
        got = [ids for _, counts, ids in encoder.encode(pa.array(texts)) for ids in np.split(ids, np.cumsum(counts)[:-1])]
        assert [g.tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_long_words_do_not_hash_alike():
    # Made-up words of the kind whose polynomial hashes agree: a Thue-Morse word and its opposite.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    (part,) = words.words(pa.array([f"{one} {other} {one.upper()}"]), words.SPACED)
    assert part.hashes[0] == part.hashes[2] != part.hashes[1]


def test_wavelet_matrix_reads_counts_and_locates():
    ids = np.random.default_rng(0).integers(0, 300, 5000).astype(np.uint16)
    matrix = token_files.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all() and all(matrix.access(i) == ids[i] for i in range(0, 5000, 61))
    for value in (0, 7, 299, 500):
        places = np.flatnonzero(ids == value).tolist()
        assert matrix.count(value) == len(places) and [matrix.locate(value, k) for k in range(len(places))] == places
        assert matrix.count(value, 2500) == sum(p < 2500 for p in places)


def test_languages_of_held_out_documents(spark, medium, documents):
    found = language_id.document_languages(spark, medium)
    labelled = found.join(spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert labelled.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.text: r.lang_pred for r in language_id.identify(documents, language_id.train_on_documents(documents)).collect()}
    assert odd[None] == odd[""] == odd["... !!"] == "und" and odd["one"] in ("en", "de")
    unknown = language_id.train(documents.where("false").select("text", F.col("lang").alias("language")))
    assert {r.lang_pred for r in language_id.identify(documents, unknown).collect()} == {"und"}


def test_repeated_passages_stay_only_in_the_first_document(spark, rows):
    passage = prose(1000, 55)
    texts = [f"{prose(2000 + i, 18)} {passage} {prose(3000 + i, 18)}" for i in range(3)] + [prose(5), None, "", " Short one. ", " Short one. "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(table).collect()}
    assert found[0].text == texts[0] and [found[i].text for i in range(3, 8)] == texts[3:]
    for i in (1, 2):
        inside = passage.rsplit(". ", 1)[0]
        assert inside not in found[i].text and found[i].text.startswith(prose(2000 + i, 18)) and found[i].n_removed >= 9


def test_repeated_passages_go_with_their_last_sentence(spark):
    def sentence(seed, size):
        return prose(seed, size).replace(".", "") + ". "

    # Made-up passages: a sentence long enough for a run alone, then ones that are not.
    for sizes in ((30, 24), (30, 3), (8, 2, 3), (30, 5, 4, 40, 1)):
        passage = "".join(sentence(100 + i, n) for i, n in enumerate(sizes))
        texts = [sentence(200 + i, 9) + passage + sentence(300 + i, 9) for i in range(2)] + [passage]
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r.doc_id: r.text for r in repeated_spans.remove_repeated_spans(table).collect()}
        assert found == {0: texts[0], 1: sentence(201, 9) + sentence(301, 9), 2: ""}


def test_sample_prefers_texts_like_the_target(spark):
    good = [(i, prose(i, 80, 50), True if i % 2 else None) for i in range(200)]
    bad = [(i, prose(i, 70, 50) + " junk## junk## rot" * 3, None) for i in range(200, 300)]
    table = spark.createDataFrame([*good, *bad, (300, None, None), (301, "", True)], "doc_id long, text string, target boolean")
    kept = {r.doc_id for r in quality.resample(table, table.where("target"), 200 / 302).collect()}
    assert abs(len(kept) - 200) <= 2 and len([i for i in kept if i >= 200]) < 10
    assert quality.resample(table.where("false"), table.where("false"), 0.5).count() == 0
