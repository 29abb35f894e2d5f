"""Packed sequences: nothing lost, nothing over the size, and close to the fewest possible."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostream.llm import packing as p

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("lengths", [[], [10], [5, 5, 4], [3] * 7, [10, 9, 1, 1, 8, 2, 6, 4, 5, 5, 7, 2], [6, 6, 6, 4, 4]])
def test_plans_hold_every_piece(lengths):
    histogram = np.bincount(lengths, minlength=11)
    for sequences in (p.best_fit(histogram), p.plan(histogram)):
        held = [x for inside, n in sequences for x in inside * n]
        assert sorted(held) == sorted(lengths) and all(sum(inside) <= 10 for inside, _ in sequences)
        assert sum(n for _, n in sequences) == -(-sum(lengths) // 10)


def test_plans_are_near_the_lower_bound():
    for seed, n in enumerate((300, 3000, 60_000)):
        lengths = np.minimum(512, np.random.default_rng(seed).lognormal(5, 1, n)).astype(int) + 1
        histogram = np.bincount(np.minimum(lengths, 512), minlength=513)
        sequences = sum(n for _, n in p.plan(histogram))
        bound = -(-int(histogram @ np.arange(513)) // 512)
        assert bound <= sequences <= 1.01 * bound + 1


def test_documents_become_whole_sequences(spark):
    from tokenizers import Tokenizer
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(["Many", "made", "up", "words,", "don't", "Über"], n)) for n in (*rng.integers(1, 60, 80), 500)]
    texts += [None, "", "same", "same", "a <|endoftext|> b", "x" * 3000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(4)
    packed = p.pack(p.token_pieces(table, TOKENIZER, 64), ["doc_id", "piece"], 64)
    plain = Tokenizer.from_file(TOKENIZER)
    found = packed.withColumn("crc", F.crc32("ids")).collect()
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want = [(k, 64 * k, len(part), zlib.crc32(part.tobytes())) for k, part in enumerate(np.split(ids, range(64, len(ids), 64)))]
        assert sorted((r.piece, r.start, r.length, r.crc) for r in found if r.doc_id == i) == sorted(want * (1 + (i == 7)))
    filled = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) == 64 and len(filled) <= sum(filled.values()) / 64 + 2
    whole = {r.sequence_id: len(r.ids) // 4 for r in p.sequences(packed).collect()}
    assert whole == filled
    assert p.pack(p.token_pieces(table.where("false"), TOKENIZER), ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        p.pack(spark.createDataFrame([(0,)], "length int"), ["length"])
