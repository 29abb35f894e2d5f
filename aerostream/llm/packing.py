"""Pack documents into as few token sequences of one size as possible.

Only lengths matter for packing, and there are no more of them than tokens in a
sequence.  So the plan is made from the histogram of lengths alone: all patterns of up to
three lengths that fill a sequence exactly are enumerated, and non-negative
least squares fits how often each one is repeated.  What rounding leaves is packed by
best fit, many equal sequences at a time.  Pieces are then numbered within their length, and
the number tells each piece its sequence and its place there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.llm.encoding import encoder
from aerostream.llm.places import placed
from aerostream.llm.tables import table

SIZE = 2048
END_ID = 0
#: Steps of the least-squares fit.
STEPS = 200
#: Parts of the fitted repeats that are tried.
SHARES = (1.0, 0.5, 0.25)
_NUMBER_BITS = 40  # for a piece's number within its length


def token_pieces(documents: DataFrame, tokenizer: str, size: int = SIZE) -> DataFrame:
    """Every document's ids and an end id in pieces of at most ``size``: ``doc_id, piece, start, length, ids``.

    ``ids`` are little-endian 32-bit integers.  Only documents longer than a
    sequence are cut.  Null and empty texts are a lone end id.  Repeated rows
    are documents of their own; other columns are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts, ids in encoder(tokenizer).encode(batch["text"]):
                ids = np.insert(ids, np.cumsum(counts), END_ID).astype("<u4")
                counts = counts + 1
                n = -(-counts // size)
                of = np.repeat(np.arange(len(counts)), n)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
                length = np.minimum(counts[of] - piece * size, size)
                limits = np.concatenate([[0], np.cumsum(length)])
                values = pa.Array.from_buffers(pa.large_binary(), len(of), [None, pa.py_buffer(4 * limits), pa.py_buffer(ids)])
                yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(row + of)), "piece": pa.array(piece, pa.int32()),
                                       "start": piece * size, "length": length, "ids": values.cast(pa.binary())})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def _full_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All ways to fill a sequence exactly with up to three of the lengths, as rows of falling lengths with 0 for none."""
    there = np.zeros(size + 1, bool)
    there[lengths] = there[0] = True
    third, second = np.nonzero(np.ones((size // 3 + 1, size // 2 + 1), bool))
    first = size - second - third
    fits = (third <= second) & (second <= first)
    fits[fits] = there[first[fits]] & there[second[fits]] & there[third[fits]]
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def _fitted_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Repeats of each pattern, not negative, whose lengths come closest to the histogram by least squares.

    The repeats are scaled step by step by the gradient's two parts, which
    keeps them positive and never makes the fit worse.
    """
    repeats = np.full(len(patterns), histogram.sum() / max(1, len(patterns)))
    wanted = histogram[patterns].sum(axis=1)
    for _ in range(STEPS if len(patterns) else 0):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(histogram))
        used[0] = 0
        repeats *= wanted / np.maximum(used[patterns].sum(axis=1), 1e-12)
    return repeats


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as lengths and number of repeats; longest pieces first, each into the fullest sequence with room for it."""
    size = len(histogram) - 1
    by_room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if a sequence has room r

    def keep(room: int, lengths: tuple[int, ...], n: int) -> None:
        nonlocal rooms
        if n:
            by_room[room].append((lengths, n))
            rooms |= 1 << room

    keep(size, (), int(histogram.sum()))
    for length in range(size, 0, -1):
        left = int(histogram[length])
        while left:
            fitting = rooms >> length
            room = length + (fitting & -fitting).bit_length() - 1
            lengths, n = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            each = room // length
            filled = min(n, left // each)
            keep(room - each * length, lengths + (length,) * each, filled)
            left -= filled * each
            if filled < n:
                rest = left if left < each else 0
                keep(room - rest * length, lengths + (length,) * rest, int(rest > 0))
                keep(room, lengths, n - filled - (rest > 0))
                left -= rest
    return [(lengths, n) for group in by_room for lengths, n in group if lengths]


def _total(sequences: list[tuple[tuple[int, ...], int]]) -> int:
    return sum(n for _, n in sequences)


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for all pieces of a histogram, whose last entry counts full ones: lengths and number of repeats.

    Short pieces that fill patterns are missing elsewhere, so of several shares
    of the fitted repeats the one with the fewest sequences is taken.
    """
    patterns = _full_patterns(np.flatnonzero(histogram), len(histogram) - 1)
    fitted = _fitted_repeats(patterns, histogram)
    plans = []
    for share in SHARES:
        # Rounding running totals keeps the repeats' sum right where most are below one.
        repeats = np.diff(np.floor(np.cumsum(fitted * share) + 0.5), prepend=0).astype(np.int64)
        left, found = histogram.tolist(), []
        for i in np.flatnonzero(repeats):
            lengths = tuple(n for n in patterns[i].tolist() if n)
            n = min(int(repeats[i]), *[left[length] // lengths.count(length) for length in lengths])
            if n:
                found.append((lengths, n))
                for length in lengths:
                    left[length] -= n
        plans.append(found + best_fit(np.array(left)))
    return min(plans, key=_total)


def _slots(sequences: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of pieces of one length: key of the first, its sequence, and the offset there."""
    length = np.array([x for lengths, _ in sequences for x in lengths], np.int64)
    width = np.array([len(lengths) for lengths, _ in sequences], np.int64)
    repeats = np.array([n for _, n in sequences], np.int64)
    sequence = np.repeat(np.cumsum(repeats) - repeats, width)
    ends = np.cumsum(length)
    offset = ends - length - np.repeat((ends - length)[np.cumsum(width) - width], width)
    n = np.repeat(repeats, width)
    order = np.argsort(length, kind="stable")
    before = np.cumsum(n[order]) - n[order]
    first = np.searchsorted(length[order], length[order])
    return (length[order] << _NUMBER_BITS) + before - before[first], sequence[order], offset[order]


def pack(pieces: DataFrame, order: list[str], size: int = SIZE) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, so that each sequence is filled from 0 without gaps up to ``size`` at most.

    ``pieces`` has a ``length`` from 1 to ``size``.  ``order`` names columns
    that tell pieces apart, so that reruns agree.
    """
    columns = pieces.schema.fieldNames()
    numbered = placed(pieces, "length", order)
    histogram = np.zeros(size + 1, np.int64)
    for length, n in numbered.groupBy("length").count().collect():  # one row per length
        if not 0 < length <= size:
            raise ValueError(f"a piece has {length} tokens")
        histogram[length] = n
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan(histogram)) if histogram.any() else None)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, sequence, offset = slots.value
                key = (batch["length"].to_numpy() << _NUMBER_BITS) + batch["place"].to_numpy()
                at = np.searchsorted(keys, key, "right") - 1
                yield batch.select(columns).append_column("sequence_id", pa.array(sequence[at] + key - keys[at])).append_column(
                    "offset", pa.array(offset[at]))

    schema = numbered.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    return numbered.select(*columns, "place").mapInArrow(assign, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, ids`` from pieces that still have their ``ids``."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(inside.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences, with a checksum of each piece's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(described, ["doc_id", "piece", "ids_crc32"])
