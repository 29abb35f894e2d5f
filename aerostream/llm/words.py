"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A batch of texts is one UTF-8 buffer.  Word limits and hashes come from a few
numpy passes over its bytes, so no text or word becomes a Python object.  Both
word classes below treat every byte above 0x7F as part of a word, which is why
bytes and characters give the same words.  A-Z and a-z hash alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Texts are taken together up to this many bytes, so that the working arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 18
#: Longer words, in bytes, are hashed one by one.
LONG_WORD = 256
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_BASE = 0x9E3779B97F4A7C15


def _byte_class(separators: str) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[[ord(c) for c in separators]] = False
    return inside


#: Words end at a space or at one of the controls from tab to carriage return.
SPACED = _byte_class(" \t\n\v\f\r")
#: Words hold letters, digits and everything outside ASCII.
ALNUM = _byte_class("".join(chr(i) for i in range(128) if not chr(i).isalnum()))

_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_powers = np.ones((2, 1), np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, grown when a longer text comes."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << (n - 1).bit_length()
        _powers = np.empty((2, size), np.uint64)
        for row, base in zip(_powers, (_BASE, pow(_BASE, -1, 2**64)), strict=True):
            row.fill(np.uint64(base))
            row[0] = 1
            np.multiply.accumulate(row, out=row)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a fixed one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and the limits of each text in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, limits, data = texts.buffers()
    limits = np.frombuffer(limits, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), limits


def chunks(limits: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about CHUNK_BYTES each; a longer text has a range of its own."""
    row, n = 0, len(limits) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(limits, limits[row] + CHUNK_BYTES, "right")) - 1)
        yield row, end
        row = end


class Words(NamedTuple):
    first_row: int
    limits: np.ndarray  # row i of the chunk has the words limits[i] to limits[i + 1]
    hashes: np.ndarray
    text: np.ndarray  # the bytes of the chunk
    starts: np.ndarray  # of each word in these bytes
    ends: np.ndarray


def prefix_hashes(data: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``sums`` and ``scale`` such that ``(sums[end] - sums[start]) * scale[start]`` is a hash of any range of bytes.

    With ``fold``, A-Z hash like a-z.
    """
    powers = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _BYTES)[data] * powers[0, :len(data)], out=sums[1:])
    return sums, powers[1]


def words(texts: pa.Array, inside: np.ndarray, fold: bool = True) -> Iterator[Words]:
    """The hashed words of all texts, some rows at a time; without ``fold``, A-Z differ from a-z."""
    data, limits = text_buffer(texts)
    for row, end in chunks(limits):
        part = data[limits[row]:limits[end]]
        edges = limits[row:end + 1] - limits[row]
        word = inside[part]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        borders = edges[(edges > 0) & (edges < len(part))]
        opens[borders] = word[borders]
        closes[borders - 1] = word[borders - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums, scale = prefix_hashes(part, fold)
        hashes = mix((sums[ends] - sums[starts]) * scale[starts])
        for i in np.flatnonzero(ends - starts > LONG_WORD):  # long words can be made to agree in their sums
            word = part[starts[i]:ends[i]].tobytes()
            hashes[i] = xxhash.xxh3_64_intdigest(word.translate(LOWER) if fold else word)
        yield Words(row, np.searchsorted(starts, edges), hashes, part, starts, ends)


def count_words(texts: pa.Array, inside: np.ndarray) -> np.ndarray:
    """The number of words of each text."""
    data, limits = text_buffer(texts)
    counts = np.zeros(len(limits) - 1, np.int64)
    for row, end in chunks(limits):
        word = inside[data[limits[row]:limits[end]]]
        edges = limits[row:end + 1] - limits[row]
        opens = word.copy()
        opens[1:] &= ~word[:-1]
        borders = edges[(edges > 0) & (edges < len(word))]
        opens[borders] = word[borders]
        counts[row:end] = np.diff(np.searchsorted(np.flatnonzero(opens), edges))
    return counts


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words in each range of positions."""
    powers = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[0, :len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers[1, starts])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, whatever text they belong to."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(_BASE)
        out += hashes[i:i + n]
    return mix(out + np.uint64(size))


def starts_within(limits: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a run of ``size`` words lies within one text."""
    room = np.ones(int(limits[-1]), bool)
    for i in range(1, size):
        last = limits[1:] - i
        room[last[last >= limits[:-1]]] = False
    return np.flatnonzero(room)
