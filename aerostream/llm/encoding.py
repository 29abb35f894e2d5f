"""Tokenizer ids of whole texts, with each distinct piece of text encoded once per worker.

Texts are cut where an ASCII space or line feed follows a character that is
surely not white space.  Tokenizers that split words at white space give each
piece the same ids alone as inside its text, so a piece's ids are looked up by
its hash and only new pieces reach the tokenizer, many in one call.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from aerostream.llm.words import chunks, mix, prefix_hashes, text_buffer

#: Places for pieces whose ids a worker process remembers.
REMEMBERED = 1 << 22
#: Longer pieces, in bytes, are encoded each time: their hashes can be made to agree, those of shorter ones cannot.
LONGEST = 256
#: ASCII white space, and how byte-level vocabularies write it.
WHITE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
MAPPED_SPACE = {256 + b for b in (9, 10, 11, 12, 13, 32)}


def piece_starts(part: np.ndarray) -> np.ndarray:
    """For each byte, whether it is a space or line feed after a character that is surely not white space."""
    starts = np.zeros(len(part) + 1, bool)
    if len(part) > 3:
        gap = np.flatnonzero((part[3:] == 32) | (part[3:] == 10)) + 3
        last, lead, third = part[gap - 1], part[gap - 2], part[gap - 3]
        plain = (last > 32) & (last < 127)
        # All white space outside ASCII starts with C2 (two bytes) or E1, E2, E3 (three bytes).
        two = (last >= 128) & (lead >= 0xC3) & (lead < 0xE0)
        three = (last >= 128) & (lead >= 128) & (lead < 0xC0) & (third >= 0xE4) & (third < 0xF0)
        starts[gap[plain | two | three]] = True
    return starts


class PieceEncoder:
    """Ids like those of ``tokenizer.encode(text, add_special_tokens=False)``, for tokenizers with byte-level vocabularies.

    Strings of special tokens inside a text get the special tokens' ids, as the
    tokenizer itself does by default.
    """

    def __init__(self, path: str, places: int = REMEMBERED):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
        #: Bytes of each id's text that are not white space.  A byte below 33 is written as the character 256 places higher.
        self.letters = np.zeros(self.vocabulary, np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.letters[i] = sum(ord(c) not in MAPPED_SPACE for c in token.removesuffix(suffix))
        self.places = places
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(self.places, np.uint64)  # piece hash by place; a later piece may take over a place
        self.starts, self.sizes = np.zeros(self.places, np.int64), np.zeros(self.places, np.int32)
        self.ids, self.used = np.empty(2 * self.places, np.uint32), 0

    def _encode_joined(self, pieces: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Number of ids of each piece and all ids from a single call, if the ids' own letters tell where pieces end."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.cumsum(self.letters[ids])
        limits = np.cumsum(letters)
        if not len(ids) or ends[-1] != limits[-1]:
            return None
        piece = np.searchsorted(limits, ends - self.letters[ids], "right")
        return np.bincount(piece, minlength=len(pieces)), ids

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.array([len(e) for e in encoded], np.int64), np.array([i for e in encoded for i in e], np.uint32)

    def _learn(self, part: np.ndarray, at: np.ndarray, ends: np.ndarray, joins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces: where the ids of each start among the remembered ids, and how many they are.

        Where ``joins``, a piece gives the same ids between two others.
        """
        raw = part.tobytes()
        letters = np.concatenate([[0], np.cumsum(~WHITE[part])])
        # Other characters may change their length when a tokenizer folds case or composes them.
        foreign = np.concatenate([[0], np.cumsum((part >= 0xC0) & (part != 0xC3))])
        joins = joins & (foreign[ends] == foreign[at])
        starts, sizes = np.zeros((2, len(at)), np.int64)
        for rows, together in ((np.flatnonzero(joins), True), (np.flatnonzero(~joins), False)):
            if not len(rows):
                continue
            pieces = [raw[a:b].decode() for a, b in zip(at[rows].tolist(), ends[rows].tolist(), strict=True)]
            found = self._encode_joined(pieces, letters[ends[rows]] - letters[at[rows]]) if together else None
            sizes[rows], ids = found or self._encode(pieces)
            end = self.used + len(ids)
            if end > len(self.ids):
                self.ids = np.concatenate([self.ids[:self.used], np.empty(2 * end - self.used, np.uint32)])
            self.ids[self.used:end] = ids
            starts[rows] = self.used + np.cumsum(sizes[rows]) - sizes[rows]
            self.used = end
        return starts, sizes

    def _find(self, part: np.ndarray, at: np.ndarray, ends: np.ndarray, joins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of the ids of each piece; pieces not remembered are encoded."""
        if self.used > 4 * self.places:
            self._forget()
        sums, scale = prefix_hashes(part)
        hashes = mix((sums[ends] - sums[at]) * scale[at])
        low = (hashes & np.uint64(self.places - 1)).astype(np.int64)
        high = (hashes >> np.uint64(40)).astype(np.int64) & (self.places - 1)
        short = ends - at <= LONGEST
        place = np.where(self.known[low] == hashes, low, high)
        new = np.flatnonzero((self.known[place] != hashes) | ~short)
        starts, sizes = self.starts[place], self.sizes[place].astype(np.int64)
        if len(new):
            key = np.where(short[new], hashes[new], hashes[new] + new.astype(np.uint64))  # long pieces stand for themselves
            _, first, which = np.unique(key, return_index=True, return_inverse=True)
            distinct = new[first]
            found, n = self._learn(part, at[distinct], ends[distinct], joins[distinct])
            starts[new], sizes[new] = found[which], n[which]
            kept = short[distinct]
            distinct, found, n = distinct[kept], found[kept], n[kept]
            free = np.where(self.known[low[distinct]] == 0, low[distinct], high[distinct])
            # Of new pieces with one place, numpy keeps the last in all three arrays.
            self.known[free], self.starts[free], self.sizes[free] = hashes[distinct], found, n
        return starts, sizes

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First row, number of ids of each row and the ids of some rows at a time; null counts as empty."""
        data, limits = text_buffer(texts)
        for row, end in chunks(limits):
            part = data[limits[row]:limits[end]]
            edges = limits[row:end + 1] - limits[row]
            gaps = piece_starts(part)
            borders = gaps.copy()
            borders[edges] = True
            at = np.flatnonzero(borders[:-1])
            ends = np.append(at[1:], len(part))[:len(at)]
            inner = gaps.copy()
            inner[edges] = False
            start, sizes = self._find(part, at, ends, inner[at] & inner[ends])
            total = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(start - total[:-1], sizes) + np.arange(total[-1])]
            yield row, np.diff(total[np.searchsorted(at, edges)]), ids


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, so that they share the remembered pieces."""
    return PieceEncoder(path)
