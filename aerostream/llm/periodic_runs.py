"""Find stretches of text that repeat a few words over and over, and keep one period of each.

A run is a maximal stretch of words with period q, at least ``REPEATS`` periods
long.  Seen from its two first periods it is a pair of equal passages, q words
apart, that neither a common word before nor one after them prolongs: a
maximal pair.  All maximal pairs of a text meet in its tree of LCP intervals, where an
interval stands for a repeated passage and lists its occurrences.  Building the
tree from the bottom joins the lists of its children; occurrences from different
children, next to each other in the text and with different words on their left,
are a maximal pair.  Those no further apart than the passage's length allows are
exactly the runs.

Repeated passages of a run have five words or more.  So the suffixes to sort are
only those whose first five words occur again in the same text, and five words
count as one symbol.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostream.llm.words import SPACED, Words, mix, shingles, starts_within, words

REPEATS = 4
LEAST = 6  # words of a run
SEED = LEAST - 1  # words that a run of period 1 surely repeats; longer periods repeat more
RUNS = "array<struct<start: long, length: long, period: long>>"


def _repeated_seeds(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose first words occur again in the same text, and what they have in common as small numbers."""
    at = starts_within(part.limits, SEED)
    if not len(at):
        return at, at
    row = np.searchsorted(part.limits, at, "right").astype(np.uint64)
    _, seed, n = np.unique(mix(shingles(part.hashes, SEED)[at] + row), return_inverse=True, return_counts=True)
    again = n[seed] > 1
    return at[again], seed[again]


def _sorted_suffixes(at: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and the words that each shares with the one before (0 for none).

    Suffixes end where a stretch of repeated seeds ends: what follows there
    occurs once.
    """
    last = np.append(np.diff(at) > 1, True)
    index = np.arange(len(at)) + np.cumsum(last) - last
    size = int(index[-1]) + 2
    ranks = [np.arange(size) + int(seed.max()) + 1]  # a symbol of its own after each stretch
    ranks[0][index] = seed
    place = np.full(size, -1)
    place[index] = at
    while True:
        step = 1 << (len(ranks) - 1)
        ahead = np.zeros(size, np.int64)
        ahead[:-step] = ranks[-1][step:] + 1
        distinct, rank = np.unique(ranks[-1] * (2 * size + int(seed.max()) + 2) + ahead, return_inverse=True)
        ranks.append(rank)
        if len(distinct) == size:
            break
    order = np.argsort(ranks.pop())
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(size - 1, np.int64)
    for level in reversed(range(len(ranks))):
        same = ranks[level][a] == ranks[level][b]
        shared += same << level
        a += same << level
        b += same << level
    return place[order], np.concatenate([[0], np.where(shared > 0, shared + SEED - 1, 0)])


def _joined(children: list[list[int]], shared: int, left: dict[int, int], runs: list[tuple[int, int, int]]) -> list[int]:
    """The occurrences of an interval in text order; adds the runs that show between its children.

    ``left`` has the class of the word before each occurrence.
    """
    def compare(a: int, b: int) -> None:
        period = b - a
        if (REPEATS - 1) * period <= shared and shared + period >= LEAST and left[a] != left[b]:
            runs.append((a, shared + period, period))

    longest = max(children, key=len)
    child = {p: i for i, own in enumerate(children) if own is not longest for p in own}
    if 8 * len(child) >= len(longest):
        joined = sorted(chain.from_iterable(children))
        for a, b in pairwise(joined):
            if child.get(a) != child.get(b):
                compare(a, b)
        return joined
    for p in child:
        insort(longest, p)
    for p, i in child.items():
        k = bisect_left(longest, p)
        if k and child.get(longest[k - 1]) != i:
            compare(longest[k - 1], p)
        if k + 1 < len(longest) and longest[k + 1] not in child:
            compare(p, longest[k + 1])
    return longest


def find_runs(part: Words) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of some texts, in any order; starts count the words of all texts."""
    at, seed = _repeated_seeds(part)
    if not len(at):
        return []
    places, shared = (x.tolist() for x in _sorted_suffixes(at, seed))
    before = part.hashes[at - 1]
    before[np.isin(at, part.limits)] = 0  # the first word of a text has none before it
    left = dict(zip(at.tolist(), before.tolist(), strict=True))
    runs: list[tuple[int, int, int]] = []
    open_: list[tuple[int, list[list[int]]]] = []  # intervals around the present suffix: shared words and children
    for place, n in zip(places, [*shared[1:], 0], strict=True):
        own = [place]
        while open_ and open_[-1][0] > n:
            depth, children = open_.pop()
            children.append(own)
            own = _joined(children, depth, left, runs)
        if n:
            if open_ and open_[-1][0] == n:
                open_[-1][1].append(own)
            else:
                open_.append((n, [own]))
    return runs


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        for part in words(batch["text"], SPACED, fold=False):
            n = len(part.limits) - 1
            per_row: dict[int, list] = {}
            for start, length, period in find_runs(part):
                row = int(np.searchsorted(part.limits, start, "right")) - 1
                per_row.setdefault(row, []).append((start - int(part.limits[row]), length, period))
            texts = []
            for row, text in enumerate(batch["text"].slice(part.first_row, n).cast(pa.large_binary()).to_pylist()):
                kept = (text or b"").split()
                if row in per_row:
                    dropped = np.zeros(len(kept), bool)
                    for start, length, period in per_row[row]:
                        dropped[start + period:start + length] = True
                    kept = [kept[i] for i in np.flatnonzero(~dropped)]
                texts.append(b" ".join(kept))
            found = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in sorted(per_row.get(i, ()), key=lambda r: (r[0], r[2]))]
                     for i in range(n)]
            yield pa.record_batch({"doc_id": batch["doc_id"].slice(part.first_row, n), "runs": pa.array(found, run),
                                   "text": pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(pa.string())})


def collapse_runs(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` by start and period, and its ``text`` without their repeats.

    Runs have ``start`` (number of the first word, from 0), ``length`` and
    ``period`` in words.  Words end at ASCII white space and compare exactly.  A word goes if
    it lies in a run behind its first period; the others are joined by single
    spaces.  Null and empty texts have no runs and an empty text.  Repeated
    rows all stay; other columns are left out.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_collapse, f"doc_id {id_type}, runs {RUNS}, text string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """For each document of :func:`collapse_runs` its number of runs, the longest one, and digests of all runs and of the text that stays."""
    # Among equally long runs, the first; among these, the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
