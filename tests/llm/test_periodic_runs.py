"""Periodic runs against a search through all periods."""

import hashlib

import numpy as np
import pyarrow as pa

from aerostream.llm import periodic_runs as p
from aerostream.llm.words import SPACED, words


def brute_force(w):
    found = {}
    for period in range(len(w) // 4, 0, -1):
        start = 0
        while start + period < len(w):
            end = start
            while end + period < len(w) and w[end] == w[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found[start, end - start + period] = period  # smaller periods come later
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    rng = np.random.default_rng(5)
    texts = [None, "", "  \t", "a", "a " * 5, "a " * 6, "b" + " a" * 7 + " c", "A a " * 9, "x y z " * 4, "x y z " * 3 + "x y", "ab  ab\tab\nab ab ab"]
    for size, letters in ((40, 2), (60, 3), (200, 2), (400, 4)):
        texts += [" ".join(rng.choice(list("abcd")[:letters], size)) for _ in range(25)]
    for _ in range(30):  # periods inside periods
        inner = list(rng.choice(list("ab"), 3)) * int(rng.integers(2, 7)) + list(rng.choice(list("abc"), 4))
        texts.append(" ".join([*rng.choice(list("abc"), 5), *inner * int(rng.integers(1, 7)), *rng.choice(list("abc"), 5)]))
    return [*texts, "long " * 30_000, " ".join(f"w{i % 700}" for i in range(9000)), "v" * 5000 + " end"]


def test_runs_are_those_of_all_periods():
    texts = made_up_texts()
    found = {i: [] for i in range(len(texts))}
    for part in words(pa.array(texts), SPACED, fold=False):
        for start, length, period in p.find_runs(part):
            row = int(np.searchsorted(part.limits, start, "right")) - 1
            found[part.first_row + row].append((start - int(part.limits[row]), length, period))
    for i, text in enumerate(texts[:-3]):
        assert sorted(found[i]) == brute_force((text or "").split()), text
    assert [found[len(texts) - k] for k in (3, 2, 1)] == [[(0, 30_000, 1)], [(0, 9000, 700)], []]


def test_collapsed_texts_and_report(spark):
    texts = made_up_texts()[:-3]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    collapsed = p.collapse_runs(table)
    rows, report = ({r.doc_id: r for r in df.collect()} for df in (collapsed, p.run_report(collapsed)))
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        w = (text or "").split()
        runs = brute_force(w)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert rows[i].text == kept and [tuple(r) for r in rows[i].runs] == runs
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert report[i][1:6] == (len(runs), *(best and (*best, 1000 * best[1] // best[2]) or [None] * 4))
        assert report[i].runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert report[i].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert p.collapse_runs(table.where("false")).count() == 0
