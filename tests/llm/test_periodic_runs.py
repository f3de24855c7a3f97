"""Runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np

from plantpulse.llm.periodic_runs import collapse_runs, periodic_runs


def every_run(words):
    """All maximal stretches by definition, keeping a stretch only under its smallest period."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _sequences():
    rng = random.Random(5)
    for letters in (1, 2, 3, 6):
        for _ in range(120):
            yield [rng.randrange(letters) for _ in range(rng.randrange(1, 90))]
    for _ in range(150):  # planted runs, also inside each other and with long periods
        words = []
        while len(words) < 300:
            base = [rng.randrange(4) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 21, 40]))]
            words += (base * rng.randrange(1, 9))[:rng.randrange(1, 200)]
        yield words


def test_runs_equal_an_exhaustive_search():
    for words in _sequences():
        assert periodic_runs(np.array(words)) == every_run(words), words


def test_texts_are_collapsed(spark):
    rng = random.Random(8)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "\x0ba  b\ta b a b a b\na\x0c", "x y " * 8,
             "\x1fa " * 7, " ".join("nie wieder") * 4, "w " * 200_000]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(200)]
    rows = [(i % 150, text, 1) for i, text in enumerate(texts)] + [(None, "b " * 9, 1)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    want = []
    for doc_id, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))

    def by_id(row):
        return row[0] is None, row[0] or 0, row[2]

    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=by_id) == sorted(want, key=by_id)
    assert collapse_runs(spark.createDataFrame([], "doc_id string, text string")).count() == 0
