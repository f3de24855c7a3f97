"""Near-duplicate groups against a brute-force comparison of all shingle sets."""

from __future__ import annotations

import random
import re

from plantpulse.llm.near_duplicates import near_duplicate_groups


def _words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def _shingles(text):
    words = _words(text)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(rows):
    sets = {i: _shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def _corpus():
    """Made-up texts: families of edited copies, chains, exact copies and odd rows."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "é", "Straße", "x y"]
    texts = []
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(20, 300))]
        for _ in range(8):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += ["One two", "one  TWO", "one two three", None, "", " \n\t", " ", "É b", "é b",
              "A b c d e", "a B c d e", "long " * 30000 + "end", "long " * 70000 + "end"]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_groups_match_brute_force(spark):
    rows = _corpus()
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, component long")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    want = brute_force(rows)
    assert len(got) == len(rows)
    for doc_id, (size, component) in want.items():
        row = got[doc_id]
        assert (row.n_shingles, row.component_id, row.kept) == (size, component, component == doc_id)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (2, "a b c")]
    got = sorted(tuple(r) for r in near_duplicate_groups(spark.createDataFrame(rows, schema))
                 .fillna(-1).collect())
    assert got == [(-1, 1, -1, True), (2, 1, 2, True), (5, 1, 2, False), (5, 1, 2, False)]
