"""Embedding groups against a brute-force cosine comparison."""

from __future__ import annotations

import numpy as np

from plantpulse.llm import embedding_duplicates
from plantpulse.llm.embedding_duplicates import embedding_groups


def brute_force(rows, usual):
    good = [(i, np.array(v, float)) for i, v in rows
            if v is not None and len(v) == usual and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    x = np.vstack([v / np.linalg.norm(v) for _, v in good])
    near = x @ x.T >= 0.95
    ids = np.array([i for i, _ in good])
    label = ids.copy()
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            break
        label = new
    out = {i: (0, i) for i, _ in rows}
    out.update({int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), label)})
    return out


def _vectors():
    """Made-up vectors: families of near and equal copies, a chain, and unusable ones."""
    rng = np.random.default_rng(5)
    rows = []
    for size in (1,) * 300 + (2, 5, 40, 90):
        base = rng.normal(size=16)
        rows += [(base + rng.normal(size=16) * 0.12).tolist() for _ in range(size)]
    rows += [rows[0]] * 7 + [[2 * x for x in rows[1]]]
    rows += [[float(np.cos(a)), float(np.sin(a))] + [0.0] * 14 for a in np.arange(0, 3, 0.3)]
    rows += [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16, [1.0, 2.0], []]
    order = rng.permutation(len(rows))
    return [(int(i) * 2 + 5, rows[j]) for i, j in enumerate(order)]


def _assert_exact(spark, rows, usual, visits=None):
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows],
                                  "vec_id long, embedding array<double>, label int, block int")
    got = [(r.vec_id, (r.n_links, r.component_id), r.kept) for r in embedding_groups(table, visits=visits).collect()]
    want = brute_force(rows, usual)
    assert len(got) == len(rows) and {i: found for i, found, _ in got} == want
    assert all(kept == (i == component) for i, (_, component), kept in got)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", 40)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 20)
    _assert_exact(spark, _vectors(), 16)


def test_links_across_cells(spark, monkeypatch):
    """Vectors spread along a few directions link across every border between cells."""
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", 40)
    angles = np.random.default_rng(8).permutation(np.arange(0, 6.2, 0.012))
    _assert_exact(spark, [(i, [float(np.cos(a)), float(np.sin(a)), 0.1]) for i, a in enumerate(angles)], 3)


def test_few_visits_find_nearly_all_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", 40)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 60)
    rows = [(i, v) for i, v in _vectors() if v and len(v) == 16 and None not in v]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want, got = brute_force(rows, 16), {r.vec_id: r.n_links for r in embedding_groups(table).collect()}
    assert all(got[i] <= n for i, (n, _) in want.items())
    assert sum(got.values()) >= 0.97 * sum(n for n, _ in want.values())


def test_each_length_is_a_table_of_its_own(spark):
    rows = [(i, [1.0 + i % 3, 2.0, 3.0][:2 + i % 2]) for i in range(12)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in
           embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    for length in (2, 3):
        part = [(i, v) for i, v in rows if len(v) == length]
        assert {i: got[i] for i, _ in part} == brute_force(part, length)


def test_very_large_and_very_small_components(spark):
    vectors = [[1e200, 1e199], [1.0, 0.1], [1e-200, 1e-201], [1e-200, 1e-200], [5e-324, 0.0], [1.7e308, 1.7e308]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_groups(table).collect()}
    assert got == {0: (3, 0), 1: (3, 0), 2: (3, 0), 4: (3, 0), 3: (1, 3), 5: (1, 3)}


def test_empty_table(spark):
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
