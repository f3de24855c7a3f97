"""Scores and draw against a plain computation over all texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from plantpulse.llm import importance_sampling as sampling

SCHEMA = "doc_id long, text string, score string"


def _features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows, target):
    found = [_features(text) for _, text, _ in rows]
    corpus, wanted = Counter(b for f in found for b in f), Counter(b for t in target for b in _features(t))
    size, wanted_size = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    out = []
    for (doc_id, _, _), buckets in zip(rows, found):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * wanted_size))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        key = "7" if doc_id is None else f"7:{doc_id}"
        uniform = (int(hashlib.sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        out.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None])
    ranked = sorted((r for r in out if r[1] >= 39), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1], r[2]))
    for rank, row in enumerate(ranked[:25 * len(ranked) // 100], 1):
        row[4] = rank
    return out


def _rows(count):
    rng = random.Random(count)
    words = ["Tea", "CUP", "naïve", "Éa", "x9", "über", "a_b", "…", "the", "of", "K", " ", "don't"]
    rows = [(rng.choice([i, i // 3, None]), " ".join(rng.choices(words, k=rng.randrange(60))), "") for i in range(count)]
    return rows + [(5, None, ""), (6, "", ""), (7, "word " * 50_000, ""), (7, "word " * 50_000, ""), (None, "b " * 30, "")]


def _sorted(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, x or 0) for x in r))


@pytest.mark.parametrize("count", [0, 40, 1500])
def test_scores_and_ranks(spark, count):
    rows, target = _rows(count), ["the tea of the cup", None, "über naïve"]
    got = sampling.draw_for_target(spark.createDataFrame(rows, SCHEMA),
                                   spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert _sorted(got.collect()) == _sorted(expected(rows, target))


def test_a_wrong_bracket_is_widened(spark, monkeypatch):
    scored = spark.range(5000).selectExpr("id % 700 AS score")
    monkeypatch.setattr(type(scored), "approxQuantile", lambda *_: [650.0, 660.0])
    low, high, above = sampling.score_bracket(scored, 5000, 4000)
    assert (low, high, above) == (0, 699, 0)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert sampling.draw_for_target(empty, empty).collect() == []
