"""Source targets against a step-by-step computation, and the mix against its own laws."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from plantpulse.llm.mixing import mix_report, mixed_documents


def expected_targets(sizes):
    """Reshare the excess by weight until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(order)
    while open_:
        share = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if share * weight[s] > 2 * sizes[s]}
        if not above:
            return target | {s: share * weight[s] for s in open_}
        for s in above:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def _rows():
    texts = [("b", 5000), ("a", 40), ("é", 300), (None, 700), ("Z", 900), ("empty", 0), ("c", 3)]
    rows, doc_id = [], 0
    for source, count in texts:
        for i in range(max(1, count // 7)):
            words = " \t".join(f"{source}{i}w{j}" for j in range((i * 7) % 30 if count else 0))
            rows.append((doc_id, words or None, source, len(words), "extra"))
            doc_id += 3
    return rows


SCHEMA = "doc_id long, text string, source string, n_chars long, target string"


def test_targets_and_taken_words(spark):
    rows = _rows()
    sizes, total = {r[0]: len((r[1] or "").split()) for r in rows}, Counter()
    for r in rows:
        total[r[2]] += sizes[r[0]]
    want = expected_targets(total)
    source = {r[0]: r[2] for r in rows}
    taken = defaultdict(int)
    got = mix_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], total[s])
        assert abs(r.target - want[s]) < 1e-6 and 0 <= r.taken <= 2 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 + 1e-6 for s in want)


def test_targets_of_many_sources(spark):
    """Even sources of three weights: only some of them fill up."""
    rows = [(i, "w " * (100 + i % 7), f"s{i % 23}", 0, "") for i in range(900)]
    total = Counter()
    for r in rows:
        total[r[2]] += len(r[1].split())
    want = expected_targets(total)
    got = mix_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(abs(r.target - want[f"s{r.doc_id % 23}"]) < 1e-6 for r in got)
    assert abs(sum(r.taken for r in got) - 1.5 * sum(total.values())) <= 23


def test_mixed_documents_agree_with_the_report(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    taken = {r.doc_id: r.taken for r in mix_report(docs).collect() if r.taken}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        assert r.n_chars == len(r.text or "")
        words[r.doc_id] += len(re.findall(r"\S+", r.text or ""))
    assert {k: v for k, v in words.items() if v} == taken


def test_empty_and_repeated_rows(spark):
    assert mix_report(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", "s", 5, ""), (1, "a b c", "s", 5, ""), (1, "a b c", "s", 5, ""), (2, None, None, None, None)]
    got = mix_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 4 and abs(sum(r.taken for r in got) - 13.5) <= 2
