"""Trees of texts: every level follows from the one below, and edits are found in their branch."""

from __future__ import annotations

import hashlib
import random

from plantpulse.llm.merkle_fingerprints import changed_sections, compare_versions, fingerprint_text, likeness, merkle_tree

SCHEMA = "doc_id long, text string, edited string, other string, tree string"


def _trees(spark, texts):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r[0] for r in table.select("i", merkle_tree(table.text).alias("t")).orderBy("i").select("t").collect()]


def _branch(section):
    """Node of a section, and node and leaves of its paragraphs."""
    node, *paragraphs = section.split(" ")
    return node, [(p[:16], [p[i:i + 8] for i in range(16, len(p), 8)]) for p in paragraphs]


def test_an_edit_changes_one_leaf_and_the_nodes_above_it(spark):
    lines = [f"paragraph {i} " + "x" * 100 for i in range(20)]
    edited = [*lines[:12], lines[12][:70] + "Y" + lines[12][71:], *lines[13:]]
    before, after = (list(map(_branch, tree)) for tree in _trees(spark, ["\n".join(lines), "\n".join(edited)]))
    assert [len(paragraphs) for _, paragraphs in before] == [8, 8, 4]
    assert [a[0] == b[0] for a, b in zip(before, after)] == [True, False, True]
    old, new = before[1][1], after[1][1]
    assert [a[0] == b[0] for a, b in zip(old, new)] == [True] * 4 + [False] + [True] * 3
    assert [a == b for a, b in zip(old[4][1], new[4][1])] == [True, True, False, True]


def test_equal_texts_alone_have_equal_fingerprints(spark):
    texts = [None, "", "\n", "\n\n", "a", "a\n", "\na", "ab", "a\nb", "a b", "x" * 64, "x" * 65, "x" * 32 + "\n" + "x" * 32,
             "é", "\r", "a\rb", "\U0001f600" * 9]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    prints = [r[0] for r in table.select(fingerprint_text(merkle_tree(table.text))).collect()]
    assert prints[0] == prints[1] and len(set(prints)) == len(texts) - 1


def test_edit_is_located(spark):
    text = "\n".join(f"paragraph {i}" for i in range(40))
    pair = spark.createDataFrame([(text, text.replace("paragraph 20", "other"))], "a string, b string")
    assert pair.select(changed_sections(merkle_tree(pair.a), merkle_tree(pair.b))).first()[0] == [2]


def test_likeness_follows_the_share_of_equal_text(spark):
    rng = random.Random(3)
    long, other = ("".join(rng.choices("abcdefghijklmnop ", k=64_000)) for _ in range(2))
    lines = "\n".join(long[i:i + 50] for i in range(0, 50_000, 50))
    pairs = [(long, other, 0.0), (long, long, 1.0), (long, long[:32_000] + other[:32_000], 0.5), ("", "", 1.0), ("", "text", 0.0),
             (None, "", 1.0), (lines, lines[:40_800] + other[:10_000], 0.8), ("same\n" * 900, other, 0.0), ("\n", "", 0.0)]
    table = spark.createDataFrame(pairs, "a string, b string, want double")
    for r in table.select(likeness(merkle_tree(table.a), merkle_tree(table.b)).alias("got"),
                          likeness(merkle_tree(table.b), merkle_tree(table.a)).alias("back"), "want").collect():
        assert abs(r.got - r.want) < 0.02 and r.got == r.back


def test_versions_are_compared_row_by_row(spark):
    rows = [(1, "one text", "one word", "other", "x"), (1, "one text", "one text", None, "x"), (None, None, "", "a", "x"),
            (2, "long " * 50_000, "long " * 40_000, "", "x")]
    got = compare_versions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.n_chars) for r in got] == [(1, 8), (1, 8), (None, 0), (2, 250_000)]
    assert [r.edited_sha256 for r in got] == [hashlib.sha256(row[2].encode()).hexdigest() for row in rows]
    assert [r.fingerprint == r.edited_fingerprint for r in got] == [False, True, True, False]
    assert got[1].near_edited == got[2].near_edited == 1 and got[0].fingerprint == got[1].fingerprint
    assert compare_versions(spark.createDataFrame([], SCHEMA)).count() == 0
