"""The lexicon automaton against plain edit distance, and held-out accuracy of the scores."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plantpulse.llm.toxicity import LexiconAutomaton, ToxicityModel, fit_toxicity, toxicity_score


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_matches_edit_distance():
    rng = random.Random(3)
    terms = ["abcab", "abcde", "bcdea", "abc", "ccccccc", "ab"]
    automaton = LexiconAutomaton(terms, ["dddd"])
    for _ in range(20000):
        word = "".join(rng.choice("abcde") for _ in range(rng.randint(0, 8)))
        close = [(_distance(word, t), t) for t in terms]
        close = [d for d, t in close if d == 0 or d == 1 and len(t) >= 5]
        want = 0 if word.startswith("dddd") else min(close, default=None)
        got = automaton.match(word)
        assert (got and got[1]) == want, word


def _texts(n, seed):
    """Made-up texts: toxic ones hold an insult of an invented language."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("ra", "lo", "ti", "mu")]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(5, 60))]
        toxic = int(rng.random() < 0.2)
        for _ in range(2 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["zorgwump", "snarkel", "vexi" + rng.choice(words)]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_accuracy_and_misspellings(spark):
    schema = "doc_id int, text string, toxic int"
    model = fit_toxicity(spark.createDataFrame(_texts(600, 1), schema))
    assert {"zorgwump", "snarkel"} <= set(model.terms) and "vexi" in model.stems
    held = spark.createDataFrame(_texts(400, 2), schema).withColumn("p", toxicity_score(F.col("text"), model))
    right = held.where((F.col("p") >= 0.3) == (F.col("toxic") == 1)).count()
    assert right >= 396
    odd = ["bara zorgwunp snarkl lomu", 'bara "you snarkel" said bara', "bara you snarkel bara", "bara", "", None,
           "bara " * 40000 + "zorgwump snarkel"]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in odd], "text string")
              .select(toxicity_score(F.col("text"), model)).collect()]
    assert scores[0] >= 0.3 and scores[1] < scores[2] and scores[6] >= 0.3
    assert scores[3] == scores[4] == scores[5] < 0.3


def test_without_labels(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    assert fit_toxicity(empty) == ToxicityModel()
    assert fit_toxicity(spark.createDataFrame([("a", None), (None, 1), ("b", 0)], "text string, toxic int")) == ToxicityModel()
