"""Toxicity scores from a learned lexicon, misspellings included, and each hit's context."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Documented bound of the training sample; rows beyond it are thinned evenly by hash.
MAX_TRAINING_TEXTS = 20_000
# A lexicon entry occurs in this share of the toxic texts at least, and this many times
# as often in toxic texts as in others.
MIN_SHARE, MIN_TEXTS, MIN_LIFT = 0.01, 5, 20.0
MIN_STEM, STEM_WORDS = 4, 3
MIN_FUZZY_LENGTH = 5
FUZZY_WEIGHT = 0.5
REJECT_SCORE = 0.3

WORD = re.compile(r"[^\W_]+")
_QUOTES = re.compile("[\"“”„«»]")
_REPORTING = frozenset("said says wrote writes quote quoted quotes called replied word term".split())
_WINDOW = 40


class LexiconAutomaton:
    """Levenshtein automata of all lexicon terms at once, run along their common trie.

    A state is the set of (trie node, edits so far) that an input can have reached;
    its successors are worked out when first needed and kept. Words of most texts
    leave the trie within a few letters, so they cost a few dictionary lookups.
    ``match`` gives ``(term, edits)`` of the closest term, or None. A stem matches
    every word that begins with it exactly.
    """

    def __init__(self, terms: list[str], stems: list[str]):
        self._next: list[dict[str, int]] = [{}]
        self._letters: list[int] = [0]
        self._term: dict[int, str] = {}
        self._stem: dict[int, str] = {}
        for ends, entries in ((self._term, terms), (self._stem, stems)):
            for entry in entries:
                ends[self._insert(entry)] = entry
        # Deepest term below each node, so that edits are allowed in long terms only.
        self._longest = list(self._letters)
        for node in range(len(self._next) - 1, -1, -1):
            for child in self._next[node].values():
                self._longest[node] = max(self._longest[node], self._longest[child])
        self._states: dict[frozenset, int] = {}
        self._members: list[frozenset] = []
        self._results: list[tuple[str, int] | None] = []
        self._moves: list[dict[str, int]] = []
        self._start = self._state(self._close({(0, 0)}))

    def _insert(self, entry: str) -> int:
        node = 0
        for letter in entry:
            if letter not in self._next[node]:
                self._next[node][letter] = len(self._next)
                self._next.append({})
                self._letters.append(self._letters[node] + 1)
            node = self._next[node][letter]
        return node

    def _close(self, reached: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by leaving out one letter of a term."""
        skipped = {(child, 1) for node, edits in reached if edits == 0
                   for child in self._next[node].values() if self._longest[child] >= MIN_FUZZY_LENGTH}
        both = reached | skipped
        return frozenset((n, e) for n, e in both if e == 0 or (n, 0) not in both)

    def _state(self, members: frozenset) -> int:
        if members not in self._states:
            self._states[members] = len(self._members)
            self._members.append(members)
            self._moves.append({})
            hits = [(e, self._term[n]) for n, e in members
                    if n in self._term and (e == 0 or len(self._term[n]) >= MIN_FUZZY_LENGTH)]
            best = min(hits, default=None)
            self._results.append((best[1], best[0]) if best else None)
        return self._states[members]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self._members[state]:
            if letter in self._next[node]:
                reached.add((self._next[node][letter], edits))
            if edits == 0 and self._longest[node] >= MIN_FUZZY_LENGTH:
                reached.add((node, 1))
                reached |= {(child, 1) for child in self._next[node].values()}
        target = self._state(self._close(reached)) if reached else -1
        for node, edits in reached:
            if edits == 0 and node in self._stem:
                target = -2 - node
        self._moves[state][letter] = target
        return target

    def match(self, word: str) -> tuple[str, int] | None:
        state, moves = self._start, self._moves
        for letter in word:
            state = moves[state].get(letter) if letter in moves[state] else self._move(state, letter)
            if state < 0:
                return None if state == -1 else (self._stem[-2 - state], 0)
        return self._results[state]


@dataclass
class ToxicityModel:
    """Lexicon weights, harmless words that resemble an entry, and the score curve."""

    terms: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    harmless: frozenset = frozenset()
    intercept: float = -3.0
    slope: float = 1.0

    def scorer(self) -> "_Scorer":
        return _Scorer(self)


class _Scorer:
    """Weighs the hits of texts; remembers words between texts, up to a fixed number."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._automaton = LexiconAutomaton(sorted(model.terms), sorted(model.stems))
        self._plain: set[str] = set()
        self._hits: dict[str, tuple[str, float]] = {}

    def _look_up(self, word: str) -> None:
        found = None if word in self._model.harmless else self._automaton.match(word)
        if found is None:
            self._plain.add(word)
            return
        entry, edits = found
        weight = self._model.terms.get(entry) or self._model.stems[entry]
        self._hits[word] = entry, weight * (FUZZY_WEIGHT if edits else 1.0)

    def evidence(self, text: str | None) -> float:
        """Sum over distinct lexicon entries of the strongest hit's weight in its context."""
        if not text:
            return 0.0
        lowered = text.lower()
        words = set(WORD.findall(lowered))
        if len(self._plain) > 300_000:
            self._plain.clear()
        for word in words - self._plain - self._hits.keys():
            self._look_up(word)
        found = words & self._hits.keys()
        if not found:
            return 0.0
        best: dict[str, float] = {}
        for match in WORD.finditer(lowered):
            if match[0] in found:
                entry, weight = self._hits[match[0]]
                weight *= _context_factor(lowered, match.start(), match.end())
                best[entry] = max(best.get(entry, 0.0), weight)
        return sum(best.values())


def _context_factor(text: str, start: int, end: int) -> float:
    """How much a hit counts: little between quotation marks or next to words of reporting."""
    before, after = text[max(0, start - _WINDOW):start], text[end:end + _WINDOW]
    if _QUOTES.search(before) and _QUOTES.search(after):
        return 0.3
    return 0.6 if _REPORTING & {*WORD.findall(before), *WORD.findall(after)} else 1.0


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts per word and label, summed within each batch."""
    for frame in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(frame["text"], frame["toxic"]):
            counts[int(toxic)].update(set(WORD.findall((text or "").lower())))
        words = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"word": words, "clean": [counts[0][w] for w in words],
                            "toxic": [counts[1][w] for w in words]})


def _choose(counted: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Entries frequent enough in toxic texts and rare enough in others, with their log-odds."""
    lift = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    least = max(MIN_TEXTS, math.ceil(MIN_SHARE * toxic))
    rows = counted.where((F.col("toxic") >= least) & (lift >= min(MIN_LIFT, clean / 5 + 1))).select("word", F.log(lift))
    return {r[0]: r[1] for r in rows.collect()}


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn a lexicon and a score curve from texts labelled 1 (toxic) or 0.

    Uses at most about ``MAX_TRAINING_TEXTS`` rows, chosen by a hash of the text,
    and each distinct text once; one that is labelled both ways counts as toxic. Rows with a null text or label teach nothing.
    Without toxic or without clean texts the model finds nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where(
        "text IS NOT NULL AND toxic IN (0, 1)").withColumn("key", F.xxhash64("text"))
    keep = min(1.0, MAX_TRAINING_TEXTS / max(1, rows.count()))
    sample = (rows.where(F.pmod("key", F.lit(1_000_000)) < int(keep * 1_000_000))
              .groupBy("key").agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("key").persist())
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        sample.unpersist()
        return ToxicityModel()
    words = (sample.mapInPandas(_count_words, "word string, clean long, toxic long")
             .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist())
    terms = _choose(words, toxic, clean)
    # Families of words that share a beginning seen in toxic texts only.
    lengths = F.sequence(F.lit(MIN_STEM), F.length("word") - 1)
    families = (words.where(F.length("word") > MIN_STEM)
                .select("clean", "toxic", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n)))
                        .alias("word"))
                .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                                     F.count_if(F.col("toxic") > 1).alias("members"))
                .where(f"clean = 0 AND members >= {STEM_WORDS}"))
    stems = _choose(families, toxic, clean)
    stems = {s: w for s, w in stems.items() if not any(s[:n] in stems for n in range(MIN_STEM, len(s)))}

    def resembling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = LexiconAutomaton(sorted(terms), sorted(stems))
        for frame in batches:
            yield frame[[(automaton.match(w) or (w, 0))[1] > 0 for w in frame["word"]]]

    harmless = frozenset(r["word"] for r in words.where("clean > 0").select("word")
                         .mapInPandas(resembling, "word string").collect())
    model = ToxicityModel(terms, stems, harmless)
    curve = (sample.select("toxic", F.round(evidence(F.col("text"), model), 1).alias("evidence"))
             .groupBy("evidence").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas())
    words.unpersist()
    sample.unpersist()
    model.intercept, model.slope = _fit_curve(curve)
    return model


def _fit_curve(curve: pd.DataFrame) -> tuple[float, float]:
    """Logistic regression of the label on the evidence, from counts per evidence value."""
    x = np.column_stack([np.ones(len(curve)), curve["evidence"].to_numpy(float)])
    n, positive = curve["n"].to_numpy(float), curve["toxic"].to_numpy(float)
    beta, ridge = np.array([-2.0, 0.5]), np.diag([0.01, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (positive - n * p) - ridge @ beta)
        beta = beta + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), max(0.01, float(beta[1]))


def evidence(text: Column, model: ToxicityModel) -> Column:
    """Weighted lexicon hits of a text; 0 for a null or empty one."""
    @F.arrow_udf(DoubleType())
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = model.scorer()
        for texts in batches:
            yield pa.array([scorer.evidence(t.as_py()) for t in texts], pa.float64())
    return weigh(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, from 0 to 1; a text without hits gets the base rate."""
    return 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * evidence(text, model))))
