"""Language of a text by rank-order profiles of its letter n-grams.

A profile lists the most frequent runs of one to three letters, most frequent first; the
space before and after a word counts as a letter of longer runs. A text is compared with
every language by how far each of its n-grams is out of place in that language's list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.text_batches import text_slices

PROFILE_GRAMS = 1000
UNDETERMINED = "und"

# Code points take 21 bits, so three of them fit a 64-bit number.
_BITS, _SPACE = 21, ord(" ")


def letters_only(text: Column) -> Column:
    """Words of small letters with one space between them; null without any letter."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(words.rlike(r"\p{L}"), words)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of one to three letters as numbers, and how often each occurs.

    Only the runs of three are sorted; shorter ones are sums over those they begin.
    """
    points = np.frombuffer(f" {text}  ".encode("utf-32-le"), dtype="<u4").astype("int64")
    grams = np.sort((points[:-2] << 2 * _BITS) | (points[1:-1] << _BITS) | points[2:])
    counts = np.ones(len(grams), dtype="int64")
    found = []
    for letters in (3, 2, 1):
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        grams, counts = grams[first], np.add.reduceat(counts, first)
        # No run reaches over a space, and a space alone is none.
        inside = grams >> _BITS & (1 << _BITS) - 1 if letters == 3 else grams if letters == 1 else None
        valid = slice(None) if inside is None else inside != _SPACE
        found.append((grams[valid], counts[valid]))
        grams = grams >> _BITS
    return np.concatenate([g for g, _ in found]), np.concatenate([n for _, n in found])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        for lang, texts in batch.to_pandas().groupby("lang")["text"]:
            grams, counts = gram_counts(" ".join(texts))
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()),
                                              "gram": grams, "occurrences": counts})


def language_profiles(labelled: DataFrame, size: int = PROFILE_GRAMS) -> pd.DataFrame:
    """The ``size`` most frequent n-grams of each language, as ``lang, gram, place`` from 0.

    ``labelled`` has ``text, lang``; all its rows count, but for those without language or
    letters. Equally frequent n-grams are ordered by their number. The result has at most
    ``size`` rows per language, so it fits the driver and every task.
    """
    texts = labelled.select("lang", letters_only(F.col("text")).alias("text")).dropna()
    totals = (texts.mapInArrow(_count, "lang string, gram long, occurrences long")
              .groupBy("lang", "gram").agg(F.sum("occurrences").alias("occurrences")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("occurrences").desc(), "gram"))
    return (totals.withColumn("place", place).where(F.col("place") <= size)
            .select("lang", "gram", (F.col("place") - 1).alias("place")).toPandas())


class LanguageModel:
    """Profiles of all languages as one table: a row per n-gram, a column per language."""

    def __init__(self, profiles: pd.DataFrame, size: int = PROFILE_GRAMS):
        self.size = size
        table = profiles.pivot(index="gram", columns="lang", values="place").sort_index()
        self.languages = list(table.columns)
        self.grams = np.append(table.index.to_numpy(dtype="int64"), np.iinfo("int64").max)
        self.places = np.vstack([table.to_numpy(dtype="float64"), np.full(len(self.languages), np.nan)])

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 less the share of the largest possible distance to it."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        grams, counts = gram_counts(text)
        grams = grams[np.lexsort((grams, -counts))[:self.size]]
        row = np.searchsorted(self.grams, grams)
        row[self.grams[row] != grams] = len(self.grams) - 1
        apart = np.abs(self.places[row] - np.arange(len(grams))[:, None])
        # An n-gram that a language lacks is as far out of place as possible.
        distances = np.nan_to_num(apart, nan=self.size).sum(axis=0)
        best = int(distances.argmin())
        return self.languages[best], 1 - float(distances[best]) / (self.size * len(grams))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id, lang_pred, score`` (0 to 1, higher: more alike).

    A null text, a text without letters, and every text if no language was learned get
    ``und`` and 0. Of equally near languages the first by name is chosen. Each row
    depends on its own text only.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [model.identify(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    texts = docs.select("doc_id", letters_only(F.col("text")).alias("text"))
    schema = texts.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return texts.mapInArrow(identify, schema)
