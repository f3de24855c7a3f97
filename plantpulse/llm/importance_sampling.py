"""Draw the documents that most resemble a target collection, by hashed word features.

Every text is a bag of words and word pairs, hashed into buckets. A bucket's gain says
how much more common it is in the target than in the corpus; a document's weight is its
mean gain. Adding Gumbel noise to the weights and keeping the highest scores draws
documents without replacement, likelier the more they resemble the target.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.text_batches import text_slices
from plantpulse.operators.ordering import with_global_position
from plantpulse.session import stage_table

BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 25
SEED = 7
# Rank error of the quantile sketch, as a share of the rows.
SKETCH_ERROR = 0.001

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def feature_buckets(text: bytes | None) -> np.ndarray:
    """Buckets of all words and pairs of neighbouring words; capitals A-Z count as small letters."""
    words = _WORD.findall((text or b"").lower())
    singles = list(map(crc32, words))
    # The checksum of a pair continues that of its first word over a space and the second word.
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), singles))
    return np.array([*singles, *pairs], dtype="int64") % BUCKETS


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in text_slices(batches):
        yield batch, [feature_buckets(text) for text in batch.column("text").to_pylist()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype="int64")
    for _, found in _texts(batches):
        counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bucket", "features"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all rows of ``text``; a fixed number of sums reaches the driver."""
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count, "bucket long, features long")
    counts = np.zeros(BUCKETS)
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        counts[row.bucket] = row.features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of every bucket's smoothed share in target and corpus, rounded down."""
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype("int64")


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _texts(batches):
            weights = [int(gains[buckets].sum()) // max(1, len(buckets)) for buckets in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, found), pa.int64()),
                                              pa.array(weights, pa.int64())], names=["doc_id", "n_features", "weight"])
    return weigh


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variate, rounded down, that depends on seed and id alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def score_bracket(scored: DataFrame, rows: int, drawn: int) -> tuple[int, int, int]:
    """Two scores between which the last of the ``drawn`` highest lies, and how many rows are above them.

    A quantile sketch proposes the two. They are counted against all rows, and moved
    apart until the counts prove that the cutoff lies between them.
    """
    margin = 2 * SKETCH_ERROR
    while True:
        ends = [max(0.0, 1 - drawn / rows - margin), min(1.0, 1 - drawn / rows + margin)]
        if margin >= 1:
            low, high = scored.agg(F.min("score"), F.max("score")).first()
        else:
            low, high = map(int, scored.approxQuantile("score", ends, SKETCH_ERROR))
        above, inside = scored.agg(F.count_if(F.col("score") > high),
                                   F.count_if(F.col("score").between(low, high))).first()
        if above < drawn <= above + inside:
            return low, high, above
        margin *= 8


def draw_for_target(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT,
                    min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Score all documents by their likeness to ``target`` and draw a share of them.

    ``docs`` has ``doc_id, text``, ``target`` has ``text``. Returns per row ``doc_id,
    n_features, weight, score, rank``: of the N documents with at least ``min_words`` words,
    the ``share_percent`` * N / 100 with the highest scores are ranked from 1, smaller ids
    first among equal scores; all others have a null rank. Null and empty texts have no
    features and weight 0. Rows that repeat an id are documents of their own with the
    same noise; a null id comes last among equal scores. An empty target or corpus is
    smoothed like any other.

    The texts are read twice, for the counts and for the weights. Only the rows between
    the two scores around the cutoff are sorted to find it, and the rows above them
    for their ranks.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
               .mapInArrow(_weigh(gains), "doc_id long, n_features long, weight long"))
    scored = stage_table(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")
    unranked = scored.withColumn("rank", F.lit(None).cast("long"))
    # n words have n features and n - 1 pairs.
    long_enough = F.col("n_features") >= 2 * min_words - 1
    eligible = scored.where(long_enough)
    rows = eligible.count()
    drawn = share_percent * rows // 100
    if not drawn:
        return unranked
    low, high, above = score_bracket(eligible, rows, drawn)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("n_features"), F.col("weight")]
    highest = with_global_position(eligible.where(F.col("score") > high), order, "rank")
    bracket = (with_global_position(eligible.where(F.col("score").between(low, high)), order, "rank")
               .withColumn("rank", F.col("rank") + above)
               .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))
    return highest.unionByName(bracket).unionByName(unranked.where(~long_enough | (F.col("score") < low)))
