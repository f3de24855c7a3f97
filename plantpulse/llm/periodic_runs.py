"""Find stretches of words that repeat with a fixed period, and collapse them.

A run is a stretch whose words ``period`` apart are equal, at least four periods and
six words long, that no neighbouring word extends. For periods from ``b`` up to
``2b - 1`` the text is cut into blocks of ``b`` words. A run holds two neighbouring
blocks that both recur one period later, so each block is searched in the words that
follow it. The sum of squared differences between the block and every place there is a
convolution, computed exactly as a number-theoretic transform; where it is zero, no
word differs. The distance is a candidate period, and comparing words to both sides
gives the run. The scales ``b = 1, 2, 4, ...`` cover all periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.llm.text_batches import text_slices

MIN_WORDS, MIN_PERIODS = 6, 4

# The prime 15 * 2^27 + 1 and a generator of its multiplicative group. Products of two
# residues fit 64 bits, and transforms may have up to 2^27 elements.
_PRIME, _GENERATOR = 2013265921, 31

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _powers(root: int, count: int) -> np.ndarray:
    """The first ``count`` (a power of two) powers of a root."""
    powers = np.ones(1, dtype="int64")
    while len(powers) < count:
        powers = np.concatenate([powers, powers * pow(root, len(powers), _PRIME) % _PRIME])
    return powers


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row; row lengths are powers of two."""
    count, size = rows.shape
    root = pow(_GENERATOR, (_PRIME - 1) // size, _PRIME)
    if inverse:
        root = pow(root, -1, _PRIME)
    half, stride = size // 2, 1
    while half:
        first, second = np.moveaxis(rows.reshape(count, 2, half, stride), 1, 0)
        turned = (first - second) % _PRIME * _powers(root, half)[:, None] % _PRIME
        rows = np.stack([(first + second) % _PRIME, turned], axis=2)
        root, half, stride = root * root % _PRIME, half // 2, stride * 2
    rows = rows.reshape(count, size)
    return rows * pow(size, -1, _PRIME) % _PRIME if inverse else rows


def _recurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether each block equals the words at each of the first places of its window.

    ``windows`` has twice as many words as ``blocks``. The sums are exact modulo the
    prime, so no equal place is missed.
    """
    size = blocks.shape[1]
    mirrored = np.zeros_like(windows)
    mirrored[:, -np.arange(size)] = blocks
    products = _transform(_transform(mirrored) * _transform(windows) % _PRIME, inverse=True)[:, :size]
    squares = np.cumsum(np.pad(windows * windows % _PRIME, ((0, 0), (1, 0))), axis=1)
    squares = squares[:, size:2 * size] - squares[:, :size] + (blocks * blocks % _PRIME).sum(axis=1, keepdims=True)
    return (squares - 2 * products) % _PRIME == 0


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    size, done, step = min(len(a), len(b)), 0, 64
    while done < size:
        end = min(size, done + step)
        differs = a[done:end] != b[done:end]
        if differs.any():
            return done + int(differs.argmax())
        done, step = end, step * 2
    return size


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers as ``(start, length, period)``, in that order."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    to_next = np.full(n, n, dtype="int64")
    to_next[order[again]] = order[again + 1] - order[again]

    runs: list[tuple[int, int, int]] = []
    # Where the longest run found so far over each word ends. A stretch inside a run of a
    # smaller period repeats that period and starts no run of its own.
    reach = np.zeros(n + 1, dtype="int64")
    size = 1
    while MIN_PERIODS * size <= n:
        # Every word of a block that recurs within the window has its next copy there.
        recurs = (to_next[:n // size * size].reshape(-1, size) < 2 * size).all(axis=1)
        firsts = np.flatnonzero(recurs[:-1] & recurs[1:])
        firsts = firsts[reach[firsts * size] < (firsts + 4) * size]
        if len(firsts):
            used = np.union1d(firsts, firsts + 1)
            padded = np.concatenate([words, np.full(3 * size, words.max() + 1)])
            starts = used[:, None] * size
            equal = _recurrences(padded[starts + np.arange(size)], padded[starts + np.arange(size, 3 * size)])
            at = np.searchsorted(used, firsts)
            pair, place = np.nonzero(equal[at] & equal[at + 1])
            found = _extended(words, firsts[pair] * size, place + size, 2 * size, reach)
            for start, length, _ in found:
                part = reach[start:start + length]
                np.maximum(part, start + length, out=part)
            runs += found
        size *= 2
    return sorted((start, length, period) for start, length, period in runs)


def _extended(words: np.ndarray, starts: np.ndarray, periods: np.ndarray, size: int,
              reach: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs around stretches of ``size`` words that recur one period later, from left to right."""
    new = starts + size + periods > reach[starts]
    runs, seen = [], {}
    for start, period in zip(starts[new].tolist(), periods[new].tolist()):
        copy = start + period
        if seen.get(period, 0) >= copy + size or _agreement(words[start:start + size], words[copy:]) < size:
            continue
        first = start - _agreement(words[:start][::-1], words[:copy][::-1])
        last = copy + size + _agreement(words[start + size:], words[copy + size:])
        seen[period] = last
        if last - first >= max(MIN_WORDS, MIN_PERIODS * period):
            runs.append((first, last - first, period))
    return runs


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts, and where each text's words begin and end."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = np.cumsum([0, *pc.list_value_length(parts).to_pylist()])
    flat = parts.flatten()
    filled = pc.not_equal(flat, "")
    edges = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[ends]
    return flat.filter(filled), edges


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, edges = _split_words(batch.column("text"))
        coded = words.dictionary_encode()
        numbers = coded.indices.to_numpy().astype("int64")
        # A number of its own after each text keeps runs from crossing into the next one.
        texts = np.arange(batch.num_rows)
        joined = np.insert(numbers, edges[1:], len(coded.dictionary) + texts)
        firsts = edges[:-1] + texts
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        change = np.zeros(len(words) + 1, dtype="int64")
        for start, length, period in periodic_runs(joined):
            text = int(np.searchsorted(firsts, start, side="right")) - 1
            runs[text].append((start - int(firsts[text]), length, period))
            change[start - text + period] += 1
            change[start - text + length] -= 1
        kept = np.cumsum(change)[:-1] == 0
        left = np.concatenate([[0], np.cumsum(kept)])[edges]
        rest = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"),
             pa.array([[dict(zip(("start", "length", "period"), run)) for run in of] for of in runs], _RUNS_ARROW),
             pc.binary_join(rest, " ")], names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text, and the text without their repetitions.

    ``docs`` has ``doc_id, text``; words stand between ASCII white space. Returns per row
    ``doc_id``, ``runs`` (an array of ``start, length, period`` in words, numbered from 0,
    by start and period) and ``collapsed``: the words joined by one space, of each run only
    the first period. A null or blank text has no runs and an empty ``collapsed``.
    Rows are independent of each other, so repeated ids and texts just repeat their result.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *T.StructType.fromDDL(f"runs {RUNS}, collapsed string").fields])
    return docs.select("doc_id", "text").mapInArrow(_collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the first of the longest, with the smallest period; a document
    without runs has nulls there. Digests are lower-case hexadecimal SHA-256.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.when(listed == "", listed).otherwise(F.concat(listed, F.lit("\n"))), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
