"""Near-duplicate documents: banded MinHash, odd sketches, exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from plantpulse.llm.components import connected_components
from plantpulse.session import stage_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# 40 bands of 6 samples: a pair at similarity 0.75 shares a band with
# probability 0.9996, one at 0.3 with 0.03.
BANDS, BAND_ROWS = 40, 6
SKETCH_BITS = 512
# The sketch estimate of a pair at 0.75 has a standard deviation of about 0.035.
SKETCH_SLACK = 0.15
# A second sketch folds every shingle. It is sharper for all but very long texts and
# may exceed what a pair at the threshold is expected to show by this many deviations.
WHOLE_BITS = 1024
WHOLE_DEVIATIONS = 5

PROFILE_SCHEMA = ("doc_id long, n_shingles long, set_a long, set_b long, "
                  "bands array<long>, sketch array<long>")

_SAMPLES = BANDS * BAND_ROWS
_RNG = np.random.default_rng(20240229)
_MULTIPLIERS = _RNG.integers(0, 2**32, _SAMPLES, dtype=np.uint32) | np.uint32(1)
_BAND_MIX = _RNG.integers(0, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
_PLACE_MIX = _RNG.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BYTE_BASE = 0x9E3779B97F4A7C15
_BYTE_INVERSE = pow(_BYTE_BASE, -1, 2**64)
_POWER_BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_POWER_BLOCK, base, dtype=np.uint64)) * np.uint64(pow(base, -1, 2**64))


_UP, _DOWN = _powers(_BYTE_BASE), _powers(_BYTE_INVERSE)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word; A-Z lower-cased, words end at ASCII white space."""
    data = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass").lower() + b" ", dtype=np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    # Polynomial hash of every word from one running sum over the text.
    blocks = -(-len(data) // _POWER_BLOCK)
    up, down = _UP, _DOWN
    if blocks > 1:
        jump = np.array([pow(_BYTE_BASE, _POWER_BLOCK * i, 2**64) for i in range(blocks)], dtype=np.uint64)
        back = np.array([pow(_BYTE_INVERSE, _POWER_BLOCK * i, 2**64) for i in range(blocks)], dtype=np.uint64)
        up, down = np.multiply.outer(jump, _UP).ravel(), np.multiply.outer(back, _DOWN).ravel()
    total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])
    return _mix((total[ends - 1] - total[starts - 1]) * down[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    A shorter text counts as one shingle; one without words has none.
    """
    words = _word_hashes(text) if text else np.zeros(0, dtype=np.uint64)
    if not len(words):
        return words
    width = min(len(words), SHINGLE_WORDS)
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for place in range(width):
        total += words[place:place + count] * _PLACE_MIX[place]
    return np.unique(_mix(total))


def _samples(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of one set, in slices so that long texts need little memory."""
    low = np.full(_SAMPLES, 2**32 - 1, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(low, np.multiply.outer(_MULTIPLIERS, values[at:at + 4096]).min(axis=1), out=low)
    return low


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield _profiles(batch.slice(at, 1000))


def _lists(rows: np.ndarray) -> pa.ListArray:
    """One list per row of a matrix."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _profiles(docs: pa.RecordBatch) -> pa.RecordBatch:
    n = docs.num_rows
    sizes, keys = np.zeros(n, dtype=np.int64), np.zeros((n, 2), dtype=np.uint64)
    low = np.zeros((n, _SAMPLES), dtype=np.uint32)
    whole = np.zeros((n, WHOLE_BITS), dtype=np.uint8)
    for row, text in enumerate(docs.column("text")):
        shingles = shingle_set(text.as_py())
        sizes[row] = len(shingles)
        if len(shingles):
            keys[row] = shingles.sum(), _mix(shingles ^ np.uint64(_BYTE_BASE)).sum()
            low[row] = _samples(shingles)
            whole[row] = np.bincount((shingles % np.uint64(WHOLE_BITS)).astype(np.int64), minlength=WHOLE_BITS) & 1
    wide = low.astype(np.uint64)
    bands = _mix((wide.reshape(n, BANDS, BAND_ROWS) * _BAND_MIX).sum(axis=2)).view(np.int64)
    # Odd sketch: each sample flips one bit, so only samples that differ survive an XOR.
    places = (_mix(wide * np.uint64(_SAMPLES) + np.arange(_SAMPLES, dtype=np.uint64))
              % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount((places + np.arange(n)[:, None] * SKETCH_BITS).ravel(), minlength=n * SKETCH_BITS)
    parity = np.hstack([(flips & 1).astype(np.uint8).reshape(n, SKETCH_BITS), whole])
    sketch = np.packbits(parity, axis=1).view(np.int64)
    return pa.RecordBatch.from_pydict({
        "doc_id": docs.column("doc_id"), "n_shingles": sizes, "set_a": keys[:, 0].copy().view(np.int64),
        "set_b": keys[:, 1].copy().view(np.int64), "bands": _lists(bands), "sketch": _lists(sketch)})


def _max_differing_bits() -> int:
    """Most differing sketch bits that a pair near the threshold can be expected to show."""
    lowest = MIN_PERCENT / 100 - SKETCH_SLACK
    toggles = 2 * _SAMPLES * (1 - lowest)
    return math.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** toggles))


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts' full shingle sets reach the similarity; recent sets are kept."""
    kept: dict[str, np.ndarray] = {}

    def of(text: str) -> np.ndarray:
        if text not in kept:
            if len(kept) >= 256:
                kept.clear()
            kept[text] = shingle_set(text)
        return kept[text]

    out = np.zeros(len(left), dtype=bool)
    for i, (a, b) in enumerate(zip(left, right)):
        x, y = of(a.as_py()), of(b.as_py())
        common = len(x) + len(y) - len(np.union1d(x, y))
        out[i] = 100 * common >= MIN_PERCENT * (len(x) + len(y) - common)
    return pa.array(out)


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` whose texts' full shingle sets are similar enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b")
            .where(_similar("text_a", "text_b")).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by word-shingle similarity of 0.75 or more.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the document with that id.

    1. Texts with equal shingle sets become one class, so copies cost nothing later.
    2. Classes that share a band of MinHash samples are candidates. A bucket's star
       is its smallest member, and each class is first compared with the star that
       it meets most often: one pair per class, however large the buckets are.
    3. Components that still meet in a bucket are joined by their closest pair with
       a star, again one pair for each two components.
    4. Members that remain outside their star's component are compared with the
       bucket's other members, so no link between different texts is lost.
    5. Odd sketches discard most candidates; full shingle sets confirm the rest.

    Null or blank texts have no shingles and link with nothing. Rows without an id
    get a null component and are kept. Rows that repeat an id count as one document
    if their texts agree. Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = stage_table(texts.mapInArrow(_profile_batches, PROFILE_SCHEMA), "profiles")
    named = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    sets = (named.join(classes.select("set_a", "set_b", F.col("id").alias("doc_id")),
                       ["set_a", "set_b", "doc_id"], "left_semi")
            .select(F.col("doc_id").alias("id"), "n_shingles", "bands", "sketch").dropDuplicates(["id"]))

    keyed = sets.select("id", F.explode("bands").alias("band"))
    stars = (keyed.groupBy("band").agg(F.min("id").alias("star"), F.max("id").alias("last"))
             .where("star != last").select("band", "star"))
    members = stage_table(keyed.join(stars, "band"), "buckets")

    sketches = stage_table(sets.join(members.select("id").distinct(), "id", "left_semi")
                           .select("id", "n_shingles", "sketch"), "sketches")
    usual = (members.where("id != star").groupBy("id", "star").count()
             .groupBy("id").agg(F.max(F.struct("count", (-F.col("star")).alias("low"))).alias("most"))
             .select(F.col("id").alias("a"), (-F.col("most.low")).alias("b")))
    links = stage_table(_confirm(_sketch_filter(usual, sketches), texts), "confirmed")
    components = connected_components(links)
    for find in (_star_pairs, _unconnected_pairs):
        more = stage_table(_confirm(find(_place(members, components), sketches), texts), "confirmed")
        if not more.isEmpty():
            links = links.union(more)
            components = connected_components(links)

    grouped = (classes.join(components, "id", "left")
               .where("copies > 1 OR component IS NOT NULL")
               .select("set_a", "set_b", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (profiles.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(grouped, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _differing_bits(left: str, right: str, first: int = 0, bits: int = SKETCH_BITS) -> str:
    words = range(first // 64, (first + bits) // 64)
    return "(" + " + ".join(f"bit_count({left}.sketch[{i}] ^ {right}.sketch[{i}])" for i in words) + ")"


def _close(left: str, right: str) -> str:
    """SQL condition: set sizes and both sketches allow the similarity.

    Sets of sizes a and b at similarity s differ in (a + b)(1 - s) / (1 + s) shingles.
    Thrown into n bits, m shingles leave n/2 (1 - exp(-2m/n)) bits odd on average.
    """
    differ = (f"(({left}.n_shingles + {right}.n_shingles) * {(100 - MIN_PERCENT) / (100 + MIN_PERCENT)}D)")
    fade = f"exp(-4 * {differ} / {WHOLE_BITS})"
    odd = f"{WHOLE_BITS // 2} * (1 - sqrt({fade}))"
    spread = f"sqrt(greatest(1, {WHOLE_BITS // 4} * (1 - {fade}) - {differ} * {fade}))"
    return (f"100 * least({left}.n_shingles, {right}.n_shingles) >= "
            f"{MIN_PERCENT} * greatest({left}.n_shingles, {right}.n_shingles) "
            f"AND {_differing_bits(left, right)} <= {_max_differing_bits()} "
            f"AND {_differing_bits(left, right, SKETCH_BITS, WHOLE_BITS)} <= {odd} + {WHOLE_DEVIATIONS} * {spread}")


def _sketch_filter(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    return (pairs.join(sketches.alias("x"), F.col("a") == F.col("x.id"))
            .join(sketches.alias("y"), F.col("b") == F.col("y.id")).where(_close("x", "y")))


def _place(members: DataFrame, components: DataFrame) -> DataFrame:
    """Bucket members with their component and their star's (``centre``)."""
    centres = components.select(F.col("id").alias("star"), F.col("component").alias("centre"))
    placed = members.join(components, "id", "left").join(centres, "star", "left")
    return stage_table(placed.withColumn("component", F.coalesce("component", "id"))
                       .withColumn("centre", F.coalesce("centre", "star")), "placed")


def _star_pairs(placed: DataFrame, sketches: DataFrame) -> DataFrame:
    """For every two components that meet at a star, the pair whose sketches differ least."""
    met = (placed.where("component != centre")
           .groupBy(F.col("id").alias("a"), F.col("star").alias("b"), "component", "centre").agg(F.lit(1)))
    return (_sketch_filter(met, sketches)
            .groupBy(F.least("component", "centre"), F.greatest("component", "centre"))
            .agg(F.min(F.struct(F.expr(_differing_bits("x", "y")).alias("bits"), "a", "b")).alias("pair"))
            .select("pair.a", "pair.b"))


def _unconnected_pairs(placed: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of one bucket that lie in different components.

    Only members outside the component of their bucket's star look for partners,
    so a bucket that is one group of near copies adds nothing.
    """
    outside = placed.where("component != centre")
    left = outside.join(sketches, "id").alias("x")
    right = placed.join(outside.select("band").distinct(), "band", "left_semi").join(sketches, "id").alias("y")
    return (left.join(right, F.expr(
        "x.band = y.band AND x.component != y.component "
        "AND (y.component = y.centre OR x.id < y.id) AND " + _close("x", "y")))
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct())
