"""Global order over all assets: positions and an exact chronological cut.

Neither uses a window without a partition key or a global ``limit``, both of
which funnel the whole table through one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_position(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in ``order`` over the whole frame.

    A range-partitioned sort spreads rows evenly (the range bounds are sampled,
    so a hot key is split across tasks). The sorted frame is checkpointed to
    the shared folder so that both passes below see the same partitions, even
    if an executor is lost. Each partition's row count then gives its starting
    offset; the offsets table has one row per partition and is broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    joined = sorted_df.join(F.broadcast(offsets), part == F.col("_part"), "left")
    return joined.withColumn(pos_col, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("bigint")) \
        .drop("_mid", "_part", "_offset")


@dataclass(frozen=True)
class Cut:
    """The last training row of a chronological split, and the row counts."""

    ts_micros: int | None
    # Columns that order rows of equal time, with their values in that row.
    keys: dict[str, int]
    n: int
    n_train: int

    def train_mask(self, ts: str = "ts") -> Column:
        if self.ts_micros is None:
            return F.lit(False)
        t = F.timestamp_micros(F.lit(self.ts_micros))
        own = F.struct(*[F.col(name).cast("bigint").alias(name) for name in self.keys])
        last = F.struct(*[F.lit(value).cast("bigint").alias(name) for name, value in self.keys.items()])
        return (F.col(ts) < t) | ((F.col(ts) == t) & (own <= last))


def _locate(counts: list[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Bucket holding the ``rank``-th row (1-based) and the rank inside it."""
    seen = 0
    for bucket, n in sorted(counts):
        if seen + n >= rank:
            return bucket, rank - seen
        seen += n
    raise ValueError("rank beyond the row count")


def chronological_cut(df: DataFrame, fraction: float = 0.85, ts: str = "ts",
                      keys: tuple[str, ...] = ("reading_id",)) -> Cut:
    """Find the exact place of row floor(fraction * n) in (ts, keys) order.

    Rows must have a non-null ``ts``. The search narrows by histograms: rows
    per hour, then rows per second inside the hour that holds the cut, then
    the keys of that one second. Only these small histograms reach the driver;
    their size depends on the time span, not on the number of rows.
    """
    secs = F.floor(F.unix_micros(F.col(ts)) / F.lit(1_000_000)).cast("bigint")
    hours = df.groupBy(F.floor(secs / F.lit(3600)).cast("bigint").alias("b")).count().collect()
    n = sum(r["count"] for r in hours)
    n_train = int(n * Fraction(str(fraction)))
    if n_train == 0:
        return Cut(None, {}, n, 0)
    hour, rank = _locate([(r["b"], r["count"]) for r in hours], n_train)
    in_hour = df.where((F.col(ts) >= F.timestamp_seconds(F.lit(hour * 3600)))
                       & (F.col(ts) < F.timestamp_seconds(F.lit((hour + 1) * 3600))))
    seconds = in_hour.groupBy(secs.alias("b")).count().collect()
    second, rank = _locate([(r["b"], r["count"]) for r in seconds], rank)
    in_second = df.where((F.col(ts) >= F.timestamp_seconds(F.lit(second)))
                         & (F.col(ts) < F.timestamp_seconds(F.lit(second + 1))))
    row = (in_second.select(F.unix_micros(F.col(ts)).alias("us"), *keys)
           .orderBy("us", *keys).offset(rank - 1).limit(1).collect()[0])
    return Cut(row["us"], {key: row[key] for key in keys}, n, n_train)
