"""Per-series lags that stay exact without putting a whole series in one task.

``lag(x, n) OVER (PARTITION BY asset ORDER BY ts, id)`` sends every reading of
an asset to a single task; one hot asset can hold a third of a table. Here the
window is partitioned by (asset, time bucket) instead, so a long series is spread
over as many tasks as it has buckets. A bucket is an hour, or a second in hours
that hold very many rows of the asset; a series that fits one task easily is a single
bucket and carries nothing. The only rows a bucket needs from its
past are the last ``max(offsets)`` rows before it, and those are always among
the last ``max(offsets)`` rows ("tail") of earlier buckets. The tails are a
small table (a few rows per bucket); a window over them per asset finds, for
each bucket, the rows to carry in. Carried rows join the bucket's window and
are dropped after the lags are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import unix_seconds_floor
from plantpulse.session import stage_table

# Rows of a series above which it is split into hours.
LONG_SERIES_ROWS = 100_000
# Bucket of a series that is not split; earlier than any time.
WHOLE_SERIES = -(1 << 62)
# Rows of one series above which an hour is split into seconds.
CROWDED_HOUR_ROWS = 1_000_000
# Crowded hours up to which their list is broadcast; a longer one is joined by a shuffle.
BROADCAST_HOURS = 500_000


def lag_name(col: str, n: int) -> str:
    return f"{col}_lag{n}"


def with_time_buckets(df: DataFrame, key: str = "asset", ts: str = "ts",
                      crowded_rows: int = CROWDED_HOUR_ROWS) -> DataFrame:
    """Add ``_bucket``: the second a row's hour starts with, or its own second in crowded hours.

    An hour is crowded for a series that has more than ``crowded_rows`` rows in it. A
    smaller table has none, which its row count tells.
    """
    second = unix_seconds_floor(ts)
    hour = second - F.pmod(second, F.lit(3600))
    if df.count() <= crowded_rows:
        return df.withColumn("_bucket", hour)
    hours = df.groupBy(key, hour.alias("_hour")).count().where(F.col("count") > crowded_rows)
    crowded = stage_table(hours.select(F.col(key).alias("_series"), "_hour"), "crowded-hours")
    n = crowded.count()
    if n == 0:
        return df.withColumn("_bucket", hour)
    crowded = F.broadcast(crowded) if n <= BROADCAST_HOURS else crowded
    joined = df.join(crowded, (F.col(key) == F.col("_series")) & (hour == F.col("_hour")), "left")
    return joined.select(*df.columns, F.when(F.col("_series").isNotNull(), second).otherwise(hour).alias("_bucket"))


def with_series_buckets(df: DataFrame, key: str = "asset", ts: str = "ts",
                        crowded_rows: int = CROWDED_HOUR_ROWS) -> DataFrame:
    """Add ``_bucket``: that of ``with_time_buckets`` for long series, ``WHOLE_SERIES`` for all others.

    A series is long above ``LONG_SERIES_ROWS`` rows, or ``crowded_rows`` if that is less.
    """
    counts = df.groupBy(key).count().where(F.col("count") > min(LONG_SERIES_ROWS, crowded_rows))
    long_series = stage_table(counts.select(F.col(key).alias("_long")), "long-series")
    if long_series.isEmpty():
        return df.withColumn("_bucket", F.lit(WHOLE_SERIES))
    # Each long series has many rows, so their list is short.
    joined = with_time_buckets(df, key, ts, crowded_rows).join(F.broadcast(long_series), F.col(key) == F.col("_long"), "left")
    return joined.select(*df.columns, F.when(F.col("_long").isNotNull(), F.col("_bucket"))
                         .otherwise(F.lit(WHOLE_SERIES)).alias("_bucket"))


def series_lags(df: DataFrame, values: Sequence[str], offsets: Sequence[int] = (1, 2, 3),
                key: str = "asset", ts: str = "ts", tiebreak: str = "reading_id",
                crowded_rows: int = CROWDED_HOUR_ROWS) -> DataFrame:
    """Add ``<value>_lag<n>``: the value n rows earlier in the series' (ts, tiebreak) order.

    Lags count rows, whatever the time gap. ``key`` and ``ts`` must be non-null.
    A lag is null when the series has fewer earlier rows or the earlier value
    is null. ``df`` is read several times, so pass a stored table, not a long plan.
    """
    depth = max(offsets)
    data = with_series_buckets(df, key, ts, crowded_rows)
    carried_cols = [key, "_bucket", ts, tiebreak, *values]

    # Last `depth` rows of each (series, bucket) of split series.
    newest_first = Window.partitionBy(key, "_bucket").orderBy(F.col(ts).desc(), F.col(tiebreak).desc())
    tails = (data.where(F.col("_bucket") != WHOLE_SERIES).select(*carried_cols)
             .withColumn("_rn", F.row_number().over(newest_first))
             .where(F.col("_rn") <= depth)
             .drop("_rn"))

    # A tail row is carried into the next buckets whose first tail row lies
    # within `depth` positions after it.
    in_series = Window.partitionBy(key).orderBy("_bucket", ts, tiebreak)
    ahead = F.array(*[F.lead("_bucket", i).over(in_series) for i in range(1, depth + 1)])
    carries = (tails
               .withColumn("_targets", F.array_distinct(
                   F.filter(ahead, lambda b: b.isNotNull() & (b > F.col("_bucket")))))
               .select(*[c for c in carried_cols if c != "_bucket"],
                       F.explode("_targets").alias("_bucket")))

    others = [c for c in data.columns if c not in carried_cols]
    padded = carries.select(
        *[F.col(c) for c in carried_cols],
        *[F.lit(None).cast(data.schema[c].dataType).alias(c) for c in others],
        F.lit(True).alias("_carried"))
    combined = data.select(*carried_cols, *others, F.lit(False).alias("_carried")).unionByName(padded)

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    lagged = combined.select(
        "*",
        *[F.lag(v, n).over(in_bucket).alias(lag_name(v, n)) for v in values for n in offsets])
    return lagged.where(~F.col("_carried")).drop("_carried", "_bucket").select(
        *df.columns, *[lag_name(v, n) for v in values for n in offsets])


def fit_lag_fills(df: DataFrame, values: Sequence[str], offsets: Sequence[int] = (1, 2, 3),
                  integer_values: Sequence[str] = (), key: str = "asset", ts: str = "ts",
                  tiebreak: str = "reading_id") -> dict[str, float]:
    """Fill value of each lag column: the mean of its non-null values over all series.

    The values of lag n are all values but the last n of each series, so the
    mean follows from the total and the series' last rows; no lag is computed.
    Lags of ``integer_values`` get the mean truncated toward zero. A column
    without any value is filled with 0.
    """
    rows = df.select(key, ts, tiebreak, *[F.col(v).cast("double").alias(v) for v in values])
    newest_first = Window.partitionBy(key).orderBy(F.col(ts).desc(), F.col(tiebreak).desc())
    ends = rows.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= max(offsets))
    total = rows.agg(*[f(v).alias(f"{f.__name__}_{v}") for v in values for f in (F.sum, F.count)]).first()
    last = ends.agg(*[f(F.when(F.col("_rn") <= n, F.col(v))).alias(f"{f.__name__}_{lag_name(v, n)}")
                      for v in values for n in offsets for f in (F.sum, F.count)]).first()
    fills = {}
    for v in values:
        for n in offsets:
            name = lag_name(v, n)
            count = total[f"count_{v}"] - last[f"count_{name}"]
            mean = (total[f"sum_{v}"] - (last[f"sum_{name}"] or 0.0)) / count if count else 0.0
            fills[name] = float(int(mean)) if v in integer_values else mean
    return fills


def apply_lag_fills(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace null lags with their fill values, keeping each column's type."""
    return df.select(*[
        F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c) if c in fills else F.col(c)
        for c in df.columns])
