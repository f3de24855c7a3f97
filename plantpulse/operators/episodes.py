"""Unbroken runs of one state per series, found without putting a series in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.operators.lags import CROWDED_HOUR_ROWS, series_lags, with_time_buckets
from plantpulse.session import stage_table

_SUMS = ("readings", "power", "measured")


def state_episodes(readings: DataFrame, crowded_rows: int = CROWDED_HOUR_ROWS) -> DataFrame:
    """One row per longest run of equal ``state`` in each asset's (ts, reading_id) order.

    ``readings`` has reading_id, asset, ts, state (none of them null) and power_avg.
    Runs are first counted inside time buckets. Only a bucket's last run can go on in
    later buckets, so a table with one row per asset and bucket joins the parts.
    """
    stored = stage_table(readings.select("reading_id", "asset", "ts", "state", "power_avg"), "states")
    lagged = series_lags(stored, ["state"], (1,), crowded_rows=crowded_rows)
    starts = F.coalesce(F.col("state") != F.col("state_lag1"), F.lit(True)).cast("int")
    in_bucket = Window.partitionBy("asset", "_bucket").orderBy("ts", "reading_id")
    parts = (with_time_buckets(lagged, crowded_rows=crowded_rows)
             .withColumn("_n", F.sum(starts).over(in_bucket))
             .groupBy("asset", "_bucket", "_n")
             .agg(F.min(F.struct("ts", "reading_id")).alias("_first"), F.min("state").alias("state"),
                  F.count(F.lit(1)).alias("readings"), F.sum("power_avg").alias("power"),
                  F.count("power_avg").alias("measured")))
    parts = stage_table(parts, "episode-parts")

    # Part 0 of a bucket continues the last run of the nearest earlier bucket with a start.
    started = F.col("_n") > 0
    buckets = parts.groupBy("asset", "_bucket").agg(
        F.min(F.when(started, F.col("_first.ts"))).alias("_start"),
        *[F.sum(F.when(~started, F.col(c))).alias(f"_{c}") for c in _SUMS])
    earlier = Window.partitionBy("asset").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("asset").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    linked = buckets.select(
        "*", F.last(F.when(F.col("_start").isNotNull(), F.col("_bucket")), ignorenulls=True).over(earlier).alias("_from"),
        F.last("_start", ignorenulls=True).over(later).alias("_next_start"))
    continued = linked.where("_from IS NOT NULL").groupBy("asset", F.col("_from").alias("_bucket")).agg(
        *[F.sum(f"_{c}").alias(f"_{c}") for c in _SUMS])
    ends = linked.select("asset", "_bucket", "_next_start").join(continued, ["asset", "_bucket"], "left")

    by_part = Window.partitionBy("asset", "_bucket").orderBy("_n")
    runs = parts.where(started).withColumn("_end", F.lead("_first.ts").over(by_part)) \
        .withColumn("_is_last", F.lead("_n").over(by_part).isNull())
    whole = {c: F.coalesce(F.col(c), F.lit(0)) + F.when(F.col("_is_last"), F.coalesce(F.col(f"_{c}"), F.lit(0)))
             .otherwise(0) for c in _SUMS}
    return runs.join(ends, ["asset", "_bucket"]).select(
        F.col("_first.reading_id").alias("first_reading_id"), "asset", "state", F.col("_first.ts").alias("start_ts"),
        F.when(F.col("_is_last"), F.col("_next_start")).otherwise(F.col("_end")).alias("end_ts"),
        whole["readings"].cast("bigint").alias("readings"),
        F.when(whole["measured"] > 0, whole["power"] / whole["measured"]).alias("average_power"))
