"""Power KPIs over clean readings (one row per reading, NaN already null).

Each KPI is a single aggregation. Spark runs it as a partial aggregation in
every task followed by a small final merge, so a hot asset never lands whole
in one task: at most one partial row per (task, group) crosses the shuffle.
The same functions serve batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
SKETCH_RSD = 0.05


def avg_power_by_asset(readings: DataFrame, power_col: str = "power_avg") -> DataFrame:
    """Mean power per non-null asset: a plain mean of readings, not time-weighted."""
    return (readings.where(F.col("asset").isNotNull())
            .groupBy("asset")
            .agg(F.avg(power_col).alias("average_power")))


def rank_order() -> list[Column]:
    """Highest average power first; nulls last; ties by asset."""
    return [F.col("average_power").desc_nulls_last(), F.col("asset").asc()]


def rank_assets(per_asset: DataFrame) -> DataFrame:
    """Assets in the order of ``rank_order``."""
    return per_asset.orderBy(*rank_order())


def max_power(readings: DataFrame, col: str = "power_max") -> DataFrame:
    """The largest non-null power_max over all readings, null assets included."""
    return readings.agg(F.max(col).alias("max_power_usage"))


def total_power(readings: DataFrame, col: str = "power_avg") -> DataFrame:
    """A plain sum of power readings (not energy), faults and null assets included."""
    return readings.agg(F.sum(col).alias("total_power_consumption"))


def approx_unique_assets(readings: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Distinct non-null assets from a fixed-size HyperLogLog++ sketch."""
    return readings.agg(F.approx_count_distinct("asset", rsd).alias("approx_unique_assets"))


def power_fluctuation(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per reading, power_max - power_min; null if either is null; no threshold."""
    keep = keep if keep is not None else ["reading_id", "asset", "ts", "power_min", "power_max"]
    return readings.select(*keep, (F.col("power_max") - F.col("power_min")).alias("power_fluctuation"))


def sample_mask(key: Column | str, fraction: float, seed: int) -> Column:
    """True for a repeatable share ``fraction`` of keys.

    The decision hashes the key with the seed (MD5, first 32 bits) and keeps
    it below a threshold, so it depends on nothing but key and seed: every copy
    of a row is kept or dropped together, on any cluster and every run. Unlike
    ``rand() < f`` it is deterministic, which also lets Catalyst push other
    filters below it.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") < F.lit(round(fraction * 2 ** 32))


def sample_readings(raw: DataFrame, fraction: float = 0.05, seed: int = 42,
                    key: str = "reading_id") -> DataFrame:
    """Repeatable Bernoulli sample by key; copies of a kept reading stay copies."""
    return raw.where(sample_mask(key, fraction, seed))


def sampled_power_kpis(readings: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """KPIs over the sample of ``sample_readings``; the total is scaled by 1/f."""
    kept = readings.where(sample_mask("reading_id", fraction, seed))
    return kept.agg(
        F.count("reading_id").alias("sampled_readings"),
        (F.sum("power_avg") / F.lit(fraction)).alias("est_total_power"),
        F.max("power_max").alias("sampled_max_power"),
    )


def asset_summary(readings: DataFrame) -> DataFrame:
    """Per non-null asset: readings and first / last reading time."""
    return (readings.where(F.col("asset").isNotNull())
            .groupBy("asset")
            .agg(F.count("reading_id").alias("readings"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def plant_summary(readings: DataFrame, plant_name: str, peak_col: str) -> DataFrame:
    """One row for a plant: readings, exact distinct assets, time range, total and peak power."""
    return readings.agg(
        F.count("reading_id").alias("readings"),
        F.countDistinct("asset").alias("assets"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("power_avg").alias("total_power"),
        F.max(peak_col).alias("peak_power"),
        F.count(F.when(F.col("asset").isNull(), 1)).alias("null_assets"),
    ).select(F.lit(plant_name).alias("plant"), "*")
