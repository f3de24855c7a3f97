"""Batch KPI jobs over the plant exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.columns import nan_to_null
from plantpulse.operators import kpis
from plantpulse.operators.ordering import with_global_position
from plantpulse.schemas import PLANT_A, PLANT_B, TIME_COLUMNS
from plantpulse.session import table_path
from plantpulse.sources.readings import clean_readings, load_readings, read_export

HOT_REPLAY_ASSET = 4729


def plant_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_readings(spark, table_path(data_dir, "plant_b_readings"), PLANT_B)


def plant_a(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_readings(spark, table_path(data_dir, "plant_a_readings"), PLANT_A)


def avg_power_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average power per plant B asset, highest first (the flagship KPI)."""
    raw = read_export(spark, table_path(data_dir, "plant_b_readings"), PLANT_B)
    readings = clean_readings(raw.where(F.col("asset").isNotNull()).select("reading_id", "asset", "power_avg"),
                              PLANT_B)
    return kpis.rank_assets(kpis.avg_power_by_asset(readings))


def max_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest power_max over all plant B readings; copies cannot change it."""
    raw = read_export(spark, table_path(data_dir, "plant_b_readings"), PLANT_B)
    return kpis.max_power(raw.select(nan_to_null("power_max").alias("power_max")))


def total_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain sum of plant B power_avg readings."""
    return kpis.total_power(plant_b(spark, data_dir).select("reading_id", "power_avg"))


def approx_unique_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct plant B assets.

    Copies and row order cannot change a distinct-count sketch, so this reads
    the export without de-duplicating it and avoids that shuffle entirely.
    """
    raw = read_export(spark, table_path(data_dir, "plant_b_readings"), PLANT_B)
    return kpis.approx_unique_assets(raw.select("asset"))


def power_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant B reading, power_max - power_min."""
    return kpis.power_fluctuation(plant_b(spark, data_dir))


def plant_power_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per plant."""
    a = kpis.plant_summary(plant_a(spark, data_dir), "A", PLANT_A.peak_column)
    b = kpis.plant_summary(plant_b(spark, data_dir), "B", PLANT_B.peak_column)
    return a.unionByName(b)


def distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plant B assets with reading counts and time range."""
    return kpis.asset_summary(plant_b(spark, data_dir))


def sample_readings(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                    seed: int = 42) -> DataFrame:
    """Repeatable 5% sample of plant B readings, copies kept as delivered."""
    raw = read_export(spark, table_path(data_dir, "plant_b_readings"), PLANT_B)
    return kpis.sample_readings(raw, fraction, seed)


def sampled_power_kpis(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                       seed: int = 42) -> DataFrame:
    """Plant B KPIs from the repeatable sample, total scaled up by 1/f.

    The sample filter runs before de-duplication, so only about f of the rows
    reach the shuffle.
    """
    raw = read_export(spark, table_path(data_dir, "plant_b_readings"), PLANT_B)
    sampled = kpis.sample_readings(raw, fraction, seed)
    return kpis.sampled_power_kpis(clean_readings(sampled, PLANT_B), fraction, seed)


def asset_readings(spark: SparkSession, data_dir: str, asset: int = HOT_REPLAY_ASSET) -> DataFrame:
    """All readings of one plant B asset in time order, with their position."""
    raw = read_export(spark, table_path(data_dir, "plant_b_readings"), PLANT_B)
    one = raw.where(F.col("asset") == F.lit(asset)).dropDuplicates(["reading_id"])
    cols = [f.name for f in PLANT_B.readings.fields]
    ordered = with_global_position(one, [F.col("ts").asc_nulls_first(), F.col("reading_id").asc()])
    return ordered.select("pos", *cols).orderBy("pos")


def readings_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant A readings in one chronological order with a 1-based position."""
    readings = plant_a(spark, data_dir).select("reading_id", "asset", "ts")
    ordered = with_global_position(readings, [F.col("ts").asc_nulls_first(), F.col("reading_id").asc()])
    return ordered.select("reading_id", "asset", "ts", "pos")


# Reference SQL (DuckDB dialect, tables as views under their own names):
# the same results stated declaratively, used by the tests as an oracle.

AVG_POWER_BY_ASSET_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, asset,
         CASE WHEN isnan(power_avg) THEN NULL ELSE power_avg END AS power_avg
  FROM plant_b_readings)
SELECT asset, avg(power_avg) AS average_power
FROM r WHERE asset IS NOT NULL
GROUP BY asset
ORDER BY average_power DESC NULLS LAST, asset
"""

MAX_POWER_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id,
         CASE WHEN isnan(power_max) THEN NULL ELSE power_max END AS power_max
  FROM plant_b_readings)
SELECT max(power_max) AS max_power_usage FROM r
"""

TOTAL_POWER_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id,
         CASE WHEN isnan(power_avg) THEN NULL ELSE power_avg END AS power_avg
  FROM plant_b_readings)
SELECT sum(power_avg) AS total_power_consumption FROM r
"""

POWER_FLUCTUATION_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, asset, ts,
         CASE WHEN isnan(power_min) THEN NULL ELSE power_min END AS power_min,
         CASE WHEN isnan(power_max) THEN NULL ELSE power_max END AS power_max
  FROM plant_b_readings)
SELECT reading_id, asset, ts, power_min, power_max, power_max - power_min AS power_fluctuation
FROM r
"""

PLANT_POWER_SUMMARY_SQL = """
WITH a AS (
  SELECT DISTINCT reading_id, asset, ts,
         CASE WHEN isnan(power_avg) THEN NULL ELSE power_avg END AS power_avg
  FROM plant_a_readings),
b AS (
  SELECT DISTINCT reading_id, asset, ts,
         CASE WHEN isnan(power_avg) THEN NULL ELSE power_avg END AS power_avg,
         CASE WHEN isnan(power_max) THEN NULL ELSE power_max END AS power_max
  FROM plant_b_readings)
SELECT 'A' AS plant, count(reading_id) AS readings, count(DISTINCT asset) AS assets,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(power_avg) AS total_power,
       max(power_avg) AS peak_power, count(*) FILTER (WHERE asset IS NULL) AS null_assets
FROM a
UNION ALL
SELECT 'B', count(reading_id), count(DISTINCT asset), min(ts), max(ts), sum(power_avg),
       max(power_max), count(*) FILTER (WHERE asset IS NULL)
FROM b
"""

DISTINCT_ASSETS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, asset, ts FROM plant_b_readings)
SELECT asset, count(reading_id) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE asset IS NOT NULL GROUP BY asset
"""

SAMPLE_READINGS_SQL = """
SELECT * FROM plant_b_readings
WHERE substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8) < '0ccccccc'
"""

SAMPLED_POWER_KPIS_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id,
         CASE WHEN isnan(power_avg) THEN NULL ELSE power_avg END AS power_avg,
         CASE WHEN isnan(power_max) THEN NULL ELSE power_max END AS power_max
  FROM plant_b_readings
  WHERE substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8) < '0ccccccc')
SELECT count(reading_id) AS sampled_readings, sum(power_avg) / 0.05 AS est_total_power,
       max(power_max) AS sampled_max_power
FROM r
"""

ASSET_READINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM plant_b_readings WHERE asset = 4729)
SELECT row_number() OVER (ORDER BY ts NULLS FIRST, reading_id) AS pos, *
FROM r ORDER BY pos
"""

READINGS_IN_TIME_ORDER_SQL = """
WITH r AS (SELECT DISTINCT reading_id, asset, ts FROM plant_a_readings)
SELECT reading_id, asset, ts, row_number() OVER (ORDER BY ts NULLS FIRST, reading_id) AS pos
FROM r
"""


def asset_daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant B asset and UTC day: readings, seconds in each condition, mean and peak power.

    A daily operating report over the condition times plant B reports. Readings
    without ts or asset cannot be placed and are left out; copies of a reading
    count once. One aggregation: partial sums in every task, so a hot asset
    costs no more than any other.
    """
    raw = read_export(spark, table_path(data_dir, "plant_b_readings"), PLANT_B)
    usable = raw.where(F.col("ts").isNotNull() & F.col("asset").isNotNull())
    readings = clean_readings(usable, PLANT_B)
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return readings.groupBy("asset", day.alias("day")).agg(
        F.count("reading_id").alias("readings"),
        *[F.sum(c).alias(c) for c in TIME_COLUMNS],
        F.avg("power_avg").alias("mean_power"),
        F.max("power_max").alias("peak_power"))


ASSET_DAILY_CONDITIONS_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, ts, asset,
         CASE WHEN isnan(alarm_time) THEN NULL ELSE alarm_time END AS alarm_time,
         CASE WHEN isnan(loading_time) THEN NULL ELSE loading_time END AS loading_time,
         CASE WHEN isnan(tooling_time) THEN NULL ELSE tooling_time END AS tooling_time,
         CASE WHEN isnan(maintenance_time) THEN NULL ELSE maintenance_time END AS maintenance_time,
         CASE WHEN isnan(support_time) THEN NULL ELSE support_time END AS support_time,
         CASE WHEN isnan(power_avg) THEN NULL ELSE power_avg END AS power_avg,
         CASE WHEN isnan(power_max) THEN NULL ELSE power_max END AS power_max
  FROM plant_b_readings WHERE ts IS NOT NULL AND asset IS NOT NULL)
SELECT asset, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(reading_id) AS readings,
       sum(alarm_time) AS alarm_time, sum(loading_time) AS loading_time, sum(tooling_time) AS tooling_time,
       sum(maintenance_time) AS maintenance_time, sum(support_time) AS support_time,
       avg(power_avg) AS mean_power, max(power_max) AS peak_power
FROM r GROUP BY 1, 2
"""
