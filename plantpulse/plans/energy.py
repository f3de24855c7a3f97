"""Energy used by every machine per day: power times the time it holds for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.columns import nan_to_null, utc_day
from plantpulse.operators.lags import series_lags
from plantpulse.plans.features import _CLEAN_A, _CLEAN_B, reusable, usable_readings
from plantpulse.schemas import PLANT_A, PLANT_B

_DAY_MICROS = 86_400_000_000


def energy_by_day(readings: DataFrame) -> DataFrame:
    """Energy and metered time per asset and UTC day, from ``reading_id, asset, ts, power_avg``.

    A reading's power holds since the asset's reading before it, however long ago. Time over
    midnight counts in each day with its part. Null, NaN or negative power is unknown; its time
    is unmetered and adds no energy. ``readings`` is read several times, so pass a stored table.
    """
    power = nan_to_null("power_avg")
    timed = readings.select("reading_id", "asset", "ts", F.when(power >= 0, power).alias("power"),
                            F.unix_micros("ts").alias("at"))
    held = series_lags(timed, ["at"], (1,)).where("at > at_lag1").withColumn("since", F.timestamp_micros("at_lag1"))
    start = F.unix_date("day") * _DAY_MICROS
    hours = (F.least("at", start + _DAY_MICROS) - F.greatest("at_lag1", start)) / 3_600_000_000
    known = F.col("power").isNotNull()
    return (held.withColumn("day", F.explode(F.sequence(utc_day("since"), utc_day("ts")))).withColumn("hours", hours)
            .where("hours > 0").groupBy("asset", "day")
            .agg(F.sum(F.col("power") * F.col("hours")).alias("energy_kwh"),
                 F.coalesce(F.sum(F.when(known, F.col("hours"))), F.lit(0.0)).alias("metered_hours"),
                 F.coalesce(F.sum(F.when(~known, F.col("hours"))), F.lit(0.0)).alias("unmetered_hours")))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, metered and unmetered hours of both plants' machines per day."""
    a, b = (energy_by_day(reusable(usable_readings(spark, data_dir, plant)[0].select("reading_id", "asset", "ts", "power_avg")))
            .select(F.lit(plant.name).alias("plant"), "*") for plant in (PLANT_A, PLANT_B))
    return a.unionByName(b)


# Reference SQL (DuckDB dialect): one window over each machine's whole series.
DAILY_ENERGY_SQL = f"""
WITH r AS (SELECT 'A' AS plant, reading_id, asset, ts, power_avg FROM ({_CLEAN_A})
           UNION ALL SELECT 'B', reading_id, asset, ts, power_avg FROM ({_CLEAN_B})),
i AS (SELECT plant, asset, ts, lag(ts) OVER (PARTITION BY plant, asset ORDER BY ts, reading_id) AS since,
             CASE WHEN power_avg >= 0 THEN power_avg END AS power
      FROM r WHERE ts IS NOT NULL AND asset IS NOT NULL),
d AS (SELECT *, unnest(generate_series(date_trunc('day', since), ts, INTERVAL 1 DAY)) AS day FROM i WHERE since < ts),
h AS (SELECT *, epoch_us(least(ts, day + INTERVAL 1 DAY)) / 3.6e9 - epoch_us(greatest(since, day)) / 3.6e9 AS hours FROM d)
SELECT plant, asset, CAST(day AS DATE) AS day, sum(power * hours) AS energy_kwh,
       coalesce(sum(hours) FILTER (power IS NOT NULL), 0) AS metered_hours,
       coalesce(sum(hours) FILTER (power IS NULL), 0) AS unmetered_hours
FROM h WHERE hours > 0 GROUP BY ALL
"""
