"""Forecast of every machine's hourly power for the coming day, proved on the last known day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.columns import nan_to_null, unix_seconds_floor
from plantpulse.plans.features import usable_readings
from plantpulse.schemas import PLANTS
from plantpulse.session import stage_table

# Power of a day counts half as much as that of a day this many days later.
HALF_LIFE_DAYS = 7.0
# An hour of the day needs about this many days of its own to outweigh the machine's mean.
DAYS_TO_TRUST = 3.0
_HOUR, _DAY = 3600, 86_400


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean power per asset and hour (in seconds since 1970) over readings with a power of 0 or more."""
    power = nan_to_null("power_avg")
    second = unix_seconds_floor("ts")
    return (readings.where(power >= 0).groupBy("asset", (second - F.pmod(second, F.lit(_HOUR))).alias("hour"))
            .agg(F.avg("power_avg").alias("power"), F.min("power_avg").alias("lowest"), F.max("power_avg").alias("highest")))


def fit_outlook(hours: DataFrame, start: int) -> DataFrame:
    """Expected power per asset and hour of the day, learned from the hours before ``start``.

    Machines swing by factors rather than by amounts, so logarithms are averaged, newer days
    weighing more. An hour with few days of its own leans on the machine's mean over all hours.
    """
    weight = F.pow(F.lit(0.5), (F.lit(start) - F.col("hour")) / (_DAY * HALF_LIFE_DAYS))
    past = hours.where(F.col("hour") < start).select(
        "asset", F.floor(F.pmod("hour", F.lit(_DAY)) / _HOUR).cast("int").alias("hour_of_day"), weight.alias("weight"),
        (weight * F.log1p("power")).alias("weighed"), "lowest", "highest")
    own = past.groupBy("asset", "hour_of_day").agg(F.sum("weight").alias("weight"), F.sum("weighed").alias("weighed"))
    asset = past.groupBy("asset").agg((F.sum("weighed") / F.sum("weight")).alias("mean"), F.min("lowest").alias("lowest"),
                                      F.max("highest").alias("highest"))
    slots = asset.withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))).join(own, ["asset", "hour_of_day"], "left")
    level = F.expr(f"(coalesce(weighed, 0) + {DAYS_TO_TRUST} * mean) / (coalesce(weight, 0) + {DAYS_TO_TRUST})")
    return slots.select("asset", "hour_of_day", F.greatest("lowest", F.least("highest", F.expm1(level))).alias("expected_power"))


def power_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual mean power per machine and hour of the last known and the coming day.

    The known day ends with the hour of the plant's latest reading and is forecast from earlier readings
    only. Machines without any earlier reading are left out. The forecast for the coming day
    is kept as table ``power_outlook_A`` or ``power_outlook_B``.
    """
    reports = []
    for plant in PLANTS.values():
        readings = usable_readings(spark, data_dir, plant)[0].select("reading_id", "asset", "ts", "power_avg")
        hours = stage_table(hourly_means(readings), "hourly-power")
        latest = hours.agg(F.max("hour")).first()[0] or 0
        known = latest - 23 * _HOUR
        before = stage_table(fit_outlook(hours, known), "outlook")
        coming = stage_table(fit_outlook(hours, latest + _HOUR), f"power_outlook_{plant.name}", keep=True)
        coming = coming.join(before.select("asset").distinct(), "asset", "left_semi")
        days = before.withColumn("first", F.lit(known)).unionByName(coming.withColumn("first", F.lit(latest + _HOUR)))
        # The one hour of the day that starts with ``first`` which has this hour of the day.
        hour = F.col("first") + F.pmod(F.col("hour_of_day") * _HOUR - F.col("first"), F.lit(_DAY))
        reports.append(days.withColumn("hour", hour).join(hours.select("asset", "hour", "power"), ["asset", "hour"], "left")
                       .select(F.lit(plant.name).alias("plant"), "asset", F.timestamp_seconds("hour").alias("hour"),
                               "expected_power", F.col("power").alias("actual_power")))
    return reports[0].unionByName(reports[1])
