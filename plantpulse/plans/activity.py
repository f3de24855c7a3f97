"""How many machines report, counted from one small stored summary per plant and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import utc_day
from plantpulse.schemas import PLANT_A, PLANT_B
from plantpulse.session import stage_table, table_path
from plantpulse.sources.readings import read_export, split_quarantine

# Sketches of 2^12 registers take at most a few kilobytes and err by about 2%.
SKETCH_BITS = 12


def asset_days(readings: DataFrame) -> DataFrame:
    """A sketch of the distinct assets of every ``plant`` and ``day``.

    Repeated rows don't change a sketch, so the readings need no de-duplication, and only
    one sketch per task, plant and day is shuffled.
    """
    return readings.groupBy("plant", utc_day("ts").alias("day")).agg(
        F.hll_sketch_agg("asset", F.lit(SKETCH_BITS)).alias("assets"))


def count_assets(days: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct assets over any grouping of daily sketches, as ``by..., active_assets``."""
    return days.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("assets")).alias("active_assets"))


def activity_report(days: DataFrame) -> DataFrame:
    """Per plant and day the assets active on that day, in the seven days up to it, and since the first."""
    week = (days.withColumn("day", F.explode(F.sequence("day", F.date_add("day", 6))))
            .join(days.select("plant", "day"), ["plant", "day"], "left_semi"))
    # One small row per day, so a plant's whole history fits one window.
    so_far = F.hll_union_agg("assets").over(Window.partitionBy("plant").orderBy("day"))
    return (days.select("plant", "day", F.hll_sketch_estimate("assets").alias("active_day"),
                        F.hll_sketch_estimate(so_far).alias("active_to_date"))
            .join(count_assets(week, "plant", "day").withColumnRenamed("active_assets", "active_week"), ["plant", "day"])
            .select("plant", "day", "active_day", "active_week", "active_to_date"))


def active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active machines of both plants per day, week and to date; the daily summaries stay as table ``asset_days``."""
    readings = [split_quarantine(read_export(spark, table_path(data_dir, name), plant))[0]
                .select(F.lit(plant.name).alias("plant"), "asset", "ts")
                for name, plant in (("plant_a_readings", PLANT_A), ("plant_b_readings", PLANT_B))]
    return activity_report(stage_table(asset_days(readings[0].unionByName(readings[1])), "asset_days", keep=True))


# Reference SQL (DuckDB dialect): exact distinct counts.
ACTIVE_ASSETS_SQL = """
WITH r AS (
  SELECT DISTINCT 'A' AS plant, asset, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM plant_a_readings
  WHERE ts IS NOT NULL AND asset IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'B', asset, CAST(ts AT TIME ZONE 'UTC' AS DATE) FROM plant_b_readings
  WHERE ts IS NOT NULL AND asset IS NOT NULL),
d AS (SELECT DISTINCT plant, day FROM r)
SELECT d.plant, d.day, count(DISTINCT CASE WHEN r.day = d.day THEN asset END) AS active_day,
       count(DISTINCT CASE WHEN r.day > d.day - 7 THEN asset END) AS active_week,
       count(DISTINCT asset) AS active_to_date
FROM d JOIN r ON r.plant = d.plant AND r.day <= d.day GROUP BY d.plant, d.day
"""
