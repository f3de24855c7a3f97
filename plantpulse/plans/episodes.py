"""State history of every machine of both plants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import episodes
from plantpulse.plans.features import _CLEAN_A, _CLEAN_B, usable_readings
from plantpulse.schemas import PLANT_A, PLANT_B


def state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken stretch of a machine in one state, with its start, end, readings and mean power.

    Plant A's state is its code as text; plant B's is its label without outer spaces, in
    upper case. Readings without time, asset or state are left out.
    """
    states = {PLANT_A: F.col("status").cast("string"), PLANT_B: F.upper(F.trim("status"))}
    a, b = (episodes.state_episodes(usable_readings(spark, data_dir, plant)[0].where("status IS NOT NULL")
                                    .withColumn("state", state)).select(F.lit(plant.name).alias("plant"), "*")
            for plant, state in states.items())
    return a.unionByName(b)


# Reference SQL (DuckDB dialect): plain windows over each machine's whole series.
STATE_EPISODES_SQL = f"""
WITH r AS (
  SELECT 'A' AS plant, reading_id, asset, ts, CAST(status AS VARCHAR) AS state, power_avg FROM ({_CLEAN_A})
  UNION ALL
  SELECT 'B', reading_id, asset, ts, upper(trim(status)), power_avg FROM ({_CLEAN_B})),
m AS (SELECT *, CASE WHEN lag(state) OVER w IS DISTINCT FROM state THEN 1 ELSE 0 END AS starts
      FROM r WHERE ts IS NOT NULL AND asset IS NOT NULL AND state IS NOT NULL
      WINDOW w AS (PARTITION BY plant, asset ORDER BY ts, reading_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY plant, asset ORDER BY ts, reading_id) AS episode FROM m),
e AS (SELECT plant, asset, episode, first(reading_id ORDER BY ts, reading_id) AS first_reading_id,
             min(state) AS state, min(ts) AS start_ts, count(*) AS readings, avg(power_avg) AS average_power
      FROM n GROUP BY plant, asset, episode)
SELECT plant, first_reading_id, asset, state, start_ts,
       lead(start_ts) OVER (PARTITION BY plant, asset ORDER BY episode) AS end_ts, readings, average_power
FROM e
"""
