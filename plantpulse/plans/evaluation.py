"""Evaluation jobs that need no fitted model: naive forecasts and state separation.

A naive forecast predicts a reading from its asset's previous reading. Its
scores on the hold-out rows are the baseline every model has to beat, and
they exercise the same metric operators the model jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.columns import normalize_label
from plantpulse.operators import metrics
from plantpulse.operators.ordering import chronological_cut
from plantpulse.plans.features import (
    _A_TABLE,
    _B_TABLE,
    TRAIN_FRACTION,
    build_features,
    reusable,
    usable_readings,
)
from plantpulse.schemas import PLANT_A, PLANT_B, Plant
from plantpulse.session import table_path
from plantpulse.sources.readings import load_readings

ACTUAL_VS_PREDICTED_BINS = 20


def holdout_table(spark: SparkSession, data_dir: str, plant: Plant) -> DataFrame:
    """Hold-out rows of the plant's training table (fills learned from all rows), raw lags kept."""
    usable, _ = usable_readings(spark, data_dir, plant)
    usable = reusable(usable)
    cut = chronological_cut(usable, TRAIN_FRACTION)
    table = build_features(usable, plant, fit_on_train=False, keep_raw_lags=True, materialize=False).frame
    return table.where(~cut.train_mask())


def lag1_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant A hold-out: log power predicted by the previous reading's (filled) log power."""
    test = holdout_table(spark, data_dir, PLANT_A).where(F.col("log_power").isNotNull())
    return metrics.regression_metrics(test, "log_power", "log_power_lag1")


def _state_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    test = holdout_table(spark, data_dir, PLANT_B)
    return test.where(F.col("status_index").isNotNull() & F.col("status_index_lag1_raw").isNotNull()) \
        .select(F.col("status_index").alias("label"), F.col("status_index_lag1_raw").alias("prediction"))


def lag1_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant B hold-out: state predicted by the previous reading's raw state."""
    return metrics.classification_metrics(_state_pairs(spark, data_dir), "label", "prediction")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and naively predicted plant B states per class on hold-out rows."""
    return metrics.class_distribution(_state_pairs(spark, data_dir), "label", "prediction")


def actual_vs_predicted_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned actual against naively forecast plant A log power on hold-out rows."""
    test = holdout_table(spark, data_dir, PLANT_A).where(F.col("log_power").isNotNull())
    return metrics.binned_agreement(test, "log_power", "log_power_lag1", ACTUAL_VS_PREDICTED_BINS)


def status_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of plant B's state groups over (power_avg, power_max)."""
    readings = load_readings(spark, table_path(data_dir, "plant_b_readings"), PLANT_B)
    points = readings.select(normalize_label("status").alias("g"), "power_avg", "power_max")
    return metrics.mean_silhouette(points, ["power_avg", "power_max"], "g")


# Reference SQL (DuckDB dialect). Hold-out rows come from the training table CTEs.

_A_TEST = _A_TABLE + """,
o AS (SELECT *, row_number() OVER (ORDER BY ts, reading_id) AS rn, count(*) OVER () AS nn FROM a_table),
test AS (SELECT * FROM o WHERE rn > (nn * 85) // 100 AND log_power IS NOT NULL)
"""

_B_PAIRS = _B_TABLE + """,
o AS (SELECT *, row_number() OVER (ORDER BY ts, reading_id) AS rn, count(*) OVER () AS nn FROM b_table),
pairs AS (SELECT status_index AS y, r_si1 AS p FROM o
          WHERE rn > (nn * 85) // 100 AND status_index IS NOT NULL AND r_si1 IS NOT NULL)
"""

LAG1_REGRESSION_METRICS_SQL = _A_TEST + """
SELECT count(*) AS n, sqrt(avg((log_power - log_power_lag1) ^ 2)) AS rmse,
       avg(abs(log_power - log_power_lag1)) AS mae,
       CASE WHEN count(*) > 0 AND var_pop(log_power) > 0
            THEN 1 - sum((log_power - log_power_lag1) ^ 2) / (var_pop(log_power) * count(*)) END AS r2
FROM test
"""

LAG1_CLASSIFICATION_METRICS_SQL = _B_PAIRS + """,
classes AS (SELECT y AS c FROM pairs UNION SELECT p FROM pairs),
per AS (SELECT c, (SELECT count(*) FROM pairs WHERE y = c) AS a,
               (SELECT count(*) FROM pairs WHERE p = c) AS pr,
               (SELECT count(*) FROM pairs WHERE y = c AND p = c) AS tp FROM classes)
SELECT (SELECT count(*) FROM pairs) AS n,
       (SELECT avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) FROM pairs) AS accuracy,
       (SELECT sum(a * CASE WHEN tp > 0 THEN 2.0 * tp / (a + pr) ELSE 0 END) FROM per)
         / nullif((SELECT count(*) FROM pairs), 0) AS f1
"""

CLASS_DISTRIBUTION_SQL = _B_PAIRS + """
SELECT 'actual' AS kind, y AS class, count(*) AS rows FROM pairs GROUP BY y
UNION ALL
SELECT 'predicted', p, count(*) FROM pairs GROUP BY p
"""

ACTUAL_VS_PREDICTED_BINS_SQL = _A_TEST + """,
b AS (SELECT min(log_power) AS lo, max(log_power) AS hi FROM test),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(floor((log_power - lo) / (hi - lo) * 20) + 1, 1), 20) END
           AS actual_bin,
         CASE WHEN hi = lo THEN 1 ELSE least(greatest(floor((log_power_lag1 - lo) / (hi - lo) * 20) + 1, 1), 20) END
           AS predicted_bin
  FROM test CROSS JOIN b)
SELECT CAST(actual_bin AS INT) AS actual_bin, CAST(predicted_bin AS INT) AS predicted_bin, count(*) AS rows
FROM binned GROUP BY 1, 2
"""

STATUS_SILHOUETTE_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, upper(trim(status)) AS g,
         CASE WHEN isnan(power_avg) THEN NULL ELSE power_avg END AS x1,
         CASE WHEN isnan(power_max) THEN NULL ELSE power_max END AS x2
  FROM plant_b_readings),
p AS (SELECT * FROM r WHERE g IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL),
gs AS (SELECT g, count(*) AS n, sum(x1 * x1 + x2 * x2) AS s2, sum(x1) AS s1a, sum(x2) AS s1b FROM p GROUP BY g),
d AS (SELECT p.reading_id, p.g AS own, gs.g AS other, gs.n,
             greatest(x1 * x1 + x2 * x2 + gs.s2 / gs.n - 2 * (x1 * gs.s1a + x2 * gs.s1b) / gs.n, 0) AS m
      FROM p CROSS JOIN gs),
ab AS (SELECT reading_id,
              max(CASE WHEN own = other THEN CASE WHEN n > 1 THEN m * n / (n - 1) ELSE 0 END END) AS a,
              min(CASE WHEN own <> other THEN m END) AS b,
              max(CASE WHEN own = other THEN n END) AS own_n
       FROM d GROUP BY reading_id),
s AS (SELECT CASE WHEN own_n <= 1 OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT (SELECT count(*) FROM p) AS n, (SELECT count(*) FROM gs) AS groups,
       CASE WHEN (SELECT count(*) FROM gs) >= 2 THEN (SELECT avg(s) FROM s) END AS silhouette
"""
