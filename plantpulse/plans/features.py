"""Per-asset time-series features and the plant training tables.

A training table holds one row per usable reading (non-null ts and asset):
the reading's columns, UTC calendar parts, unix seconds, log power, and lags
1-3 of the plant's lag targets filled with a mean. Two things are learned from
data: plant B's label index and the lag fill values. Stand-alone tables learn
them from all rows; model training learns them from training rows only, so
hold-out rows never leak into a model.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.columns import calendar_parts, log1p_column, nan_to_null, unix_seconds_floor
from plantpulse.operators.labels import fit_label_index, index_column, label_counts
from plantpulse.operators.lags import apply_lag_fills, fit_lag_fills, lag_name, series_lags
from plantpulse.operators.ordering import Cut, chronological_cut
from plantpulse.schemas import CALENDAR_COLUMNS, LAG_OFFSETS, PLANT_A, PLANT_B, Plant
from plantpulse.session import file_states, stage_table, table_path
from plantpulse.sources.readings import clean_readings, load_readings, read_export, split_quarantine

TRAIN_FRACTION = 0.85


def lag_columns(plant: Plant) -> list[str]:
    return [lag_name(t, n) for t, _ in plant.lag_targets for n in LAG_OFFSETS]


def training_columns(plant: Plant) -> list[str]:
    """Output columns of a plant's training table, in order."""
    own = [f.name for f in plant.readings.fields if f.name not in ("ts",)]
    if plant.name == "B":
        own = [c for c in own if c != "status"] + ["status_index"]
    return [*own, *CALENDAR_COLUMNS, "ts_unix", "log_power", *lag_columns(plant)]


@dataclass
class FeatureFit:
    """What a training table learned from data."""

    labels: list[str] = field(default_factory=list)
    fills: dict[str, float] = field(default_factory=dict)


@dataclass
class Features:
    """A built feature frame (``ts`` kept) and what it learned."""

    frame: DataFrame
    fit: FeatureFit
    cut: Cut | None = None


def data_key(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A short fingerprint of input tables: path, size and modification time."""
    h = hashlib.sha1()
    for t in tables:
        p = table_path(data_dir, t)
        h.update("\n".join([p, *file_states(spark, p)]).encode())
    return h.hexdigest()[:16]


def reusable(df: DataFrame) -> DataFrame:
    """Store a frame that several passes will scan.

    The exact cut, the fitted index and fills and the lags each pass over the
    clean readings; without this every pass would read and de-duplicate the
    export again. Each pass reads only the columns that it needs.
    """
    return stage_table(df, "readings")


def usable_readings(spark: SparkSession, data_dir: str, plant: Plant) -> tuple[DataFrame, DataFrame]:
    """Clean readings with ts and asset, and the quarantined rest.

    Copies of a reading share ts and asset, so the split can run before the
    de-duplication; the not-null filters then reach the Parquet scan.
    """
    name = "plant_a_readings" if plant.name == "A" else "plant_b_readings"
    usable, quarantined = split_quarantine(read_export(spark, table_path(data_dir, name), plant))
    return clean_readings(usable, plant), clean_readings(quarantined, plant)


def row_features(df: DataFrame, plant: Plant, labels: list[str]) -> DataFrame:
    """Per-row features: status index (plant B), calendar, unix seconds, log power."""
    parts = calendar_parts("ts")
    extra = []
    if plant.name == "B":
        extra.append(index_column(labels, "status").alias("status_index"))
    return df.select(
        "*", *extra,
        *[parts[c].alias(c) for c in CALENDAR_COLUMNS],
        unix_seconds_floor("ts").alias("ts_unix"),
        log1p_column("power_avg").alias("log_power"))


def fit_features(rows: DataFrame, plant: Plant) -> FeatureFit:
    """Learn plant B's label index and the fill value of each lag column."""
    labels = list(fit_label_index(rows, "status").labels) if plant.name == "B" else []
    fills = fit_lag_fills(row_features(rows, plant, labels), [t for t, _ in plant.lag_targets], LAG_OFFSETS,
                          [t for t, is_int in plant.lag_targets if is_int])
    return FeatureFit(labels, fills)


def build_features(usable: DataFrame, plant: Plant, fit_on_train: bool,
                   fraction: float = TRAIN_FRACTION, keep_raw_lags: bool = False,
                   materialize: bool = True) -> Features:
    """Row features and filled lags over the whole series.

    With ``fit_on_train`` the rows are cut chronologically first, an
    ``is_train`` column marks the earliest ``fraction``, and the label index
    and fill values are learned from those rows only. ``materialize=False``
    when the caller already passes a stored table.
    """
    if materialize:
        usable = reusable(usable)
    cut = chronological_cut(usable, fraction) if fit_on_train else None
    if cut is not None:
        usable = usable.withColumn("is_train", cut.train_mask())
    fit = fit_features(usable.where("is_train") if cut is not None else usable, plant)
    lagged = series_lags(row_features(usable, plant, fit.labels), [t for t, _ in plant.lag_targets], LAG_OFFSETS)
    if keep_raw_lags:
        lagged = lagged.select("*", *[F.col(c).alias(f"{c}_raw") for c in lag_columns(plant)])
    return Features(apply_lag_fills(lagged, fit.fills), fit, cut)


def featurize(usable: DataFrame, plant: Plant, fit: FeatureFit) -> DataFrame:
    """Row features and lags filled with values learned earlier (nothing is refitted)."""
    feats = row_features(usable, plant, fit.labels)
    lagged = series_lags(feats, [t for t, _ in plant.lag_targets], LAG_OFFSETS)
    return apply_lag_fills(lagged, fit.fills)


def training_table(features: Features, plant: Plant, keep_ts: bool = False) -> DataFrame:
    cols = training_columns(plant)
    if keep_ts:
        cols = ["ts", *cols]
    if "is_train" in features.frame.columns:
        cols.append("is_train")
    return features.frame.select(*cols)


def _training_table_job(spark: SparkSession, data_dir: str, plant: Plant, name: str) -> DataFrame:
    usable, quarantined = usable_readings(spark, data_dir, plant)
    features = build_features(usable, plant, fit_on_train=False)
    stage_table(quarantined, f"{name}_quarantine", keep=True)
    if features.fit.labels:
        index = spark.createDataFrame(list(enumerate(features.fit.labels)), "status_index int, status string")
        stage_table(index, f"{name}_label_index", keep=True)
    return stage_table(training_table(features, plant), name, keep=True)


def plant_a_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant A training table, written to the shared folder and read back."""
    return _training_table_job(spark, data_dir, PLANT_A, "plant_a_training_table")


def plant_b_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant B training table, written to the shared folder and read back."""
    return _training_table_job(spark, data_dir, PLANT_B, "plant_b_training_table")


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar parts and unix seconds of every plant B reading."""
    readings = load_readings(spark, table_path(data_dir, "plant_b_readings"), PLANT_B)
    parts = calendar_parts("ts")
    return readings.select("reading_id", *[parts[c].alias(c) for c in CALENDAR_COLUMNS],
                           unix_seconds_floor("ts").alias("ts_unix"))


def log_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + power_avg) of every plant A reading; power_avg as stored."""
    raw = read_export(spark, table_path(data_dir, "plant_a_readings"), PLANT_A)
    one = raw.select("reading_id", "power_avg").dropDuplicates(["reading_id"])
    return one.select("reading_id", "power_avg", log1p_column(nan_to_null("power_avg")).alias("log_power"))


def lag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw plant B power lags 1-3 per asset, unfilled."""
    usable, _ = usable_readings(spark, data_dir, PLANT_B)
    readings = reusable(usable.select("reading_id", "asset", "ts", "power_avg"))
    return series_lags(readings, ["power_avg"], LAG_OFFSETS)


def _lag_features(spark: SparkSession, data_dir: str, plant: Plant) -> DataFrame:
    usable, _ = usable_readings(spark, data_dir, plant)
    features = build_features(usable, plant, fit_on_train=False)
    return features.frame.select("reading_id", "asset", "ts", *lag_columns(plant))


def lag_features_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-filled lags of plant A's log power, items and status."""
    return _lag_features(spark, data_dir, PLANT_A)


def lag_features_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-filled lags of plant B's log power and status index."""
    return _lag_features(spark, data_dir, PLANT_B)


def status_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant B state labels with their readings and index, most frequent first."""
    readings = load_readings(spark, table_path(data_dir, "plant_b_readings"), PLANT_B)
    return label_counts(readings.select("reading_id", "status"))


def target_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and count of each plant A model target over the training table."""
    usable, _ = usable_readings(spark, data_dir, PLANT_A)
    stats = row_features(usable, PLANT_A, []).agg(*[e for t in ("log_power", "items", "status") for e in (
        F.min(F.col(t).cast("double")).alias(f"{t}_min"),
        F.max(F.col(t).cast("double")).alias(f"{t}_max"),
        F.count(t).alias(f"{t}_n"))])
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"{t}_min").alias("min_value"),
                 F.col(f"{t}_max").alias("max_value"), F.col(f"{t}_n").alias("rows"))
        for t in ("log_power", "items", "status")])).alias("r")).select("r.*")


def lag_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value of every lag column of both plants' training tables."""
    rows = []
    for plant in (PLANT_A, PLANT_B):
        usable, _ = usable_readings(spark, data_dir, plant)
        rows += [(plant.name, c, float(v)) for c, v in fit_features(reusable(usable), plant).fills.items()]
    return spark.createDataFrame(rows, "plant string, column string, fill_value double")


def _split(spark: SparkSession, data_dir: str, train: bool) -> DataFrame:
    usable, _ = usable_readings(spark, data_dir, PLANT_B)
    rows = reusable(usable.select("reading_id", "asset", "ts"))
    cut = chronological_cut(rows, TRAIN_FRACTION)
    mask = cut.train_mask()
    return rows.where(mask if train else ~mask)


def train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant B training rows: the earliest 85% over all assets, cut exactly."""
    return _split(spark, data_dir, True)


def test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant B hold-out rows: every reading after the training cut."""
    return _split(spark, data_dir, False)


# Reference SQL (DuckDB dialect, tables as views under their own names).

_CLEAN_A = """
  SELECT DISTINCT reading_id, ts, asset,
         CASE WHEN isnan(items) THEN NULL ELSE items END AS items, status,
         CASE WHEN isnan(status_time) THEN NULL ELSE status_time END AS status_time,
         CASE WHEN isnan(power_avg) THEN NULL ELSE power_avg END AS power_avg,
         CASE WHEN isnan(cycle_time) THEN NULL ELSE cycle_time END AS cycle_time, alarm
  FROM plant_a_readings"""

_CLEAN_B = """
  SELECT DISTINCT reading_id, ts, asset, status,
         CASE WHEN isnan(alarm_time) THEN NULL ELSE alarm_time END AS alarm_time,
         CASE WHEN isnan(loading_time) THEN NULL ELSE loading_time END AS loading_time,
         CASE WHEN isnan(tooling_time) THEN NULL ELSE tooling_time END AS tooling_time,
         CASE WHEN isnan(maintenance_time) THEN NULL ELSE maintenance_time END AS maintenance_time,
         CASE WHEN isnan(support_time) THEN NULL ELSE support_time END AS support_time,
         CASE WHEN isnan(power_avg) THEN NULL ELSE power_avg END AS power_avg,
         CASE WHEN isnan(power_min) THEN NULL ELSE power_min END AS power_min,
         CASE WHEN isnan(power_max) THEN NULL ELSE power_max END AS power_max
  FROM plant_b_readings"""

_CALENDAR = """
  CAST(year(ts AT TIME ZONE 'UTC') AS INT) AS year, CAST(month(ts AT TIME ZONE 'UTC') AS INT) AS month,
  CAST(day(ts AT TIME ZONE 'UTC') AS INT) AS day, CAST(hour(ts AT TIME ZONE 'UTC') AS INT) AS hour,
  CAST(floor(epoch(ts)) AS BIGINT) AS ts_unix"""

# Plant A training table with ts kept, as CTEs ending in `a_table`.
_A_TABLE = f"""
WITH u AS ({_CLEAN_A}),
f AS (SELECT *, CASE WHEN power_avg > -1 THEN ln(1 + power_avg) END AS log_power
      FROM u WHERE ts IS NOT NULL AND asset IS NOT NULL),
l AS (SELECT *,
        lag(log_power, 1) OVER w AS r_lp1, lag(log_power, 2) OVER w AS r_lp2, lag(log_power, 3) OVER w AS r_lp3,
        lag(items, 1) OVER w AS r_it1, lag(items, 2) OVER w AS r_it2, lag(items, 3) OVER w AS r_it3,
        lag(status, 1) OVER w AS r_st1, lag(status, 2) OVER w AS r_st2, lag(status, 3) OVER w AS r_st3
      FROM f WINDOW w AS (PARTITION BY asset ORDER BY ts, reading_id)),
m AS (SELECT coalesce(avg(r_lp1), 0) AS m_lp1, coalesce(avg(r_lp2), 0) AS m_lp2, coalesce(avg(r_lp3), 0) AS m_lp3,
             coalesce(avg(r_it1), 0) AS m_it1, coalesce(avg(r_it2), 0) AS m_it2, coalesce(avg(r_it3), 0) AS m_it3,
             coalesce(trunc(avg(r_st1)), 0) AS m_st1, coalesce(trunc(avg(r_st2)), 0) AS m_st2,
             coalesce(trunc(avg(r_st3)), 0) AS m_st3
      FROM l),
a_table AS (
  SELECT reading_id, ts, asset, items, status, status_time, power_avg, cycle_time, alarm, {_CALENDAR}, log_power,
         coalesce(r_lp1, m_lp1) AS log_power_lag1, coalesce(r_lp2, m_lp2) AS log_power_lag2,
         coalesce(r_lp3, m_lp3) AS log_power_lag3,
         coalesce(r_it1, m_it1) AS items_lag1, coalesce(r_it2, m_it2) AS items_lag2, coalesce(r_it3, m_it3) AS items_lag3,
         CAST(coalesce(r_st1, m_st1) AS INT) AS status_lag1, CAST(coalesce(r_st2, m_st2) AS INT) AS status_lag2,
         CAST(coalesce(r_st3, m_st3) AS INT) AS status_lag3,
         r_lp1, r_lp2, r_lp3, r_it1, r_it2, r_it3, r_st1, r_st2, r_st3
  FROM l CROSS JOIN m)
"""

# Plant B training table with ts kept, as CTEs ending in `b_table`.
_B_TABLE = f"""
WITH u AS ({_CLEAN_B}),
v AS (SELECT * FROM u WHERE ts IS NOT NULL AND asset IS NOT NULL),
idx AS (SELECT s, CAST(row_number() OVER (ORDER BY n DESC, s) - 1 AS DOUBLE) AS status_index
        FROM (SELECT upper(trim(status)) AS s, count(*) AS n FROM v WHERE status IS NOT NULL GROUP BY 1)),
f AS (SELECT v.*, idx.status_index, CASE WHEN power_avg > -1 THEN ln(1 + power_avg) END AS log_power
      FROM v LEFT JOIN idx ON upper(trim(v.status)) = idx.s),
l AS (SELECT *,
        lag(log_power, 1) OVER w AS r_lp1, lag(log_power, 2) OVER w AS r_lp2, lag(log_power, 3) OVER w AS r_lp3,
        lag(status_index, 1) OVER w AS r_si1, lag(status_index, 2) OVER w AS r_si2,
        lag(status_index, 3) OVER w AS r_si3
      FROM f WINDOW w AS (PARTITION BY asset ORDER BY ts, reading_id)),
m AS (SELECT coalesce(avg(r_lp1), 0) AS m_lp1, coalesce(avg(r_lp2), 0) AS m_lp2, coalesce(avg(r_lp3), 0) AS m_lp3,
             coalesce(avg(r_si1), 0) AS m_si1, coalesce(avg(r_si2), 0) AS m_si2, coalesce(avg(r_si3), 0) AS m_si3
      FROM l),
b_table AS (
  SELECT reading_id, ts, asset, alarm_time, loading_time, tooling_time, maintenance_time, support_time,
         power_avg, power_min, power_max, status_index, {_CALENDAR}, log_power,
         coalesce(r_lp1, m_lp1) AS log_power_lag1, coalesce(r_lp2, m_lp2) AS log_power_lag2,
         coalesce(r_lp3, m_lp3) AS log_power_lag3,
         coalesce(r_si1, m_si1) AS status_index_lag1, coalesce(r_si2, m_si2) AS status_index_lag2,
         coalesce(r_si3, m_si3) AS status_index_lag3,
         r_lp1, r_lp2, r_lp3, r_si1, r_si2, r_si3
  FROM l CROSS JOIN m)
"""

PLANT_A_TRAINING_TABLE_SQL = _A_TABLE + """
SELECT reading_id, asset, items, status, status_time, power_avg, cycle_time, alarm, year, month, day, hour,
       ts_unix, log_power, log_power_lag1, log_power_lag2, log_power_lag3, items_lag1, items_lag2, items_lag3,
       status_lag1, status_lag2, status_lag3
FROM a_table
"""

PLANT_B_TRAINING_TABLE_SQL = _B_TABLE + """
SELECT reading_id, asset, alarm_time, loading_time, tooling_time, maintenance_time, support_time, power_avg,
       power_min, power_max, status_index, year, month, day, hour, ts_unix, log_power,
       log_power_lag1, log_power_lag2, log_power_lag3, status_index_lag1, status_index_lag2, status_index_lag3
FROM b_table
"""

LAG_FEATURES_A_SQL = _A_TABLE + """
SELECT reading_id, asset, ts, log_power_lag1, log_power_lag2, log_power_lag3, items_lag1, items_lag2, items_lag3,
       status_lag1, status_lag2, status_lag3
FROM a_table
"""

LAG_FEATURES_B_SQL = _B_TABLE + """
SELECT reading_id, asset, ts, log_power_lag1, log_power_lag2, log_power_lag3,
       status_index_lag1, status_index_lag2, status_index_lag3
FROM b_table
"""

TARGET_RANGE_SQL = _A_TABLE + """
SELECT 'log_power' AS target, min(log_power) AS min_value, max(log_power) AS max_value,
       count(log_power) AS rows FROM a_table
UNION ALL SELECT 'items', min(items), max(items), count(items) FROM a_table
UNION ALL SELECT 'status', CAST(min(status) AS DOUBLE), CAST(max(status) AS DOUBLE), count(status) FROM a_table
"""

LAG_FILL_VALUES_SQL = (
    "WITH a_fills AS (" + _A_TABLE + """
SELECT coalesce(avg(r_lp1), 0) AS log_power_lag1, coalesce(avg(r_lp2), 0) AS log_power_lag2,
       coalesce(avg(r_lp3), 0) AS log_power_lag3, coalesce(avg(r_it1), 0) AS items_lag1,
       coalesce(avg(r_it2), 0) AS items_lag2, coalesce(avg(r_it3), 0) AS items_lag3,
       coalesce(trunc(avg(r_st1)), 0) AS status_lag1, coalesce(trunc(avg(r_st2)), 0) AS status_lag2,
       coalesce(trunc(avg(r_st3)), 0) AS status_lag3
FROM a_table), b_fills AS (""" + _B_TABLE + """
SELECT coalesce(avg(r_lp1), 0) AS log_power_lag1, coalesce(avg(r_lp2), 0) AS log_power_lag2,
       coalesce(avg(r_lp3), 0) AS log_power_lag3, coalesce(avg(r_si1), 0) AS status_index_lag1,
       coalesce(avg(r_si2), 0) AS status_index_lag2, coalesce(avg(r_si3), 0) AS status_index_lag3
FROM b_table)
SELECT 'A' AS plant, name AS column, CAST(value AS DOUBLE) AS fill_value
FROM (UNPIVOT a_fills ON COLUMNS(*) INTO NAME name VALUE value)
UNION ALL
SELECT 'B', name, CAST(value AS DOUBLE)
FROM (UNPIVOT b_fills ON COLUMNS(*) INTO NAME name VALUE value)
""")

TIME_FEATURES_SQL = f"""
WITH r AS (SELECT DISTINCT reading_id, ts FROM plant_b_readings)
SELECT reading_id, {_CALENDAR} FROM r
"""

LOG_POWER_SQL = """
WITH r AS (SELECT DISTINCT reading_id, power_avg FROM plant_a_readings)
SELECT reading_id, power_avg,
       CASE WHEN NOT isnan(power_avg) AND power_avg > -1 THEN ln(1 + power_avg) END AS log_power
FROM r
"""

LAG_VALUES_SQL = f"""
WITH u AS ({_CLEAN_B}),
v AS (SELECT * FROM u WHERE ts IS NOT NULL AND asset IS NOT NULL)
SELECT reading_id, asset, ts, power_avg,
       lag(power_avg, 1) OVER w AS power_avg_lag1, lag(power_avg, 2) OVER w AS power_avg_lag2,
       lag(power_avg, 3) OVER w AS power_avg_lag3
FROM v WINDOW w AS (PARTITION BY asset ORDER BY ts, reading_id)
"""

STATUS_INDEX_SQL = """
WITH r AS (SELECT DISTINCT reading_id, status FROM plant_b_readings),
c AS (SELECT upper(trim(status)) AS status, count(reading_id) AS readings
      FROM r WHERE status IS NOT NULL GROUP BY 1)
SELECT status, readings, CAST(row_number() OVER (ORDER BY readings DESC, status) - 1 AS DOUBLE) AS status_index
FROM c
"""

_SPLIT = """
WITH u AS (SELECT DISTINCT reading_id, asset, ts FROM plant_b_readings
           WHERE ts IS NOT NULL AND asset IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY ts, reading_id) AS rn, count(*) OVER () AS n FROM u)
"""

TRAIN_SPLIT_SQL = _SPLIT + "SELECT reading_id, asset, ts FROM o WHERE rn <= (n * 85) // 100\n"
TEST_SPLIT_SQL = _SPLIT + "SELECT reading_id, asset, ts FROM o WHERE rn > (n * 85) // 100\n"
