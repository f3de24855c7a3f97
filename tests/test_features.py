"""Feature jobs against their reference SQL, and lag edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from plantpulse.operators.lags import apply_lag_fills, fit_lag_fills, series_lags, with_series_buckets, with_time_buckets
from plantpulse.plans import features
from tests.conftest import assert_same_rows

EXACT = [
    (features.time_features, features.TIME_FEATURES_SQL),
    (features.log_power, features.LOG_POWER_SQL),
    (features.lag_values, features.LAG_VALUES_SQL),
    (features.status_index, features.STATUS_INDEX_SQL),
    (features.plant_a_training_table, features.PLANT_A_TRAINING_TABLE_SQL),
    (features.plant_b_training_table, features.PLANT_B_TRAINING_TABLE_SQL),
    (features.lag_features_a, features.LAG_FEATURES_A_SQL),
    (features.lag_features_b, features.LAG_FEATURES_B_SQL),
    (features.target_range, features.TARGET_RANGE_SQL),
    (features.lag_fill_values, features.LAG_FILL_VALUES_SQL),
    (features.train_split, features.TRAIN_SPLIT_SQL),
    (features.test_split, features.TEST_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_reference_sql(spark, data_dirs, job, sql):
    assert_same_rows(job(spark, data_dirs), data_dirs, sql)


def _series(spark, rows):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(i, a, t0 + dt.timedelta(seconds=s), v) for i, (a, s, v) in enumerate(rows)]
    return spark.createDataFrame(data, "reading_id long, asset int, ts timestamp, x double")


def test_lag_fill_hand_case(spark):
    # asset 1: 10, 20, 30; asset 2: 60, 70
    df = _series(spark, [(1, 0, 10.0), (1, 1, 20.0), (1, 2, 30.0), (2, 0, 60.0), (2, 1, 70.0)])
    lagged = series_lags(df, ["x"], (1, 2, 3))
    fills = fit_lag_fills(df, ["x"], (1, 2, 3))
    assert fills == {"x_lag1": 30.0, "x_lag2": 10.0, "x_lag3": 0.0}
    out = apply_lag_fills(lagged, fills).orderBy("reading_id").collect()
    assert [r["x_lag1"] for r in out] == [30.0, 10.0, 20.0, 30.0, 60.0]
    assert all(r["x_lag2"] == 10.0 for r in out)
    assert all(r["x_lag3"] == 0.0 for r in out)


def test_integer_fill_truncates(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, 1, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate([1, 2, 2, 0])],
                               "reading_id long, asset int, ts timestamp, s int")
    lagged = series_lags(df, ["s"], (1,))
    fills = fit_lag_fills(df, ["s"], (1,), ["s"])
    assert fills == {"s_lag1": 1.0}
    out = apply_lag_fills(lagged, fills).orderBy("reading_id").collect()
    assert [r["s_lag1"] for r in out] == [1, 1, 2, 2]


def test_lags_cross_bucket_boundaries(spark):
    # Readings hours apart, with empty hours and one-row hours in between.
    secs = [0, 10, 3600 * 2, 3600 * 2 + 5, 3600 * 5, 3600 * 9, 3600 * 9 + 1, 3600 * 9 + 2, 3600 * 30]
    df = _series(spark, [(7, s, float(i)) for i, s in enumerate(secs)] + [(8, 3600 * 5 + 1, 99.0)])
    out = {r["reading_id"]: r for r in series_lags(df, ["x"], (1, 2, 3)).collect()}
    for i in range(len(secs)):
        for n in (1, 2, 3):
            want = float(i - n) if i - n >= 0 else None
            assert out[i][f"x_lag{n}"] == want, (i, n)
    assert out[len(secs)]["x_lag1"] is None


def test_crowded_hour_is_split_and_keeps_its_lags(spark):
    # Asset 7 has 400 of 403 rows in one hour, four a second; asset 8 is quiet.
    rows = [(7, 3600 + i // 4, float(i)) for i in range(400)] + [(7, 9000, 400.0), (8, 3601, 1.0), (8, 3650, 2.0)]
    df = _series(spark, rows)
    sizes = {(r["asset"], r["_bucket"]): r["count"] for r in
             with_time_buckets(df, crowded_rows=50).groupBy("asset", "_bucket").count().collect()}
    assert sum(a == 7 for a, _ in sizes) == 101 and max(n for (a, _), n in sizes.items() if a == 7) == 4
    assert sum(a == 8 for a, _ in sizes) == 1
    out = {r["reading_id"]: r for r in series_lags(df, ["x"], (1, 2, 3), crowded_rows=50).collect()}
    assert len(out) == len(rows)
    for i in range(401):
        assert [out[i][f"x_lag{n}"] for n in (1, 2, 3)] == [float(i - n) if i >= n else None for n in (1, 2, 3)]
    assert out[402]["x_lag1"] == 1.0


def test_lags_read_the_export_once(spark, small_dir):
    plan = features.lag_values(spark, small_dir)._jdf.queryExecution().toString()
    assert "plant_b_readings.parquet" not in plan


def test_short_series_are_not_split(spark):
    # One reading in each of 50 hours: split by the hour, nearly every row would be carried three times.
    df = _series(spark, [(a, 3600 * h, float(h)) for a in (1, 2) for h in range(50)])
    assert with_series_buckets(df).select("asset", "_bucket").distinct().count() == 2
    out = {r["reading_id"]: r for r in series_lags(df, ["x"], (1, 2, 3)).collect()}
    assert [out[60][f"x_lag{n}"] for n in (1, 2, 3)] == [9.0, 8.0, 7.0] and out[50]["x_lag1"] is None
