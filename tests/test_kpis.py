"""Batch KPI jobs against their reference SQL, plus sketch and sample laws."""

from __future__ import annotations

import math

import pytest

from plantpulse.plans import kpis
from tests.conftest import assert_same_rows, rows_of, sql_rows

EXACT = [
    (kpis.avg_power_by_asset, kpis.AVG_POWER_BY_ASSET_SQL, True),
    (kpis.max_power, kpis.MAX_POWER_SQL, False),
    (kpis.total_power, kpis.TOTAL_POWER_SQL, False),
    (kpis.power_fluctuation, kpis.POWER_FLUCTUATION_SQL, False),
    (kpis.plant_power_summary, kpis.PLANT_POWER_SUMMARY_SQL, False),
    (kpis.distinct_assets, kpis.DISTINCT_ASSETS_SQL, False),
    (kpis.sample_readings, kpis.SAMPLE_READINGS_SQL, False),
    (kpis.sampled_power_kpis, kpis.SAMPLED_POWER_KPIS_SQL, False),
    (kpis.asset_readings, kpis.ASSET_READINGS_SQL, True),
    (kpis.readings_in_time_order, kpis.READINGS_IN_TIME_ORDER_SQL, False),
    (kpis.asset_daily_conditions, kpis.ASSET_DAILY_CONDITIONS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
def test_matches_reference_sql(spark, data_dirs, job, sql, ordered):
    assert_same_rows(job(spark, data_dirs), data_dirs, sql, ordered=ordered)


def test_approx_unique_assets_within_bound(spark, mid_dir):
    est = kpis.approx_unique_assets(spark, mid_dir).collect()[0][0]
    exact = sql_rows(mid_dir, "SELECT count(DISTINCT asset) FROM plant_b_readings")[0][0]
    assert abs(est - exact) <= 0.15 * exact


def test_sample_is_repeatable_and_sized(spark, mid_dir):
    first = sorted(r[0] for r in kpis.sample_readings(spark, mid_dir).select("reading_id").collect())
    again = sorted(r[0] for r in kpis.sample_readings(spark, mid_dir).select("reading_id").collect())
    assert first == again
    n = sql_rows(mid_dir, "SELECT count(DISTINCT reading_id) FROM plant_b_readings")[0][0]
    k = len(set(first))
    f = 0.05
    assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f))


def test_sampled_total_within_bound(spark, mid_dir):
    row = rows_of(kpis.sampled_power_kpis(spark, mid_dir))[0]
    total, sq = sql_rows(mid_dir, """
        WITH r AS (SELECT DISTINCT reading_id,
                   CASE WHEN isnan(power_avg) THEN NULL ELSE power_avg END AS p
                   FROM plant_b_readings)
        SELECT sum(p), sum(p * p) FROM r""")[0]
    f = 0.05
    assert abs(row[1] - total) <= 4 * math.sqrt((1 - f) / f * sq)


def test_sample_shares(spark):
    from plantpulse.operators.kpis import sample_readings
    ids = spark.range(4000).withColumnRenamed("id", "reading_id")
    assert [sample_readings(ids, f).count() for f in (0.0, 1.0)] == [0, 4000]
    assert 1800 < sample_readings(ids, 0.5).count() < 2200
