"""Daily activity against exact counts, and daily energy against plain windows."""

from __future__ import annotations

import datetime as dt

from tests.conftest import assert_same_rows, duck

from plantpulse.plans.activity import ACTIVE_ASSETS_SQL, active_assets, count_assets
from plantpulse.plans.energy import DAILY_ENERGY_SQL, daily_energy, energy_by_day
from plantpulse.session import kept_table


def test_active_assets_are_near_the_exact_counts(spark, data_dirs):
    got = {(r.plant, r.day): tuple(r)[2:] for r in active_assets(spark, data_dirs).collect()}
    want = {row[:2]: row[2:] for row in duck(data_dirs).execute(ACTIVE_ASSETS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, counts in want.items():
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(got[key], counts)), key


def test_any_span_is_counted_from_the_stored_summaries(spark, mid_dir):
    active_assets(spark, mid_dir)
    days = kept_table(spark, "asset_days")
    assert days.count() == days.select("plant", "day").distinct().count()
    got = {r.plant: r.active_assets for r in count_assets(days.where("day BETWEEN '2026-03-05' AND '2026-03-09'"), "plant").collect()}
    for plant, exact in duck(mid_dir).execute("""
            SELECT plant, count(DISTINCT asset) FROM (SELECT 'A' AS plant, asset, ts FROM plant_a_readings
                                                      UNION ALL SELECT 'B', asset, ts FROM plant_b_readings)
            WHERE ts >= '2026-03-05' AND ts < '2026-03-10' GROUP BY plant""").fetchall():
        assert abs(got[plant] - exact) <= 0.05 * exact


def test_daily_energy_equals_plain_windows(spark, data_dirs):
    assert_same_rows(daily_energy(spark, data_dirs), data_dirs, DAILY_ENERGY_SQL)


def test_energy_of_intervals_over_midnight(spark):
    at = dt.datetime(2026, 3, 2, 22, tzinfo=dt.timezone.utc)
    rows = [(1, 5, at, 9.0), (2, 5, at + dt.timedelta(hours=27), 2.0), (3, 5, at + dt.timedelta(hours=28), -1.0),
            (4, 5, at + dt.timedelta(hours=28), 7.0), (5, 6, at, 3.0)]
    got = energy_by_day(spark.createDataFrame(rows, "reading_id long, asset int, ts timestamp, power_avg double"))
    assert {(r.asset, r.day.day): tuple(r)[2:] for r in got.collect()} == {
        (5, 2): (4.0, 2.0, 0.0), (5, 3): (48.0, 24.0, 0.0), (5, 4): (2.0, 1.0, 1.0)}
