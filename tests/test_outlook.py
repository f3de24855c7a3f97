"""The power outlook covers both days, and beats the plant's mean on the known one."""

from __future__ import annotations

import math

from plantpulse.plans.outlook import power_outlook
from plantpulse.session import kept_table
from tests.conftest import duck


def test_outlook_of_both_days(spark, data_dirs):
    rows = power_outlook(spark, data_dirs).collect()
    assert len({(r.plant, r.asset, r.hour) for r in rows}) == len(rows)
    for plant in ("A", "B"):
        table = f"""(SELECT DISTINCT reading_id, asset, ts, power_avg FROM plant_{plant.lower()}_readings
                     WHERE ts IS NOT NULL AND asset IS NOT NULL AND power_avg >= 0 AND NOT isnan(power_avg))"""
        con = duck(data_dirs)
        con.execute(f"CREATE TABLE h AS SELECT *, date_trunc('hour', ts) AS hour FROM {table}")
        con.execute("CREATE TABLE k AS SELECT max(hour) - INTERVAL 23 HOUR AS first FROM h")
        mean, lowest, highest = con.execute("""SELECT avg(power_avg) FILTER (hour < first), min(power_avg), max(power_avg)
                                               FROM h, k""").fetchone()
        assets = {a for a, in con.execute("SELECT DISTINCT asset FROM h, k WHERE hour < first").fetchall()}
        actual = {(a, round(h.timestamp())): p for a, h, p in
                  con.execute("SELECT asset, hour, avg(power_avg) FROM h, k WHERE hour >= first GROUP BY ALL").fetchall()}
        own = [r for r in rows if r.plant == plant]
        assert {r.asset for r in own} == assets and len(own) == 48 * len(assets)
        assert all(lowest <= r.expected_power <= highest for r in own)
        known = [r for r in own if r.actual_power is not None]
        assert {(r.asset, round(r.hour.timestamp())) for r in known} == {k for k in actual if k[0] in assets}
        assert all(math.isclose(r.actual_power, actual[r.asset, round(r.hour.timestamp())], rel_tol=1e-9) for r in known)
        if "odd" not in data_dirs:
            assert sum((math.log1p(r.actual_power) - math.log1p(r.expected_power)) ** 2 for r in known) < \
                sum((math.log1p(r.actual_power) - math.log1p(mean)) ** 2 for r in known)
            assert kept_table(spark, f"power_outlook_{plant}").count() >= 24 * len(assets)
