"""State episodes against their reference SQL, and over many time buckets."""

from __future__ import annotations

import datetime as dt
import itertools

from plantpulse.operators import episodes
from plantpulse.plans import episodes as jobs
from tests.conftest import assert_same_rows


def test_matches_reference_sql(spark, data_dirs):
    assert_same_rows(jobs.state_episodes(spark, data_dirs), data_dirs, jobs.STATE_EPISODES_SQL)


def test_runs_over_many_buckets(spark):
    t0 = dt.datetime(2026, 3, 2)
    # Two readings a second; runs last from one reading to many seconds.
    states = [s for s, n in zip(itertools.cycle("xyz"), (1, 7, 1, 1, 30, 2, 12)) for _ in range(n)]
    rows = [(i, 1, t0 + dt.timedelta(seconds=i // 2), s, float(i) if i % 3 else None) for i, s in enumerate(states)]
    df = spark.createDataFrame(rows, "reading_id long, asset int, ts timestamp, state string, power_avg double")
    got = [tuple(r) for r in episodes.state_episodes(df, crowded_rows=5).orderBy("first_reading_id").collect()]
    runs = [list(g) for _, g in itertools.groupby(rows, key=lambda r: r[3])]
    want = []
    for run, following in itertools.zip_longest(runs, runs[1:]):
        power = [r[4] for r in run if r[4] is not None]
        want.append((run[0][0], 1, run[0][3], run[0][2], following[0][2] if following else None, len(run),
                     sum(power) / len(power) if power else None))
    assert got == want
