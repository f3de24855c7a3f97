"""Hourly power from a stream equals one computed from all messages at once."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
import time
from fractions import Fraction

import pytest

from plantpulse.schemas import MESSAGE_LOG, PLANT_A, PLANT_B
from plantpulse.streaming.hourly import read_hourly_power, start_hourly_power
from plantpulse.streaming.messages import read_message_folder

START = dt.datetime(2026, 3, 24, tzinfo=dt.timezone.utc)


def _made_up_log():
    """Invented messages of both plants: redelivered, late, without fields, and undecodable ones."""
    rng = random.Random(3)
    messages = []
    for _ in range(400):
        topic = rng.choice([PLANT_A.topic, PLANT_B.topic])
        at = START + dt.timedelta(seconds=rng.randrange(5 * 3600))
        value = {"ts": rng.choice([at.isoformat(), at.strftime("%Y-%m-%d %H:%M:%S"), "n/a"][:2] * 9 + ["n/a"]),
                 "asset": rng.choice([4711, 4711, 5, 6, None]), "power_avg": rng.choice([0.1, 0.2, 1e-3, 7.7, None, "3", 1e300]),
                 "power_max": rng.choice([9.5, 12.25, None])}
        messages.append((topic, json.dumps(value).encode()))
    messages += [(PLANT_B.topic, b"{bad"), (PLANT_A.topic, b"\xff\xfe"), (PLANT_B.topic, b"[1]")]
    # The same bytes on both topics are two messages; on one topic they are a redelivery.
    messages.append((PLANT_B.topic, next(v for t, v in messages if t == PLANT_A.topic)))
    return messages, messages + rng.choices(messages, k=120)


def _expected(messages):
    hours = {}
    for topic, raw in set(messages):
        try:
            value = json.loads(raw)
            at = dt.datetime.fromisoformat(value["ts"])
        except (ValueError, TypeError):
            continue
        if value["asset"] is None:
            continue
        hour = at.replace(minute=0, second=0, tzinfo=dt.timezone.utc)
        plant = "A" if topic == PLANT_A.topic else "B"
        power = value["power_avg"] if not isinstance(value["power_avg"], str) else None
        row = hours.setdefault((plant, value["asset"], hour), [0, [], []])
        row[0] += 1
        row[1] += [power] if power is not None else []
        peak = power if plant == "A" else value["power_max"]
        row[2] += [peak] if peak is not None else []
    return {key: (n, float(sum(map(lambda p: Fraction(str(p)), powers)) / len(powers)) if powers else None,
                  max(peaks, default=None)) for key, (n, powers, peaks) in hours.items()}


def _run(spark, deliveries, cuts):
    """Stream the deliveries, stopping and starting anew before every cut but the first."""
    root = tempfile.mkdtemp(prefix="hourly-test-")
    folder, at = os.path.join(root, "in"), 0
    for part, size in enumerate(cuts):
        for file in range(2):
            rows = [(None, value, topic, 0, at + i, START) for i, (topic, value) in
                    enumerate(deliveries[at + file * size // 2:at + (file + 1) * size // 2])]
            target = os.path.join(folder, f"part={part}-{file}")
            spark.createDataFrame(rows, MESSAGE_LOG).coalesce(1).write.parquet(target)
            stamp = time.time() - 1000 + 2 * part + file
            for name in os.listdir(target):
                os.utime(os.path.join(target, name), (stamp, stamp))
        at += size
        log = read_message_folder(spark, folder, max_files_per_trigger=1)
        for query in start_hourly_power(log, os.path.join(root, "out"), os.path.join(root, "checkpoint")):
            query.awaitTermination()
    return os.path.join(root, "out")


@pytest.mark.parametrize("cuts", [(524,), (100, 24, 400)])
def test_rows_do_not_depend_on_order_cuts_or_restarts(spark, cuts):
    messages, deliveries = _made_up_log()
    random.Random(len(cuts)).shuffle(deliveries)
    assert sum(cuts) == len(deliveries)
    out = _run(spark, deliveries, cuts)
    got = {(r.plant, r.asset, r.hour.replace(tzinfo=dt.timezone.utc)): (r.readings, r.average_power, r.peak_power)
           for r in read_hourly_power(spark, out).collect()}
    want = _expected(messages)
    assert got.keys() == want.keys()
    for key, (readings, average, peak) in want.items():
        assert got[key][0] == readings and got[key][2] == peak
        assert got[key][1] == (None if average is None else pytest.approx(average, rel=1e-12))
    bad = [v for _, v in deliveries if v in (b"{bad", b"\xff\xfe", b"[1]")]
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == len(bad)
