"""Streams equal batch: across one-file triggers, restarts, and late rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import os
import tempfile
import time
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plantpulse.operators.lags import series_lags
from plantpulse.plans import landing as landing_jobs
from plantpulse.plans.models import latest_run, load_plant
from plantpulse.schemas import MESSAGE_LOG, PLANT_A, PLANT_B
from plantpulse.session import stage_table
from plantpulse.sources import messages as msg
from plantpulse.streaming import landing as landing_streams
from plantpulse.streaming import messages as message_streams


def _write_landing(folder, files):
    base = time.time() - 1000
    for i, (name, lines) in enumerate(files):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(("\n".join(lines) + "\n").encode("utf-8"))
        os.utime(path, (base + i, base + i))


def _landing_files(mid_dir):
    rows = duckdb.connect().execute(
        f"SELECT file_name, line FROM read_parquet('{mid_dir}/plant_b_landing.parquet') ORDER BY file_name, line_no"
    ).fetchall()
    files = {}
    for name, line in rows:
        files.setdefault(name, []).append(line)
    return sorted(files.items())


def test_landing_stream_equals_batch_across_restart(spark, mid_dir):
    files = _landing_files(mid_dir)
    root = tempfile.mkdtemp(prefix="landing-test-")
    folder, out, ck = (os.path.join(root, d) for d in ("in", "out", "ck"))
    half = len(files) // 2
    _write_landing(folder, files[:half])
    landing_streams.run_landing_streams(spark, folder, out, ck, max_files_per_trigger=1)
    _write_landing(folder, files[half:])
    landing_streams.run_landing_streams(spark, folder, out, ck, max_files_per_trigger=1)

    rows = landing_jobs.landing_csv_rows(spark, mid_dir)
    want_avg = {r[0]: r[1] for r in rows.where("asset IS NOT NULL").groupBy("asset")
                .agg(F.avg("power_avg")).collect()}
    got = landing_streams.read_kpi(spark, out, "power_by_asset").collect()
    assert {r[0] for r in got} == set(want_avg)
    for r in got:
        assert (r[1] is None and want_avg[r[0]] is None) or math.isclose(r[1], want_avg[r[0]], rel_tol=1e-9)
    averages = [r[1] for r in got if r[1] is not None]
    assert averages == sorted(averages, reverse=True)

    total, peak, assets = rows.agg(F.sum("power_avg"), F.max("power_max"), F.countDistinct("asset")).first()
    assert math.isclose(landing_streams.read_kpi(spark, out, "total_power").first()[0], total, rel_tol=1e-9)
    assert landing_streams.read_kpi(spark, out, "max_power").first()[0] == peak
    assert abs(landing_streams.read_kpi(spark, out, "unique_assets").first()[0] - assets) <= 0.15 * assets

    fluct = spark.read.parquet(os.path.join(out, "fluctuation"))
    assert fluct.count() == rows.count()
    assert fluct.select("file_name", "line_no").distinct().count() == rows.count()
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert bad.count() == landing_jobs.landing_csv_quarantine(spark, mid_dir).count()


# Made-up plant B readings for two assets, published as messages.
def _messages(rows):
    out = []
    for i, (asset, second, power, status) in enumerate(rows):
        ts = (dt.datetime(2026, 3, 24, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)).isoformat()
        value = {"ts": ts, "asset": asset, "status": status, "alarm_time": 0, "loading_time": 0,
                 "tooling_time": 0, "maintenance_time": 0, "support_time": 0, "power_avg": power,
                 "power_min": power, "power_max": power}
        out.append((str(asset).encode(), json.dumps(value).encode(), PLANT_B.topic, 0, 1000 + i,
                    dt.datetime(2026, 3, 24, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second + 1)))
    return out


def _lagged_batches(spark, batches):
    """Rows with lags by offset, taken one micro-batch after the other."""
    tail, got = None, {}
    for rows in batches:
        decoded = msg.decode_messages(spark.createDataFrame(rows, MESSAGE_LOG), PLANT_B)
        features = message_streams.row_features(decoded, PLANT_B, ["PRODUCING", "ALARM"])
        lagged, tail = message_streams.with_stream_lags(features, tail, PLANT_B)
        got.update({r["offset"]: r for r in lagged.collect()})
        tail = stage_table(tail, "last-readings")
    return got


def _write_chunk(spark, folder, rows, index):
    df = spark.createDataFrame(rows, MESSAGE_LOG)
    path = os.path.join(folder, f"chunk={index:03d}")
    df.coalesce(1).write.mode("overwrite").parquet(path)
    stamp = time.time() - 1000 + index
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def test_stream_lags_equal_batch_across_cuts(spark):
    readings = [(7, s, float(s), "PRODUCING" if s % 2 else "ALARM") for s in range(8)]
    readings += [(9, s, 100.0 + s, "PRODUCING") for s in range(3)]
    msgs = _messages(readings)
    got = _lagged_batches(spark, [msgs[:1], msgs[1:3], msgs[3:8], msgs[8:]])
    assert len(got) == len(msgs) and not any(r["is_late"] for r in got.values())
    batch = spark.createDataFrame([(1000 + i, a, dt.datetime(2026, 3, 24) + dt.timedelta(seconds=s), p)
                                   for i, (a, s, p, _) in enumerate(readings)],
                                  "reading_id long, asset int, ts timestamp, log_power double")
    batch = batch.withColumn("log_power", F.log1p("log_power"))
    for r in series_lags(batch, ["log_power"], (1, 2, 3)).collect():
        g = got[r["reading_id"]]
        for n in (1, 2, 3):
            want, have = r[f"log_power_lag{n}"], g[f"log_power_lag{n}"]
            assert (want is None and have is None) or math.isclose(want, have, rel_tol=1e-12), (r, n)


def test_equal_times_are_ordered_by_offset_before_partition(spark):
    msgs = _messages([(3, 10, power, "PRODUCING") for power in (1.0, 2.0, 3.0)])
    places = [(1, 50), (0, 60), (1, 70)]
    rows = [(*m[:3], partition, offset, m[5]) for m, (partition, offset) in zip(msgs, places)]
    got = _lagged_batches(spark, [rows])
    assert [got[offset]["log_power_lag1"] for offset in (50, 60, 70)] == [None, math.log1p(1.0), math.log1p(2.0)]


def test_late_row_is_flagged_and_leaves_state(spark):
    msgs = _messages([(5, 10, 1.0, "PRODUCING"), (5, 20, 2.0, "PRODUCING")])
    late = _messages([(5, 15, 9.0, "PRODUCING")])[0]
    late = (late[0], late[1], late[2], 0, 2000, late[5])
    after = _messages([(5, 30, 3.0, "PRODUCING")])[0]
    after = (after[0], after[1], after[2], 0, 2001, after[5])
    got = _lagged_batches(spark, [msgs, [late], [after]])
    assert got[2000]["is_late"] is True and got[2000]["log_power_lag1"] is None
    assert got[2001]["is_late"] is False
    assert math.isclose(got[2001]["log_power_lag1"], math.log1p(2.0))
    assert math.isclose(got[2001]["log_power_lag2"], math.log1p(1.0))


@pytest.mark.parametrize("n", [1])
def test_archive_export_round_trip(spark, n):
    root = tempfile.mkdtemp(prefix="export-test-")
    archive = os.path.join(root, "archive")
    rows = [(0, 1, dt.datetime(2026, 3, 24, 8, 15, 3, 250001), 7, None, 2.5, True),
            (0, 2, None, None, float("inf"), -1.0, False)]
    df = spark.createDataFrame(rows, "partition int, offset long, ts timestamp, asset int, x double, "
                                     "y double, is_late boolean")
    df.withColumn("batch_id", F.lit(n)).write.partitionBy("batch_id").parquet(archive)
    back = message_streams.export_archive_csv(spark, archive, os.path.join(root, "csv"))
    assert back.columns == ["partition", "offset", "ts", "asset", "x", "y", "is_late"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def pipeline(spark, small_dir):
    """The message pipeline run over the small log in files of 100 messages, with one restart."""
    fitted = {"A": load_plant(spark, small_dir, PLANT_A), "B": load_plant(spark, small_dir, PLANT_B)}
    log = spark.read.parquet(f"{small_dir}/telemetry_messages.parquet")
    order = Window.orderBy("timestamp", "topic", "partition", "offset")
    numbered = log.withColumn("chunk", ((F.row_number().over(order) - 1) / 100).cast("int"))
    root = tempfile.mkdtemp(prefix="pipeline-test-")
    folder, out, ck = (os.path.join(root, d) for d in ("in", "out", "ck"))

    def land(chunks):
        for c in chunks:
            _write_chunk(spark, folder, numbered.where(F.col("chunk") == c).drop("chunk").collect(), c)

    def run():
        stream = message_streams.read_message_folder(spark, folder, max_files_per_trigger=1)
        message_streams.start_message_pipeline(spark, stream, fitted, out, ck).query.awaitTermination()

    chunks = sorted(r[0] for r in numbered.select("chunk").distinct().collect())
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(message_streams, "SNAPSHOT_BATCHES", 3)
        land(chunks[:2])
        run()
        land(chunks[2:])
        run()
    last = spark.read.schema(MESSAGE_LOG).parquet(os.path.join(folder, f"chunk={chunks[-1]:03d}"))

    def repeat_last_batch():
        message_streams.batch_writer(out, fitted, os.path.join(ck, "last_readings"))(last, len(chunks) - 1)

    def last_readings(plant):
        return spark.read.parquet(os.path.join(ck, "last_readings", plant.topic))

    return SimpleNamespace(last_readings=last_readings, fitted=fitted, log=log, out=out, repeat_last_batch=repeat_last_batch,
                           table=lambda *names: spark.read.parquet(os.path.join(out, *names)))


def test_a_batch_stores_the_last_readings_of_its_own_assets(pipeline):
    archive = pipeline.table("archive", PLANT_B.topic)
    stored = pipeline.last_readings(PLANT_B)
    own = {(r.batch_id, r.asset) for r in archive.select("batch_id", "asset").distinct().collect()}
    found = {(r.batch_id, r.asset) for r in stored.select("batch_id", "asset").distinct().collect()}
    assert {f for f in found if f[0] % 3} == {o for o in own if o[0] % 3 and o[0] in {b for b, _ in found}}
    assert {a for b, a in found if b == 3} == {a for b, a in own if b <= 3}


def test_messages_are_scored_in_batches_of_one_partition(spark, pipeline):
    batches = pipeline.table("batches")
    total, scored, largest = batches.agg(F.sum("messages"), F.sum("scored"), F.max("messages")).first()
    predictions = pipeline.table("predictions", PLANT_A.topic).unionByName(pipeline.table("predictions", PLANT_B.topic))
    assert (total, scored) == (pipeline.log.count(), predictions.count()) and largest <= 100
    sizes = predictions.groupBy("plant", "partition", "batch").agg(F.count("*").alias("n"), F.min("offset").alias("first"),
                                                                  F.max("offset").alias("last")).collect()
    assert all(r.n <= 100 and r.first // 100 == r.last // 100 == r.batch for r in sizes)
    ranges = {(r.partition, r.batch) for r in batches.where(f"topic = '{PLANT_B.topic}'").collect()}
    assert {(r.partition, r.batch) for r in sizes if r.plant == "B"} <= ranges


def _plain_metrics(rows):
    """RMSE, MAE and R², accuracy and weighted F1 of one model's rows, straight from their definitions."""
    power = [(r.log_power, r.power_prediction) for r in rows if None not in (r.log_power, r.power_prediction)]
    state = [(r.state, r.state_prediction) for r in rows if None not in (r.state, r.state_prediction)]
    found = {}
    if power:
        errors = [a - p for a, p in power]
        mean = sum(a for a, _ in power) / len(power)
        total = sum((a - mean) ** 2 for a, _ in power)
        found |= {"rmse": math.sqrt(sum(e * e for e in errors) / len(power)), "mae": sum(map(abs, errors)) / len(power)}
        if total > 1e-9:
            found["r2"] = 1 - sum(e * e for e in errors) / total
    if state:
        found["accuracy"] = sum(a == p for a, p in state) / len(state)
        found["f1"] = sum(2 * sum(a == p == c for a, p in state) / (sum(p == c for _, p in state) + sum(a == c for a, _ in state))
                          for c, _ in state) / len(state)
    return found


def test_daily_quality_is_compared_with_training(spark, pipeline):
    rows = message_streams.read_daily_quality(spark, pipeline.out, pipeline.fitted).collect()
    assert {r.model for r in rows} == {"power_forecast_a", "product_count_a", "next_state_a", "power_forecast_b", "next_state_b"}
    assert len({(r.model, r.day) for r in rows}) == len(rows)
    for r in rows:
        assert r.metric == ("accuracy" if r.model.startswith("next") else "rmse")
        assert r.trained_value == pipeline.fitted[r.model[-1].upper()].reported[r.model, r.metric]
        assert r.worse == (r.value < r.trained_value if r.metric == "accuracy" else r.value > r.trained_value)


def test_alerts_are_the_messages_far_from_their_forecast(pipeline):
    for plant in (PLANT_A, PLANT_B):
        threshold = 3 * pipeline.fitted[plant.name].reported[f"power_forecast_{plant.name.lower()}", "rmse"]
        want = {(r.partition, r.offset) for r in pipeline.table("predictions", plant.topic).collect()
                if None not in (r.log_power, r.power_prediction) and abs(r.log_power - r.power_prediction) > threshold}
        assert {(r.partition, r.offset) for r in pipeline.table("power_alerts", plant.topic).collect()} == want


def test_a_repeated_batch_leaves_every_table_as_it_was(pipeline):
    tables = [("archive", PLANT_B.topic), ("archive", PLANT_A.topic), ("predictions", PLANT_B.topic), ("batches",),
              ("quality_parts", PLANT_B.topic), ("power_alerts", PLANT_A.topic)]
    before = [sorted(map(str, pipeline.table(*t).collect())) for t in tables]
    pipeline.repeat_last_batch()
    assert [sorted(map(str, pipeline.table(*t).collect())) for t in tables] == before
