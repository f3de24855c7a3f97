"""Landed CSV parsing against a brute-force parser built on Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re

import duckdb

from plantpulse.plans import landing as jobs
from plantpulse.schemas import LANDING_HEADER

INT = re.compile(r"^[+-]?\d+$")
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$")


def _parse(line: str):
    """('skip' | 'bad' | typed tuple) for one line, by the rules of the landing format."""
    text = line[:-1] if line.endswith("\r") else line
    if text.strip() == "" or text == LANDING_HEADER:
        return "skip"
    if text.startswith("#"):
        return "bad"
    fields = next(csv.reader([text], skipinitialspace=False))
    if len(fields) != 11:
        return "bad"
    vals = []
    for f in fields:
        f = f.strip()
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1]
        vals.append(f or None)
    ts, asset, status, *rest = vals
    times, powers = rest[:5], rest[5:]
    if ts is not None:
        if not TS.match(ts):
            return "bad"
        try:
            ts = round(dt.datetime.fromisoformat(ts.replace("T", " ")).replace(
                tzinfo=dt.timezone.utc).timestamp(), 6)
        except ValueError:
            return "bad"
    ints = []
    for v in [asset, *times]:
        if v is not None and not INT.match(v):
            return "bad"
        ints.append(int(v) if v is not None else None)
    decs = []
    for v in powers:
        if v is not None and not DEC.match(v):
            return "bad"
        decs.append(round(float(v), 6) if v is not None else None)
    return (ts, ints[0], status, *ints[1:], *decs)


def _lines(mid_dir):
    return duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{mid_dir}/plant_b_landing.parquet')").fetchall()


def test_rows_and_quarantine_match_brute_force(spark, mid_dir):
    want_rows, want_bad, skipped = {}, set(), 0
    for f, n, line in _lines(mid_dir):
        p = _parse(line)
        if p == "skip":
            skipped += 1
        elif p == "bad":
            want_bad.add((f, n))
        else:
            want_rows[(f, n)] = p
    got_rows = {}
    for r in jobs.landing_csv_rows(spark, mid_dir).collect():
        ts = r["ts"]
        ts = round(ts.replace(tzinfo=dt.timezone.utc).timestamp(), 6) if ts else None
        vals = [ts, *[r[c] for c in ("asset", "status", "alarm_time", "loading_time", "tooling_time",
                                      "maintenance_time", "support_time")],
                *[round(r[c], 6) if r[c] is not None else None for c in ("power_avg", "power_min", "power_max")]]
        got_rows[(r["file_name"], r["line_no"])] = tuple(vals)
    bad = jobs.landing_csv_quarantine(spark, mid_dir).collect()
    got_bad = {(r["file_name"], r["line_no"]) for r in bad}
    assert got_rows == want_rows
    assert got_bad == want_bad
    assert len(got_rows) + len(got_bad) + skipped == len(_lines(mid_dir))


def test_quarantine_keeps_line_verbatim(spark, mid_dir):
    lines = {(f, n): line for f, n, line in _lines(mid_dir)}
    for r in jobs.landing_csv_quarantine(spark, mid_dir).collect():
        assert r["line"] == lines[(r["file_name"], r["line_no"])]
        assert r["reason"]


def test_hand_cases(spark):
    # Made-up landing lines covering each rule.
    lines = [
        ("f.csv", 1, LANDING_HEADER + "\r"),
        ("f.csv", 2, "2026-03-02 00:11:02,200012,PRODUCING,0,0,0,0,9,17.38,12.71,27.81"),
        ("f.csv", 3, ' 2026-03-02T00:11:03 , 4729 , "SETUP, manual" ,1,2,3,4,5, 1.5 ,,2'),
        ("f.csv", 4, "2026-03-02 00:11:02,200012,PRODUCING,0,12.0,0,0,9,17.38,12.71,27.81"),
        ("f.csv", 5, ""),
        ("f.csv", 6, "#junk,with,commas"),
        ("f.csv", 7, "2026-03-02 00:11:02,,ALARM,0,0,0,0,9,n/a,12.71,27.81"),
        ("f.csv", 8, ",,,,,,,,,,"),
        ("f.csv", 9, LANDING_HEADER),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    from plantpulse.sources.landing import landing_quarantine, landing_rows
    rows = {r["line_no"]: r for r in landing_rows(df).collect()}
    bad = {r["line_no"] for r in landing_quarantine(df).collect()}
    assert set(rows) == {2, 3, 8}
    assert bad == {4, 6, 7}
    assert rows[3]["status"] == "SETUP, manual" and rows[3]["asset"] == 4729 and rows[3]["power_min"] is None
    assert rows[8]["ts"] is None and rows[8]["asset"] is None


def test_csv_export_round_trip(spark, mid_dir):
    import tempfile

    from plantpulse.schemas import PLANT_B
    from plantpulse.sources.readings import CSV_TS_FORMAT, read_csv_export, read_export, write_csv_export
    src = read_export(spark, f"{mid_dir}/plant_b_readings.parquet", PLANT_B)
    path = tempfile.mkdtemp(prefix="csv-export-") + "/plant_b"
    write_csv_export(src, path)
    back = read_csv_export(spark, path, PLANT_B, CSV_TS_FORMAT)
    assert back.schema == PLANT_B.readings
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_ranked_kpis_shown_through_a_named_stream(spark, mid_dir):
    import os
    import tempfile

    from plantpulse.operators import kpis
    from plantpulse.streaming.landing import show_stream
    root = tempfile.mkdtemp(prefix="show-")
    src = spark.read.parquet(f"{mid_dir}/plant_b_readings.parquet")
    src.write.parquet(os.path.join(root, "in"))
    stream = spark.readStream.schema(src.schema).parquet(os.path.join(root, "in"))
    ranked = kpis.rank_assets(kpis.avg_power_by_asset(stream))
    q = show_stream(ranked, "ranked_power_test", "complete", "memory", os.path.join(root, "ck"), True)
    q.awaitTermination()
    shown = spark.table("ranked_power_test").collect()
    assert len(shown) == src.where("asset IS NOT NULL").select("asset").distinct().count()


def test_a_large_file_is_numbered_by_several_tasks(spark):
    import os
    import tempfile

    from plantpulse.sources.landing import read_landing_folder
    folder = tempfile.mkdtemp(prefix="landing-large-")
    files = {"2026/a.csv": [f"line {i}" + "x" * (i % 90) + "\r" * (i % 3 == 0) for i in range(4000)] + ["", "é", ""],
             "b.csv": ["one", "", "three"], "c.csv": []}
    for name, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "wb") as file:
            file.write("".join(line + "\n" for line in lines).encode())
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        assert spark.read.text(folder, recursiveFileLookup=True).rdd.getNumPartitions() > 5
        got = {(r.file_name, r.line_no): r.line for r in read_landing_folder(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert got == {(name, i): line for name, lines in files.items() for i, line in enumerate(lines, 1)}


def test_quarantine_is_found_by_name(spark, mid_dir, small_dir):
    from plantpulse.plans.landing import landing_csv_quarantine
    from plantpulse.session import kept_table
    landing_csv_quarantine(spark, small_dir)
    newest = landing_csv_quarantine(spark, mid_dir)
    assert sorted(kept_table(spark, "landing_quarantine").collect()) == sorted(newest.collect())


def test_lines_of_a_streamed_file_do_not_carry_its_text(spark, tmp_path):
    from plantpulse.sources.landing import read_landing_folder
    lines = read_landing_folder(spark, str(tmp_path), stream=True)
    above, below = lines._jdf.queryExecution().analyzed().toString().split("Generate ", 1)
    assert "split(" not in above and "split(" in below


def test_ranked_table_is_written_in_stretches(spark, tmp_path):
    from plantpulse.streaming.landing import _kpi_writer
    groups = spark.range(1000).selectExpr("int(id) AS asset", "double(id * 7 % 500) AS power_sum", "1L AS power_n",
                                          "1.0D AS power_peak")
    _kpi_writer(str(tmp_path))(groups, 0)
    files = sorted((tmp_path / "power_by_asset").glob("part-*.parquet"))
    assert len(files) > 1
    rows = [(r.asset, r.average_power) for f in files for r in spark.read.parquet(str(f)).collect()]
    assert rows == sorted(((i, float(i * 7 % 500)) for i in range(1000)), key=lambda r: (-r[1], r[0]))
