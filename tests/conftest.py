"""Shared fixtures: one local Spark session and DuckDB comparison helpers."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("plant_a_readings", "plant_b_readings", "telemetry_messages", "plant_b_landing")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="plantpulse-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("plantpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    from plantpulse.session import ship_packages
    ship_packages(session, "plantpulse")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dirs(request) -> str:
    """The mid-size tables, and a small copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        if v.tzinfo is None:
            import datetime as _dt
            v = v.replace(tzinfo=_dt.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in duck(data_dir).execute(sql).fetchall()]


def _key(row):
    def part(x):
        if isinstance(x, float):
            x = round(x, 4)
        elif isinstance(x, tuple):
            x = tuple(round(y, 4) if isinstance(y, float) else y for y in x)
        return (x is None, str(type(x)), x if x is not None else 0)
    return tuple(part(x) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    got = rows_of(df)
    want = sql_rows(data_dir, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)
