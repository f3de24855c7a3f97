"""Message decoding against a brute-force Python decoder, plus round trip laws."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import duckdb
import pytest
from plantpulse.schemas import PLANT_B
from plantpulse.sources import messages as msg

TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
INT_FIELDS = {"asset", "status", "alarm"}


def _instant(text):
    if not isinstance(text, str) or not TS_RE.match(text):
        return None
    t = text.replace("Z", "+00:00")
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return round(v.timestamp(), 6)


def _decode(value: bytes):
    if not value:
        return None, "empty"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, "utf8"
    try:
        doc = json.loads(text)
    except ValueError:
        return None, "json"
    if not isinstance(doc, dict):
        return None, "object"
    return doc, None


def _typed(doc, field):
    v = doc.get(field.name)
    if field.name == "ts":
        return _instant(v)
    is_num = isinstance(v, (int, float)) and not isinstance(v, bool)
    if field.dataType.typeName() == "double":
        return round(float(v), 6) if is_num else None
    if field.dataType.typeName() == "integer":
        return int(v) if is_num and float(v).is_integer() and abs(v) < 2 ** 31 else None
    return v if isinstance(v, str) else None


def _messages(mid_dir):
    return duckdb.connect().execute(
        f"SELECT topic, partition, \"offset\", value FROM read_parquet('{mid_dir}/telemetry_messages.parquet')"
    ).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return round(v.replace(tzinfo=dt.timezone.utc).timestamp(), 6)
    return v


def test_offsets_and_forms(spark):
    # Made-up reading times in every accepted form, plus text that must not parse.
    rows = [("2026-03-24T09:15:03+01:00",), ("2026-03-24 08:15:03",), ("2026-03-24T08:15:03.250000Z",),
            ("2026-03-24T03:15:03-05:00",), ("n/a",), ("2026-03-24",), ("2026-02-30 08:15:03",)]
    from plantpulse.functions.columns import parse_instant
    out = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_instant("t")).collect()]
    assert _norm(out[0]) == _norm(out[1]) == _norm(out[3])
    assert _norm(out[2]) == _norm(out[1]) + 0.25
    assert out[4] is None and out[5] is None and out[6] is None


def test_strict_json_and_times(spark):
    """Made-up values: text after the object, repeated keys, and times with outer spaces."""
    values = ['{"asset":1} xyz', '{"asset":1},{"asset":2}', '{"asset":1},null', '{"asset":1,"asset":2}', ' {"asset":3} \n',
              '{"asset":4,"ts":" 2026-03-24 08:15:03"}', '[{"asset":5}]', '{"asset":6}]', '{"asset":7},']
    log = spark.createDataFrame([(None, v.encode(), PLANT_B.topic, 0, i, dt.datetime(2026, 3, 24)) for i, v in enumerate(values)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    decoded = {r.offset: (r.asset, r.ts) for r in msg.decode_messages(log, PLANT_B).collect()}
    assert decoded == {3: (2, None), 4: (3, None), 5: (4, None)}
    assert {r.offset for r in msg.quarantine_messages(log).collect()} == {0, 1, 2, 6, 7, 8}
