"""Schemas and per-plant configuration.

A plant is configuration only: the columns of its export, its message topic,
the columns it lags and the state column its models predict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TIME_COLUMNS = ("alarm_time", "loading_time", "tooling_time", "maintenance_time", "support_time")
CALENDAR_COLUMNS = ("year", "month", "day", "hour")

PLANT_A_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("asset", T.IntegerType()),
    T.StructField("items", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("status_time", T.DoubleType()),
    T.StructField("power_avg", T.DoubleType()),
    T.StructField("cycle_time", T.DoubleType()),
    T.StructField("alarm", T.IntegerType()),
])

PLANT_B_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("asset", T.IntegerType()),
    T.StructField("status", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in TIME_COLUMNS],
    T.StructField("power_avg", T.DoubleType()),
    T.StructField("power_min", T.DoubleType()),
    T.StructField("power_max", T.DoubleType()),
])

# Columns of a message log as a Kafka source delivers them.
MESSAGE_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Raw lines of landed CSV files.
LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Column order of plant B's CSV drops, as written in their header.
LANDING_HEADER = ("ts,asset,status,alarm_time,loading_time,tooling_time,"
                  "maintenance_time,support_time,power_avg,power_min,power_max")


@dataclass(frozen=True)
class Plant:
    """What differs between the plants."""

    name: str
    topic: str
    readings: T.StructType
    # Lagged columns and whether each is an integer column (filled with a truncated mean).
    lag_targets: tuple[tuple[str, bool], ...]
    state_column: str
    peak_column: str

    @property
    def message_fields(self) -> tuple[T.StructField, ...]:
        """Fields of a published JSON reading: every column from ``ts`` on."""
        return tuple(f for f in self.readings.fields if f.name != "reading_id")

    @property
    def double_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.readings.fields if isinstance(f.dataType, T.DoubleType))


PLANT_A = Plant(
    name="A",
    topic="plant_a.telemetry",
    readings=PLANT_A_READINGS,
    lag_targets=(("log_power", False), ("items", False), ("status", True)),
    state_column="status",
    peak_column="power_avg",
)

PLANT_B = Plant(
    name="B",
    topic="plant_b.telemetry",
    readings=PLANT_B_READINGS,
    lag_targets=(("log_power", False), ("status_index", False)),
    state_column="status_index",
    peak_column="power_max",
)

PLANTS = {"A": PLANT_A, "B": PLANT_B}
LAG_OFFSETS = (1, 2, 3)
