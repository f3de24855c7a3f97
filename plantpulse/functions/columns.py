"""Scalar column functions shared by batch and streaming jobs.

All of them are compositions of built-in functions: they run inside
whole-stage codegen and work on streaming frames too. None depends on the
session time zone; calendar parts and unix seconds are computed in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted reading-time text: date, 'T' or space, time with an optional
# fraction of up to six digits, then an optional 'Z' or +hh:mm / -hh:mm offset.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so that sums, means and maxima skip sensor faults."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def log1p_column(col: Column | str) -> Column:
    """ln(1 + x) for x > -1; null for null, NaN or x <= -1."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > -1, F.log1p(c))


def unix_seconds_floor(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(1_000_000)).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """Date of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(unix_seconds_floor(ts) / F.lit(86_400)).cast("int"))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, day of month and hour of an instant, in UTC."""
    secs, day = unix_seconds_floor(ts), utc_day(ts)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": F.floor(F.pmod(secs, F.lit(86_400)) / F.lit(3600)).cast("int"),
    }


def parse_instant(text: Column | str) -> Column:
    """Parse reading-time text into an instant; null for any other text.

    Text without an offset is UTC. 'Z' or an explicit offset names the instant,
    so 09:15+01:00 equals 08:15 UTC. The result does not depend on the session
    time zone: a missing offset is made explicit before the cast.
    """
    c = F.col(text) if isinstance(text, str) else text
    has_zone = c.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    explicit = F.when(has_zone, c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(INSTANT_PATTERN), explicit.try_cast("timestamp"))


def normalize_label(col: Column | str) -> Column:
    """State labels compare trimmed and upper-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def compute_once(df: DataFrame) -> DataFrame:
    """Re-emit each row through a one-element generator.

    A filter on computed columns is normally pushed below the projection that
    computes them, with each column replaced by its full expression, so a
    costly parse can run once in the filter and again in the projection.
    Filters cannot move below a generator, so after this the computed columns
    are evaluated once per row and then filtered. Works on streaming frames.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
