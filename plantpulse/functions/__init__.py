"""Column expressions: built-in Spark SQL functions only, so they stay in codegen."""

from plantpulse.functions.columns import (
    calendar_parts,
    log1p_column,
    nan_to_null,
    normalize_label,
    parse_instant,
    unix_seconds_floor,
)

__all__ = [
    "calendar_parts",
    "log1p_column",
    "nan_to_null",
    "normalize_label",
    "parse_instant",
    "unix_seconds_floor",
]
