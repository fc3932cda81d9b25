"""Column expressions used across jobs. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from tickline.functions.columns import (
    TIME_PATTERN,
    body_struct,
    clean_code,
    computed_once,
    conform_ticks,
    csv_decimal,
    event_ts,
    exact_decimal,
    exact_long,
    is_valid_body,
    session_date,
    snapshot_name,
    snapshot_ts_from_path,
    valid_time,
)

__all__ = [
    "TIME_PATTERN",
    "body_struct",
    "clean_code",
    "computed_once",
    "conform_ticks",
    "csv_decimal",
    "event_ts",
    "exact_decimal",
    "exact_long",
    "is_valid_body",
    "session_date",
    "snapshot_name",
    "snapshot_ts_from_path",
    "valid_time",
]
