"""Column expressions shared by the operators (all JVM-side built-ins)."""

from barlake.functions.columns import (
    first_level_name,
    floor_prediction,
    month_start_utc,
    nan_to_null,
    normalized_name,
    pct_change,
    run_uuid,
    utc_day,
    utc_midnight,
)

__all__ = [
    "first_level_name",
    "floor_prediction",
    "month_start_utc",
    "nan_to_null",
    "normalized_name",
    "pct_change",
    "run_uuid",
    "utc_day",
    "utc_midnight",
]
