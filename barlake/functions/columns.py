"""Scalar column expressions.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation.  Calendar helpers work on
instants and never depend on the session time zone: a bar stamped
``2024-01-02 05:00 UTC`` belongs to 2024-01-02 whatever the session says.
"""

from __future__ import annotations

import ast
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """Calendar day (UTC) of an instant, as a DATE."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """00:00 UTC of a DATE, as a TIMESTAMP instant."""
    c = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(c).cast("long") * F.lit(86_400))


def month_start_utc(day: Column | str) -> Column:
    """First day of the month of a DATE, at 00:00 UTC."""
    c = F.col(day) if isinstance(day, str) else day
    return utc_midnight(F.trunc(c, "month"))


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN read as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def pct_change(value: Column, base: Column) -> Column:
    """``(value / base - 1) * 100``; NULL when ``base`` is 0 or missing."""
    return (F.try_divide(value, base) - F.lit(1.0)) * F.lit(100.0)


def floor_prediction(pred: Column, floor: float) -> Column:
    """Raise predictions below ``floor`` to ``floor``; NULL stays NULL."""
    return F.when(pred < F.lit(floor), F.lit(floor)).otherwise(pred)


def run_uuid(*parts: Column) -> Column:
    """Deterministic uuid-shaped id from the given parts.

    Ids are derived from the run's inputs (run time, symbol, purpose) rather
    than drawn at random, so a rerun of the same batch gets the same id and
    downstream de-duplication by run id stays exact.
    """
    h = F.sha2(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def timestamp_literal(value: dt.datetime) -> Column:
    """An instant literal that does not depend on the session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def first_level_name(name) -> str:
    """First level of a column header given as a tuple or its text form."""
    if isinstance(name, tuple):
        return str(name[0]) if name else ""
    text = str(name)
    stripped = text.strip()
    if stripped.startswith("(") and stripped.endswith(")"):
        try:
            parsed = ast.literal_eval(stripped)
        except (ValueError, SyntaxError):
            return text
        if isinstance(parsed, tuple) and parsed:
            return str(parsed[0])
    return text


def normalized_name(name) -> str:
    """Feed header -> raw table name: first level, trimmed, lower, ``_`` for spaces."""
    return first_level_name(name).strip().lower().replace(" ", "_")
