"""Choosing the newest version of each bar and merging versions into a table.

Bars are re-fetched by overlapping ingest runs, so the raw table holds many
versions of one ``(symbol, date)``.  The newest version wins: latest
``ingestion_ts`` with missing stamps last, then the greatest run id, then
the row values (rows of one run that tie are normally identical copies).

The choice is an aggregate (``max`` of an ordering struct that holds all the
bar's values), not a window: Spark combines it map-side before the shuffle, so a heavily polled
symbol whose bars have hundreds of versions still sends one row per bar and
task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.config import CLEAN_COLUMNS

KEY = ("symbol", "date")


# Values that break any remaining tie between versions of one run, so the
# choice never depends on row order (copies of one run are identical).
TIE_BREAK = ("close", "open", "high", "low", "adj_close", "volume", "source_system", "source_interval",
             "ingestion_date")


def newest_first_order() -> Column:
    """Ordering struct whose maximum is the newest version of a bar."""
    return F.struct(
        F.col("ingestion_ts").isNotNull().alias("has_ts"),
        F.col("ingestion_ts").alias("ts"),
        F.col("ingestion_run_id").alias("run"),
        *[F.col(c).alias(f"v_{c}") for c in TIE_BREAK],
    )


def oldest_first_order() -> Column:
    """Ordering struct whose minimum is the first version of a bar."""
    return F.struct(
        F.col("ingestion_ts").isNull().alias("no_ts"),
        F.col("ingestion_ts").alias("ts"),
        F.col("ingestion_run_id").alias("run"),
        *[F.col(c).alias(f"v_{c}") for c in TIE_BREAK],
    )


def _payload(columns: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def _unpacked(newest: DataFrame) -> DataFrame:
    held = {"ingestion_ts": "ts", "ingestion_run_id": "run"} | {c: f"v_{c}" for c in TIE_BREAK}
    return newest.select(*KEY, *[F.col(f"v.{held[c]}").alias(c) for c in CLEAN_COLUMNS if c not in KEY])


def latest_versions(valid: DataFrame) -> DataFrame:
    """One row per ``(symbol, date)``: its newest valid version."""
    return _unpacked(valid.groupBy(*KEY).agg(F.max(newest_first_order()).alias("v")))


def counted_versions(classified: DataFrame) -> DataFrame:
    """Per ``(symbol, date)`` of a batch: its newest valid version ``v``, if any, its rows and valid rows.

    One pass over the batch serves both its merge and its counts.
    """
    valid = F.col("is_valid")
    return classified.groupBy(*KEY).agg(
        F.max(F.when(valid, newest_first_order())).alias("v"), F.count(F.lit(1)).alias("total"), F.count_if(valid).alias("valid"))


def newest_of(counted: DataFrame) -> DataFrame:
    """The newest valid versions in ``counted_versions`` output."""
    return _unpacked(counted.filter("v is not null"))


def upsert_versions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Newest-wins merge of ``source`` bars into ``target`` on (symbol, date).

    A key in both keeps the source row when its ``ingestion_ts`` is at least
    the target's; a missing stamp on either side keeps the target row.  Keys
    on one side only keep that side; nothing is deleted.  Both sides must be
    unique on the key.  Matches are detected from the row structs, never
    from a nullable column.
    """
    value_cols = tuple(c for c in CLEAN_COLUMNS if c not in KEY)
    t = target.select(*KEY, _payload(value_cols).alias("t"))
    s = source.select(*KEY, _payload(value_cols).alias("s"))
    take_source = F.col("t").isNull() | (
        F.col("s").isNotNull() & (F.col("s.ingestion_ts") >= F.col("t.ingestion_ts"))
    )
    merged = t.join(s, list(KEY), "full_outer").select(
        *KEY, F.when(take_source, F.col("s")).otherwise(F.col("t")).alias("v")
    )
    return merged.select(*KEY, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def taken_versions(target: DataFrame, source: DataFrame) -> DataFrame:
    """The rows of ``source`` by which ``upsert_versions`` adds to ``target`` or changes it."""
    values = [c for c in CLEAN_COLUMNS if c not in KEY]
    held = target.select(*KEY, _payload(values).alias("_t"))
    newer = (F.col("ingestion_ts") >= F.col("_t.ingestion_ts")) & ~F.col("_t").eqNullSafe(_payload(values))
    return source.join(held, list(KEY), "left").filter(F.col("_t").isNull() | newer).select(*CLEAN_COLUMNS)


def merge_newest(target: DataFrame, source: DataFrame) -> DataFrame:
    """Order-independent merge: per key, the newest of all versions on either side.

    Unlike ``upsert_versions`` a missing stamp never blocks a stamped
    version, and equal stamps go to the greatest run id, so merging batches
    in any order and grouping gives the same table.
    """
    return latest_versions(target.select(*CLEAN_COLUMNS).unionByName(source.select(*CLEAN_COLUMNS)))


def revision_counts(valid: DataFrame) -> DataFrame:
    """Per clean bar: versions fetched, distinct closes, first and final close.

    Two aggregation stages, both combined map-side: first per (bar, close)
    (which also makes the closes distinct), then per bar.  This avoids the
    row expansion Spark uses for a distinct count next to other aggregates.
    """
    per_close = valid.groupBy(*KEY, "close").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(oldest_first_order()).alias("first_key"),
        F.max(newest_first_order()).alias("last_key"),
    )
    return per_close.groupBy(*KEY).agg(
        F.sum("n").alias("versions"),
        F.count("close").alias("distinct_closes"),
        F.min_by("close", "first_key").alias("first_close"),
        F.max_by("close", "last_key").alias("final_close"),
    )


def late_revisions(clean: DataFrame, window_days: int = 7) -> DataFrame:
    """Clean bars whose winning version landed more than ``window_days`` after the bar."""
    lag = F.datediff("ingestion_date", "date")
    return clean.filter(lag > window_days).select(
        "symbol", "date", "ingestion_date", lag.cast("int").alias("lag_days")
    )
