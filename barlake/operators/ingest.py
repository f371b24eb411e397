"""Incremental ingest of landed vendor bars into the raw bar table.

Each symbol is fetched from 7 calendar days before its own newest ingested
bar (its *mark*), so late revisions inside that window are picked up; a
symbol that was never ingested loads its whole history from the floor date.
Symbols compare exactly: a run asked for ``"abc "`` is not ``ABC``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.config import (
    DEFAULT_SOURCE_INTERVAL,
    DEFAULT_SOURCE_SYSTEM,
    FIRST_LOAD_FLOOR,
    RAW_COLUMNS,
    REFETCH_LOOKBACK_DAYS,
)
from barlake.functions.columns import normalized_name, run_uuid, timestamp_literal, utc_day
from barlake.session import checked_broadcast

# Per-symbol tables (marks, watchlist) are broadcast to the feed only below
# this many rows; one row per symbol keeps them far under it for any real
# universe, and a hot symbol's feed rows then never meet in one task.
MAX_BROADCAST_SYMBOLS = 2_000_000


def normalize_columns(feed: DataFrame) -> DataFrame:
    """Rename landed columns to the raw table's names.

    A two-level header keeps its first level; names are trimmed,
    lower-cased and have spaces turned into underscores; ``symbol`` becomes
    ``source_symbol``.  Values are untouched.
    """
    names = []
    for c in feed.columns:
        n = normalized_name(c)
        names.append("source_symbol" if n == "symbol" else n)
    return feed.toDF(*names)


def price_watermark(raw: DataFrame, lookback_days: int = REFETCH_LOOKBACK_DAYS) -> DataFrame:
    """Newest ingested bar day per exact ``source_symbol`` and the next fetch start."""
    return (
        raw.groupBy("source_symbol")
        .agg(F.max(utc_day("date")).alias("last_bar_date"))
        .withColumn("fetch_start", F.date_sub("last_bar_date", lookback_days))
    )


def incremental_slice(
    feed: DataFrame,
    marks: DataFrame,
    lookback_days: int = REFETCH_LOOKBACK_DAYS,
    floor: dt.date = FIRST_LOAD_FLOOR,
) -> DataFrame:
    """Feed rows on or after each symbol's fetch start, or the floor for new symbols.

    ``feed`` carries ``symbol``; ``marks`` is ``price_watermark`` output,
    one row per symbol ever ingested, broadcast after a bounded size check.
    """
    m = checked_broadcast(
        marks.select(F.col("source_symbol").alias("_sym"), F.col("last_bar_date").alias("_mark")),
        MAX_BROADCAST_SYMBOLS,
    )
    start = F.coalesce(F.date_sub("_mark", lookback_days), F.lit(floor))
    return (
        feed.filter(F.col("symbol").isNotNull())
        .join(m, F.col("symbol") == F.col("_sym"), "left")
        .filter(utc_day("date") >= start)
        .select(*feed.columns)
    )


def stamp_lineage(
    normalized: DataFrame,
    run_time: dt.datetime,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    source_interval: str = DEFAULT_SOURCE_INTERVAL,
) -> DataFrame:
    """Add the lineage columns of one ingest batch.

    ``ingestion_run_id`` is one id per ``source_symbol`` (NULL symbols share
    one), derived from the run time and the symbol, so a retried batch keeps
    its ids.
    """
    ts = timestamp_literal(run_time)
    return normalized.select(
        *normalized.columns,
        F.lit(source_system).alias("source_system"),
        F.lit(source_interval).alias("source_interval"),
        run_uuid(F.lit("ingest"), F.lit(run_time.isoformat()), F.col("source_symbol")).alias(
            "ingestion_run_id"
        ),
        ts.alias("ingestion_ts"),
        utc_day(ts).alias("ingestion_date"),
    )


def active_symbols(watchlist: DataFrame) -> DataFrame:
    active = watchlist.filter(F.col("is_active")).select(F.col("symbol").alias("_sym")).distinct()
    return checked_broadcast(active, MAX_BROADCAST_SYMBOLS)


def ingest_batch(
    feed: DataFrame,
    raw: DataFrame,
    watchlist: DataFrame,
    run_time: dt.datetime,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    source_interval: str = DEFAULT_SOURCE_INTERVAL,
    only_new: bool = False,
) -> DataFrame:
    """The raw rows one ingest run appends, in raw table column order.

    Active watchlist symbols only; each from its own mark minus the lookback,
    or the floor date when never ingested.  With ``only_new`` the batch is
    the first load of symbols that have no raw rows yet.
    """
    marks = price_watermark(raw)
    feed_rows = feed.join(active_symbols(watchlist), F.col("symbol") == F.col("_sym"), "left_semi")
    if only_new:
        feed_rows = feed_rows.join(
            checked_broadcast(marks.select(F.col("source_symbol").alias("_sym")), MAX_BROADCAST_SYMBOLS),
            F.col("symbol") == F.col("_sym"),
            "left_anti",
        )
    sliced = incremental_slice(feed_rows, marks)
    stamped = stamp_lineage(normalize_columns(sliced), run_time, source_system, source_interval)
    return stamped.select(*RAW_COLUMNS)
