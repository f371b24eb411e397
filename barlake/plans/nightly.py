"""The nightly run: newly landed vendor bars taken through the raw, clean and feature tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.config import CLEAN_COLUMNS
from barlake.functions.columns import timestamp_literal
from barlake.operators import features, quality
from barlake.operators.history import BAR_VALUES
from barlake.operators.versions import KEY
from barlake.plans import jobs
from barlake.session import saved
from barlake.sources.tables import Lakehouse
from barlake.streaming.refine import refresh_affected_features

#: Watched symbols for which a nightly run found nothing.
SILENT_TABLE = "bronze.nothing_landed"


def greatest_of(valid: DataFrame) -> DataFrame:
    """One row per bar of a batch: where a feed disagrees with itself, the greatest close counts, then the other values."""
    order = F.struct("close", "adj_close", "volume", "open", "high", "low")
    return valid.groupBy(*KEY).agg(F.max_by(F.struct(*[c for c in CLEAN_COLUMNS if c not in KEY]), order).alias("v")).select(*KEY, "v.*")


def changed_bars(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Bars that merging ``batch`` into ``stored`` adds or gives other values, with the close before."""
    old = stored.select(*KEY, F.struct(*BAR_VALUES).alias("old"), F.col("ingestion_ts").alias("old_ts"))
    new = F.struct(*BAR_VALUES)
    revised = (F.col("ingestion_ts") >= F.col("old_ts")) & ~F.col("old").eqNullSafe(new)
    return batch.join(old, list(KEY), "left").filter(F.col("old").isNull() | revised).select(
        *KEY, F.when(F.col("old").isNull(), "new").otherwise("revised").alias("change"), F.col("old.close").alias("old_close"))


def run_nightly(lake: Lakehouse, feed: DataFrame, watchlist: DataFrame, run_time: dt.datetime,
                held: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Append the next batch of ``feed`` to the raw table and bring all later tables up to date.

    Returns the clean bars that were added or changed, with their features, and
    the active watched symbols for which nothing landed.  Symbols without new
    bars keep their rows in every table.  ``held`` are raw bars kept outside the
    lakehouse.

    The clean table is fed from what the raw table holds of this run, not from
    the feed: a run that stopped midway and starts again at the same
    ``run_time`` also takes in what its first attempt appended.
    """
    stored = lake.read_or_empty(jobs.RAW_TABLE, schemas.RAW)
    jobs.run_ingest(lake, feed, watchlist, run_time, held=stored if held is None else stored.unionByName(held.select(*stored.columns)),
                    fail_when_empty=False)
    stamp = timestamp_literal(run_time)
    day = run_time.astimezone(dt.timezone.utc).date() if run_time.tzinfo else run_time.date()
    landed = lake.read(jobs.RAW_TABLE, schemas.RAW).filter((F.col("ingestion_date") == F.lit(day)) & (F.col("ingestion_ts") == stamp))
    classified = quality.classified_bars(landed)
    batch = saved(greatest_of(quality.valid_rows(classified)), "batch")
    jobs.record_rejects(lake, classified)
    symbols = saved(batch.select("symbol").distinct(), "symbols")

    stored = jobs.read_clean(lake)
    changes = saved(changed_bars(stored, batch), "changes")
    jobs.upsert_clean(lake, batch, stored)
    clean = jobs.read_clean(lake)
    refresh_affected_features(lake, batch, clean)
    monthly = features.monthly_bars(clean.join(symbols, "symbol", "left_semi"))
    jobs.replace_symbols(lake, jobs.MONTHLY_TABLE, monthly, monthly.schema, symbols)

    daily = lake.read_or_empty(jobs.DAILY_TABLE, schemas.DAILY)
    report = changes.join(daily, list(KEY)).select(*KEY, "change", "old_close", "close", "volume", "daily_return_pct", "sma_20")
    silent = (watchlist.filter("is_active").select("symbol").distinct()
              .join(landed.select(F.col("source_symbol").alias("symbol")), "symbol", "left_anti"))
    return saved(report, "changed-bars"), saved(silent, "silent-symbols")
