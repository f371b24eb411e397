"""Refining raw bars as an unbounded stream of ingest batches.

Raw bars arrive as files; each micro-batch is conformed, validated and
merged into the clean table with the same newest-wins rule as the batch
job.  The rule is order independent (latest ``ingestion_ts``, missing stamps
last, then greatest run id), so any arrival order or batching gives the
same table.  ``foreachBatch`` may re-run a micro-batch after a failure, so
every write is idempotent per batch: the clean merge of the same rows is a
no-op, and a batch's rejects land in their own ``batch_id`` partition,
replaced rather than appended when the batch is replayed.  Progress is
checkpointed under the shared checkpoint folder, so a restart neither
loses nor repeats batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.config import CLEAN_COLUMNS
from barlake.functions.columns import utc_day
from barlake.operators import features, quality, versions
from barlake.plans import jobs
from barlake.session import saved
from barlake.sources.tables import Lakehouse, table_stream

STREAM_REJECTS_TABLE = "silver.stream_rejects"
WATERMARK_TABLE = "bronze.ingest_marks"

#: Bars after a changed one whose features it may change: the longest average has 50.
FEATURE_REACH = 50


def raw_stream(spark: SparkSession, path: str, files_per_batch: int = 1_000) -> DataFrame:
    """Raw bars as a stream of the Parquet files at ``path``."""
    return table_stream(spark, path, schemas.RAW, files_per_batch)


def _merge_batch(lake: Lakehouse, batch: DataFrame, batch_id: int) -> DataFrame:
    """Merge one micro-batch into the clean table; return the batch's new versions."""
    classified = quality.classified_bars(batch).cache()
    source = versions.latest_versions(quality.valid_rows(classified)).cache()
    merged, first = source.select(*CLEAN_COLUMNS), not lake.exists(jobs.CLEAN_TABLE)
    if not first:
        target = jobs.read_clean(lake).join(source.select("symbol").distinct(), "symbol", "left_semi")
        merged = versions.merge_newest(target, source).select(*CLEAN_COLUMNS)
    lake.replace(merged, jobs.CLEAN_TABLE, partition_by=("symbol",), one_file_per_partition=True, settled=first)
    rejects = quality.reject_rows(classified).withColumn("batch_id", F.lit(batch_id))
    lake.replace(rejects, STREAM_REJECTS_TABLE, partition_by=("batch_id",))
    classified.unpersist()
    return source


def refine_stream(lake: Lakehouse, stream: DataFrame, checkpoint: str, gold: bool = False):
    """Start the streaming refine (and optionally the gold upkeep) until the input is drained."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        source = _merge_batch(lake, batch, batch_id)
        if gold:
            refresh_affected_features(lake, source)
        source.unpersist()

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def refresh_affected_features(lake: Lakehouse, changed: DataFrame, clean: DataFrame | None = None) -> None:
    """Recompute the daily features that ``changed`` bars (symbol, date) can affect.

    These are the changed bars' own and those of the 50 bars after each.  They
    are computed from the 50 bars before, not from the symbol's whole history,
    and only the years they lie in are rewritten.  ``clean`` is the clean
    table, if the caller has read it already.
    """
    bars = features.series_window()
    clean = (jobs.read_clean(lake) if clean is None else clean).join(changed.select("symbol").distinct(), "symbol", "left_semi")
    marked = clean.join(changed.select("symbol", "date", F.lit(True).alias("_changed")), ["symbol", "date"], "left")
    affected = marked.withColumn("_affected", F.max("_changed").over(bars.rowsBetween(-FEATURE_REACH, 0)))
    needed = affected.withColumn("_needed", F.max("_affected").over(bars.rowsBetween(0, FEATURE_REACH))).filter("_needed")
    fresh = features.daily_features(needed.select(*CLEAN_COLUMNS, "_affected")).filter("_affected").drop("_affected")
    names = schemas.DAILY.fieldNames()
    rows = saved(fresh.select(*names), "features")
    if not lake.exists(jobs.DAILY_TABLE):
        lake.replace(rows, jobs.DAILY_TABLE, partition_by=("year",), order_by=jobs.DAILY_ORDER, settled=True)
        return
    stored = lake.read_or_empty(jobs.DAILY_TABLE, schemas.DAILY).join(rows.select("year").distinct(), "year", "left_semi")
    kept = stored.select(*names).join(rows, ["symbol", "date"], "left_anti")
    lake.replace(kept.unionByName(rows), jobs.DAILY_TABLE, partition_by=("year",), order_by=jobs.DAILY_ORDER)


def watermark_stream(lake: Lakehouse, stream: DataFrame, checkpoint: str):
    """Keep, per exact source symbol, the newest bar day and raw row count.

    A streaming aggregation: Spark keeps the running max and count per
    symbol in its state store and checkpoints it, and each micro-batch
    rewrites the small marks table with the complete state.
    """
    marks = stream.groupBy("source_symbol").agg(
        F.max(utc_day("date")).alias("last_bar_date"), F.count(F.lit(1)).alias("rows")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lake.replace(batch, WATERMARK_TABLE)

    query = (
        marks.writeStream.outputMode("complete")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
