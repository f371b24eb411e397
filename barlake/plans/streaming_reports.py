"""Reports that run the streaming jobs over the raw bar table and return their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.config import CLEAN_COLUMNS, RAW_COLUMNS
from barlake.plans import jobs
from barlake.session import scratch_path
from barlake.sources.tables import Lakehouse, table_stream
from barlake.streaming import landing, refine


def _run(spark: SparkSession, root: str, gold: bool) -> Lakehouse:
    lake = Lakehouse(spark, scratch_path(spark, "stream-lakehouse"))
    stream = refine.raw_stream(spark, f"{root.rstrip('/')}/raw_bars.parquet")
    refine.refine_stream(lake, stream, scratch_path(spark, "stream-checkpoint"), gold=gold)
    return lake


def stream_refine_prices(spark: SparkSession, root: str) -> DataFrame:
    """The clean table after refining the raw bar stream."""
    return jobs.read_clean(_run(spark, root, gold=False))


def stream_gold_features(spark: SparkSession, root: str) -> DataFrame:
    """The daily feature table kept current while the raw bar stream is refined."""
    lake = _run(spark, root, gold=True)
    return lake.read(jobs.DAILY_TABLE, schemas.DAILY).select(
        *CLEAN_COLUMNS, "daily_return_pct", "sma_20", "sma_50", "avg_volume_20",
        "volatility_20d_pct", "year", "month",
    )


def stream_ingest_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Newest bar day and row count per exact source symbol, kept by a streaming aggregate."""
    lake = Lakehouse(spark, scratch_path(spark, "stream-marks"))
    stream = refine.raw_stream(spark, f"{root.rstrip('/')}/raw_bars.parquet")
    refine.watermark_stream(lake, stream, scratch_path(spark, "stream-marks-checkpoint"))
    return lake.read(refine.WATERMARK_TABLE).select("source_symbol", "last_bar_date", "rows")


def feed_bars_landing(spark: SparkSession, root: str) -> DataFrame:
    """The raw bar table after all vendor download files have landed in it as a stream."""
    lake = Lakehouse(spark, scratch_path(spark, "landing-lakehouse"))
    files = table_stream(spark, f"{root.rstrip('/')}/feed_files.parquet", schemas.FEED_FILES)
    landing.land_files(lake, files, scratch_path(spark, "landing-checkpoint"))
    return lake.read(jobs.RAW_TABLE, schemas.RAW).select(*RAW_COLUMNS)
