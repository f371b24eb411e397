"""Reports of the ingest stage: marks, incremental slices and landed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.config import RAW_COLUMNS, REPORT
from barlake.operators import ingest
from barlake.plans.common import raw_bars
from barlake.sources import tables
from barlake.sources.tables import read_table


def price_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Newest ingested bar day per exact source symbol and the next fetch start."""
    return ingest.price_watermark(raw_bars(spark, root))


def incremental_slice(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed rows that the next ingest keeps."""
    feed = read_table(spark, root, "feed_bars")
    return ingest.incremental_slice(feed, ingest.price_watermark(raw_bars(spark, root)))


def normalize_feed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed rows under the raw table's column names."""
    return ingest.normalize_columns(read_table(spark, root, "feed_bars"))


def stamp_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Normalised feed rows with the lineage of one ingest batch."""
    return ingest.stamp_lineage(
        ingest.normalize_columns(read_table(spark, root, "feed_bars")), REPORT.run_time
    )


def recent_ingested_bars(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most recently ingested raw bars."""
    return raw_bars(spark, root).orderBy(
        F.col("ingestion_ts").desc_nulls_last(),
        F.col("date").desc(),
        F.col("source_symbol").asc(),
        F.col("ingestion_run_id").asc(),
    ).limit(20)


def query_raw(spark: SparkSession, root: str) -> DataFrame:
    """One symbol's raw bars ingested since a day, newest bars first, at most 100."""
    return (
        raw_bars(spark, root)
        .filter((F.col("source_symbol") == F.lit(REPORT.symbol)) & (F.col("ingestion_date") >= F.lit(REPORT.raw_since)))
        .orderBy(F.col("date").desc(), F.col("ingestion_ts").desc(), F.col("ingestion_run_id").asc())
        .limit(100)
        .select(*RAW_COLUMNS)
    )


def approx_distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct symbols and exact rows per ingestion day.

    HyperLogLog++ sketches (2% relative deviation) merge across partitions,
    so the count needs no shuffle of symbol values.
    """
    return (
        raw_bars(spark, root)
        .filter(F.col("ingestion_date").isNotNull())
        .groupBy("ingestion_date")
        .agg(
            F.approx_count_distinct("source_symbol", 0.02).cast("bigint").alias("symbols"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def read_price_feed(spark: SparkSession, root: str) -> DataFrame:
    """One symbol's landed vendor bars from a start day on."""
    return tables.read_price_feed(spark, f"{root.rstrip('/')}/feed_bars.parquet", symbols=[REPORT.symbol], start=REPORT.feed_start)
