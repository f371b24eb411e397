"""Inputs shared by the reports: landed tables and the refined clean series."""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.quality import classified_bars, valid_rows
from barlake.operators.versions import KEY, latest_versions
from barlake.session import application_id, scratch_path, sorting_tasks
from barlake.sources.tables import read_table

_CLEAN_TABLES: dict[tuple, str] = {}
_CLEAN_LOCK = threading.Lock()


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_bars")


def classified(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row conformed and flagged with its first failing rule."""
    return classified_bars(raw_bars(spark, root))


def refined(spark: SparkSession, root: str) -> DataFrame:
    """The clean daily table that refining all raw bars into an empty table gives."""
    return latest_versions(valid_rows(classified(spark, root)))


def symbol_prices(spark: SparkSession, root: str, symbol: str) -> DataFrame:
    """One symbol's clean bars, refined from its own raw rows: the filter reaches the raw scan."""
    raw = raw_bars(spark, root).filter(F.col("source_symbol") == symbol)
    return latest_versions(valid_rows(classified_bars(raw)))


def _version(spark: SparkSession, root: str) -> tuple:
    """Changes whenever a raw bar file is added, changed or removed, in any store that Spark reads.

    Only names, sizes and times are listed; no content is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(f"{root.rstrip('/')}/raw_bars.parquet").select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    return tuple(files.agg(F.count("h"), F.sum(F.col("h").cast("decimal(38,0)"))).first())


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """The refined clean table, materialised once per session and tables folder.

    Like the silver layer of the pipeline, the clean bars are written once
    (to the shared checkpoint folder) bucketed by ``symbol`` and sorted by
    ``symbol, date``; every report then reads them instead of de-duplicating
    raw bars again, and per-symbol windows need no shuffle.  A change of the
    raw files gives a new table.  More bars give more buckets, not larger ones,
    since a window sorts a whole bucket in one task.
    """
    key = (application_id(spark), os.path.abspath(root) if "://" not in root else root,
           _version(spark, root))
    with _CLEAN_LOCK:
        name = _CLEAN_TABLES.get(key)
        if name is not None and spark.catalog.tableExists(name):
            return spark.table(name)
        name = "barlake_clean_" + hashlib.sha1(repr(key).encode()).hexdigest()[:16]
        buckets = sorting_tasks(spark, raw_bars(spark, root).count())
        (
            latest_versions(valid_rows(classified(spark, root)).repartition(buckets, *KEY))
            .repartition(buckets, "symbol")  # one file per bucket
            .write.mode("overwrite")
            .bucketBy(buckets, "symbol")
            .sortBy("symbol", "date")
            .option("path", scratch_path(spark, "clean"))
            .saveAsTable(name)
        )
        _CLEAN_TABLES[key] = name
        return spark.table(name)
