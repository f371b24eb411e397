"""Reports of the refine stage: conforming, validating and versioning raw bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.config import REPORT
from barlake.operators import history, quality, reconcile, versions
from barlake.operators.ingest import normalize_columns
from barlake.operators.quality import conform_bars
from barlake.plans.common import classified, clean_prices, raw_bars, symbol_prices
from barlake.sources.tables import read_table


def conform_bars_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars cast to the clean schema, one row per raw row."""
    return conform_bars(raw_bars(spark, root))


def classify_bar_quality(spark: SparkSession, root: str) -> DataFrame:
    """Conformed raw bars flagged with their first failing quality rule."""
    return classified(spark, root)


def quality_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars that fail a quality rule, with the reason."""
    return quality.reject_rows(classified(spark, root))


def validation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per quality issue, valid rows under NULL."""
    return quality.validation_counts(classified(spark, root))


def latest_bar_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid version of every (symbol, day)."""
    return clean_prices(spark, root)


def revision_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each clean bar was fetched, how many closes it had, first and final close."""
    return versions.revision_counts(quality.valid_rows(classified(spark, root)))


def late_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars whose winning version landed outside the 7-day re-fetch window."""
    return versions.late_revisions(clean_prices(spark, root))


def upsert_prices(spark: SparkSession, root: str) -> DataFrame:
    """Merge of the versions landed from the cut day on into those landed before it."""
    valid = quality.valid_rows(classified(spark, root))
    cut = F.lit(REPORT.upsert_cut)
    target = versions.latest_versions(valid.filter(F.col("ingestion_date") < cut))
    source = versions.latest_versions(valid.filter(F.col("ingestion_date") >= cut))
    return versions.upsert_versions(target, source)


def query_prices(spark: SparkSession, root: str) -> DataFrame:
    """One symbol's clean date, close, volume, adjusted close over an inclusive range."""
    return (
        symbol_prices(spark, root, REPORT.symbol)
        .filter(F.col("date").between(F.lit(REPORT.prices_start), F.lit(REPORT.prices_end)))
        .select("date", "close", "volume", "adj_close")
        .orderBy("date")
    )


def bar_history_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Every state that each bar was known in, and from when to when."""
    return history.bar_history(quality.valid_rows(classified(spark, root)))


def features_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Daily features of each bar as they stood when the bar was first known, untouched by later revisions."""
    return history.features_as_known(bar_history_as_known(spark, root))


def reconcile_feed(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the vendor's downloads contradict or lack a stored bar, or have one that isn't stored."""
    feed = quality.valid_rows(quality.classified_bars(normalize_columns(read_table(spark, root, "feed_bars"))))
    return reconcile.disagreements(feed, clean_prices(spark, root))
