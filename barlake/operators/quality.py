"""Conforming raw bars to the clean schema and classifying their quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from barlake import schemas
from barlake.config import QUALITY_RULES
from barlake.functions.columns import nan_to_null, normalized_name, utc_day


def conform_bars(raw: DataFrame) -> DataFrame:
    """Cast raw bars to the clean columns.

    Columns are matched by their normalised names, and one that is missing is
    NULL.  ``symbol`` is the requested ticker exactly as stored; ``date`` is
    the UTC calendar day of the bar stamp (stamps at 04:00 or 05:00 belong to
    the same day); a NaN price is NULL.  A malformed value becomes NULL and is
    then rejected by the quality rules instead of failing the job.
    """
    found = {normalized_name(c): F.col(f"`{c}`") for c in reversed(raw.columns)}
    found["symbol"] = found.get("source_symbol", F.lit(None))
    clean = []
    for field in schemas.CLEAN:
        value = found.get(field.name, F.lit(None))
        if field.name == "date":
            value = utc_day(value.try_cast("timestamp"))
        else:
            value = value.try_cast(field.dataType)
            if isinstance(field.dataType, DoubleType):
                value = nan_to_null(value)
        clean.append(value.alias(field.name))
    return raw.select(*clean)


def quality_issue() -> Column:
    """The first failing rule of a conformed row, or NULL when it is valid."""
    tests = {
        "symbol_null": F.col("symbol").isNull(),
        "date_null": F.col("date").isNull(),
        "open_null": F.col("open").isNull(),
        "high_null": F.col("high").isNull(),
        "low_null": F.col("low").isNull(),
        "close_null": F.col("close").isNull(),
        "volume_null": F.col("volume").isNull(),
        "high_lt_low": F.col("high") < F.col("low"),
        "volume_negative": F.col("volume") < 0,
    }
    expr = None
    for rule in QUALITY_RULES:
        expr = (F.when(tests[rule], F.lit(rule)) if expr is None
                else expr.when(tests[rule], F.lit(rule)))
    return expr.otherwise(F.lit(None).cast("string"))


def classify_quality(conformed: DataFrame) -> DataFrame:
    """Add ``quality_issue`` and ``is_valid`` to conformed bars."""
    return conformed.withColumn("quality_issue", quality_issue()).withColumn(
        "is_valid", F.col("quality_issue").isNull()
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """Rows without a quality issue, without the two flag columns."""
    return classified.filter(F.col("is_valid")).drop("quality_issue", "is_valid")


def reject_rows(classified: DataFrame) -> DataFrame:
    """Rows with a quality issue, flags kept, for the reject table."""
    return classified.filter(~F.col("is_valid"))


def validation_counts(classified: DataFrame) -> DataFrame:
    """Row count per quality issue (NULL = valid), repeats counted."""
    return classified.groupBy("quality_issue").agg(F.count(F.lit(1)).alias("rows"))


def classified_bars(raw: DataFrame) -> DataFrame:
    """``classify_quality(conform_bars(raw))``."""
    return classify_quality(conform_bars(raw))
