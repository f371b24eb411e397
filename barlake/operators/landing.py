"""Reading vendor download files: comma-separated text whose headers vary by release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.config import DEFAULT_SOURCE_INTERVAL, DEFAULT_SOURCE_SYSTEM, RAW_COLUMNS
from barlake.functions.columns import utc_day

PRICES = ("adj_close", "close", "high", "low", "open")

_DAY = r"^\d{4}-\d{2}-\d{2}$"
_STAMP = r"^\d{4}-\d{2}-\d{2} +\d{2}:\d{2}:\d{2}$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _cells(line: Column) -> Column:
    return F.transform(F.split(line, ","), lambda c: F.btrim(c, F.lit(" \t")))


def _number(text: Column, kind: str) -> Column:
    """``text`` as a number, or NULL: casts alone would also take ``nan`` and ``12d``."""
    return F.when(text.rlike(_NUMBER), text.try_cast(kind))


def _instant(text: Column) -> Column:
    """A day or a day and time in UTC, whatever the session's time zone is."""
    return (F.when(text.rlike(_DAY), F.concat(text, F.lit(" 00:00:00Z")))
            .when(text.rlike(_STAMP), F.concat(F.regexp_replace(text, " +", " "), F.lit("Z"))).try_cast("timestamp"))


def file_lines(files: DataFrame) -> DataFrame:
    """``files`` (file_name, landed_ts, symbol, content) with ``names`` of the columns and ``rows``, the lines of data.

    The first line names the columns in any order and spelling.  A second line
    with an empty first cell belongs to the header.  Empty lines are ignored.
    """
    lines = F.filter(F.split("content", r"\r?\n|\r"), lambda line: F.btrim(line, F.lit(" \t")) != "")
    names = F.transform(_cells(F.lower(F.get("lines", F.lit(0)))), lambda c: F.replace(c, F.lit(" "), F.lit("_")))
    two_levels = F.coalesce(F.get(_cells(F.get("lines", F.lit(1))), F.lit(0)) == "", F.lit(False))
    rows = F.slice("lines", F.when(two_levels, 3).otherwise(2), F.greatest(F.size("lines"), F.lit(1)))
    return files.select("file_name", "landed_ts", "symbol", lines.alias("lines")).select(
        "file_name", "landed_ts", "symbol", names.alias("names"), rows.alias("rows"))


def landed_bars(lines: DataFrame) -> DataFrame:
    """Raw table rows of ``file_lines`` output, one per line of data; repeats stay.

    The run id is the file's name, so a file's bars can be found again.  Cells
    that are no number or date, such as ``null``, become NULL.
    """
    rows = lines.withColumn("line", F.explode("rows")).drop("rows").withColumn("cells", _cells(F.col("line")))
    # An absent column has position 0, which is outside the cells and so gives NULL.
    bars = rows.withColumns({f"cell_{c}": F.get("cells", (F.array_position("names", c) - 1).cast("int"))
                             for c in ("date", "volume", *PRICES)})
    return bars.select(
        _instant(F.col("cell_date")).alias("date"),
        *[_number(F.col(f"cell_{c}"), "double").alias(c) for c in PRICES],
        _number(F.col("cell_volume"), "decimal(38,6)").try_cast("bigint").alias("volume"),
        F.col("symbol").alias("source_symbol"),
        F.lit(DEFAULT_SOURCE_SYSTEM).alias("source_system"),
        F.lit(DEFAULT_SOURCE_INTERVAL).alias("source_interval"),
        F.col("file_name").alias("ingestion_run_id"),
        F.col("landed_ts").alias("ingestion_ts"),
        utc_day("landed_ts").alias("ingestion_date"),
    ).select(*RAW_COLUMNS)
