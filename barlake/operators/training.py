"""Training series, next-day regression features and time-series folds.

Features are window expressions over one per-symbol ordering, so one
exchange on ``symbol`` and one sort serve all of them.  ``p`` below is the
adjusted close, filled from the close where missing.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.config import CV_FOLDS, FEATURE_COLUMNS, LAGS, MIN_TRAINING_ROWS, RETURN_LAGS, ROLL_SIZES
from barlake.operators.features import series_window

SERIES_COLUMNS = ("symbol", "date", "close", "adj_close", "volume")


def training_series(clean: DataFrame) -> DataFrame:
    """Per-symbol daily series with the adjusted close filled from the close."""
    return clean.select(
        "symbol",
        "date",
        "close",
        F.coalesce(F.col("adj_close"), F.col("close")).alias("adj_close"),
        "volume",
    )


def series_violations(series: DataFrame) -> DataFrame:
    """Rows per symbol and rule that must stop a symbol's training."""
    rules = {
        "date_null": F.col("date").isNull(),
        "close_null": F.col("close").isNull(),
        "adj_close_null": F.col("adj_close").isNull(),
        "volume_null": F.col("volume").isNull(),
        "close_nonpositive": F.col("close") <= 0,
        "volume_negative": F.col("volume") < 0,
    }
    counts = series.groupBy("symbol").agg(
        *[F.count_if(F.coalesce(test, F.lit(False))).alias(rule) for rule, test in rules.items()]
    )
    long = counts.select(
        "symbol",
        F.explode(
            F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("rows")) for rule in rules])
        ).alias("r"),
    )
    return long.select("symbol", "r.rule", F.col("r.rows").cast("bigint").alias("rows")).filter(
        F.col("rows") > 0
    )


def _rolling(p: Column, n: int):
    frame = series_window().rowsBetween(-n, -1)
    full = F.count(p).over(frame) == n
    return (
        F.when(full, F.avg(p).over(frame)).alias(f"roll_mean_{n}"),
        F.when(full, F.stddev_samp(p).over(frame)).alias(f"roll_std_{n}"),
    )


def _with_chained_rolling(series: DataFrame, p: Column) -> DataFrame:
    """``series`` with mean and sample deviation of ``p`` over the previous bars; NULL unless all are there.

    Spark goes through a whole rolling window again for every bar.  So a window
    is put together from shorter ones side by side, where their size divides its own.
    """
    for at, n in enumerate(ROLL_SIZES):
        mean, variance = f"roll_mean_{n}", f"_var_{n}"
        part = max((size for size in ROLL_SIZES[:at] if n % size == 0), default=None)
        if part is None:
            frame = series_window().rowsBetween(-n, -1)
            full = F.count(p).over(frame) == n
            series = series.withColumns({mean: F.when(full, F.avg(p).over(frame)), variance: F.when(full, F.var_pop(p).over(frame))})
            continue
        k = n // part
        series = series.withColumns({f"_{name}_{i}": F.lag(column, i * part).over(series_window())
                                     for name, column in (("m", f"roll_mean_{part}"), ("v", f"_var_{part}")) for i in range(k)})
        means, variances = ([F.col(f"_{name}_{i}") for i in range(k)] for name in "mv")
        # Squared distances between the means keep full precision and are 0 for equal prices.
        between = sum((a - b) * (a - b) for a, b in combinations(means, 2)) / k
        series = series.withColumns({mean: sum(means) / k, variance: (sum(variances) + between) / k})
    return series.withColumns({f"roll_std_{n}": F.sqrt(F.col(f"_var_{n}") * (n / (n - 1))) for n in ROLL_SIZES})


def forecast_features(series: DataFrame, chained: bool = False) -> DataFrame:
    """Target (next unadjusted close) and the 19 model features per bar.

    ``chained`` builds long rolling windows from short ones: the same values
    but for their last digits, in less than half the time.
    """
    p = F.col("adj_close")
    lags = [F.lag(p, k).over(series_window()).alias(f"lag_close_{k}") for k in LAGS]
    rets = [
        (F.try_divide(p, F.lag(p, k).over(series_window())) - F.lit(1.0)).alias(f"ret_{k}") for k in RETURN_LAGS
    ]
    rolls = [c for n in ROLL_SIZES for c in _rolling(p, n)]
    if chained:
        series = _with_chained_rolling(series, p)
        rolls = [f"roll_{name}_{n}" for n in ROLL_SIZES for name in ("mean", "std")]
    return series.select(
        *SERIES_COLUMNS,
        F.lead("close", 1).over(series_window()).alias("target"),
        *lags,
        *rets,
        *rolls,
        F.weekday("date").alias("dow"),
        F.month("date").alias("month"),
        F.log1p(F.col("volume").cast("double")).alias("log_volume"),
    )


def complete_features() -> Column:
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def training_rows(features: DataFrame) -> DataFrame:
    """Rows with the target and every feature present."""
    return features.filter(F.col("target").isNotNull() & complete_features())


def history_shortfall(clean: DataFrame, train: DataFrame, minimum: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Clean symbols with fewer than ``minimum`` training rows, zero included."""
    counts = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("train_rows"))
    return (
        clean.select("symbol").distinct()
        .join(counts, "symbol", "left")
        .select("symbol", F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"))
        .filter(F.col("train_rows") < minimum)
    )


def with_segments(train: DataFrame, folds: int = CV_FOLDS, minimum: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Index training rows and place them in expanding-window segments.

    With ``n`` rows and ``m = n div (folds + 1)``, validation block ``j``
    holds rows ``n - (folds - j) * m`` to ``n - (folds - 1 - j) * m - 1`` and
    trains on every earlier row.  ``segment`` is 0 for rows before the first
    block and ``j + 1`` for rows of block ``j``, so fold ``j`` trains on
    segments ``0..j`` and validates on segment ``j + 1``.  Symbols with fewer
    than ``minimum`` rows are dropped.
    """
    whole = Window.partitionBy("symbol")
    indexed = train.withColumn("row_index", (F.row_number().over(series_window()) - 1).cast("bigint")).withColumn(
        "n_rows", F.count(F.lit(1)).over(whole)
    )
    m = F.floor(F.col("n_rows") / (folds + 1))
    start = F.col("n_rows") - F.lit(folds) * m
    seg = F.when(F.col("row_index") < start, F.lit(0)).otherwise(
        F.floor((F.col("row_index") - start) / m) + 1
    )
    return indexed.filter(F.col("n_rows") >= minimum).withColumn("block_size", m).withColumn(
        "segment", seg.cast("int")
    )


def time_series_folds(segmented: DataFrame, folds: int = CV_FOLDS) -> DataFrame:
    """One row per symbol, fold and row in the fold, with its role."""
    fold = F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold")
    rows = segmented.select("symbol", "date", "row_index", "segment", fold)
    role = (
        F.when(F.col("segment") <= F.col("fold"), F.lit("train"))
        .when(F.col("segment") == F.col("fold") + 1, F.lit("validate"))
    )
    return rows.select("symbol", F.col("fold").cast("int"), "date", "row_index", role.alias("role")).filter(
        F.col("role").isNotNull()
    )


def validation_rows(segmented: DataFrame) -> DataFrame:
    """Rows of the validation blocks, tagged with their fold (segment - 1)."""
    return segmented.filter(F.col("segment") >= 1).withColumn("fold", (F.col("segment") - 1).cast("int"))
