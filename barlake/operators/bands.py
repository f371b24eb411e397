"""Forecast bands learned from how earlier forecasts fared.

Stored bands are as wide on the last day of a forecast as on the first.  The
errors that forecasts of the same horizon turned out to have are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.config import BAND_MIN_RESIDUALS, BAND_QUANTILES
from barlake.functions.columns import utc_day
from barlake.operators.serving import SYMBOL_RUN, last_published_runs
from barlake.session import saved

#: Bins of errors per unit of their logarithm: one covers about a tenth of a percent.
_BINS = 1_000


def realised_errors(published: DataFrame, clean: DataFrame) -> DataFrame:
    """horizon_day, forecast_date and error (close / prediction) of forecasts whose bar is known."""
    bars = clean.filter("close > 0").select("symbol", F.col("date").alias("forecast_date"), "close")
    return published.join(bars, ["symbol", "forecast_date"]).select(
        "horizon_day", "forecast_date", (F.col("close") / F.col("pred_close")).alias("error"))


def error_quantiles(errors: DataFrame, days: DataFrame, quantiles: tuple[float, ...] = BAND_QUANTILES) -> DataFrame:
    """Count and exact interpolated ``quantiles`` of the errors before each (horizon_day, run_day) of ``days``.

    All forecasts of a horizon share one distribution, too many values for one
    task to hold.  Errors are first counted in narrow bins; the counts tell which
    bins hold the wanted ranks, and only errors of those bins are sorted.
    """
    errors = saved(errors.withColumn("bin", F.floor(F.log("error") * _BINS)), "errors")
    counts = errors.groupBy("horizon_day", "forecast_date", "bin").agg(F.count(F.lit(1)).alias("n"))
    key = ["horizon_day", "run_day"]
    binned = (counts.join(days, "horizon_day").filter("forecast_date < run_day")
              .groupBy(*key, "bin").agg(F.sum("n").alias("n")))
    whole = Window.partitionBy(*key)
    upto = F.sum("n").over(whole.orderBy("bin"))
    places = F.array(*[F.lit(q) * (F.col("errors") - 1) for q in quantiles])
    ranked = (binned.withColumns({"errors": F.sum("n").over(whole), "before": upto - F.col("n")})
              .select(*key, "bin", "n", "before", "errors", F.posexplode(places).alias("quantile", "place"))
              .select("*", F.explode(F.array(F.struct(F.floor("place").alias("rank"), (1 - F.col("place") % 1).alias("share")),
                                             F.struct((F.floor("place") + 1).alias("rank"), (F.col("place") % 1).alias("share")))).alias("r"))
              .select(*key, "bin", "before", "errors", "quantile", "r.*")
              .filter("share > 0 and rank >= before and rank < before + n"))
    wanted = saved(ranked, "ranks")
    bins = wanted.select(*key, "bin", "before").distinct()
    within = Window.partitionBy(*key, "bin").orderBy("error")
    values = (errors.join(bins, ["horizon_day", "bin"]).filter("forecast_date < run_day")
              .select(*key, "error", (F.col("before") + F.row_number().over(within) - 1).alias("rank")))
    part = F.col("error") * F.col("share")
    return wanted.join(values, [*key, "rank"]).groupBy(*key).agg(
        F.max("errors").alias("errors"),
        *[F.sum(F.when(F.col("quantile") == i, part)).alias(f"q{round(100 * q)}") for i, q in enumerate(quantiles)])


def calibrated_bands(published: DataFrame, clean: DataFrame) -> DataFrame:
    """Each symbol's last published forecast with bands from errors known on the day of its run.

    ``published`` holds the distinct forecast rows that pass the publish gate.
    Forecasts of all symbols, runs and models with the same horizon count.  Where
    fewer than 30 errors are known, the stored band stays.
    """
    published = saved(published, "published")
    newest = published.join(last_published_runs(published), list(SYMBOL_RUN), "left_semi").withColumn("run_day", utc_day("run_ts"))
    known = error_quantiles(realised_errors(published, clean), newest.select("horizon_day", "run_day").distinct())
    enough = F.col("errors") >= BAND_MIN_RESIDUALS
    return newest.join(known, ["horizon_day", "run_day"], "left").select(
        "symbol", "forecast_date", "horizon_day", "pred_close", F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
        F.when(enough, F.col("pred_close") * F.col("q10")).otherwise(F.col("pred_low_80")).alias("low_80"),
        F.when(enough, F.col("pred_close") * F.col("q90")).otherwise(F.col("pred_high_80")).alias("high_80"))
