"""Reports of the forecast stage: series, features, folds, baselines, fits, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.config import FEATURE_COLUMNS, FORECAST_HORIZON, MIN_FORECAST_STD, REPORT
from barlake.operators import calendar, evaluation, forecasting, linear, recursion, training
from barlake.plans.common import clean_prices
from barlake.sources.tables import read_table


def _series(spark, root):
    return training.training_series(clean_prices(spark, root))


def _features(spark, root):
    return training.forecast_features(_series(spark, root))


def _train(spark, root):
    return training.training_rows(_features(spark, root))


def _segmented(spark, root):
    """Training rows in fold segments, kept: every fit and join reads them."""
    return training.with_segments(_train(spark, root)).persist()


def training_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol close, filled adjusted close and volume."""
    return _series(spark, root)


def series_check(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations that stop a symbol's training."""
    return training.series_violations(_series(spark, root))


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """Target and the 19 model features of every bar."""
    return _features(spark, root)


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with the target and every feature present."""
    return _train(spark, root)


def history_length_check(spark: SparkSession, root: str) -> DataFrame:
    """Clean symbols with fewer than 250 training rows."""
    return training.history_shortfall(clean_prices(spark, root), _train(spark, root))


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    """Expanding-window folds: training and validation rows per symbol and fold."""
    return training.time_series_folds(_segmented(spark, root))


def _baseline_oof(spark, root):
    return evaluation.baseline_predictions(training.validation_rows(_segmented(spark, root)))


def baseline_fold_mae(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of each fixed baseline on each validation fold."""
    return evaluation.fold_mae(_baseline_oof(spark, root))


def baseline_cv_mae(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of the five fold errors per symbol and baseline."""
    return evaluation.cv_mae(evaluation.fold_mae(_baseline_oof(spark, root)))


def baseline_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and MAPE of each baseline over pooled validation rows."""
    return evaluation.error_metrics(_baseline_oof(spark, root))


def select_model(spark: SparkSession, root: str) -> DataFrame:
    """Baseline with the lowest cross-validated error per symbol."""
    return evaluation.select_model(baseline_cv_mae(spark, root))


def residual_band(spark: SparkSession, root: str) -> DataFrame:
    """80% band offsets from the selected baseline's pooled residuals."""
    oof = _baseline_oof(spark, root)
    chosen = evaluation.select_model(evaluation.cv_mae(evaluation.fold_mae(oof)))
    return evaluation.residual_band(oof, chosen)


def _last_bars(clean: DataFrame) -> DataFrame:
    return clean.groupBy("symbol").agg(F.max("date").alias("last_date"))


def future_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The next 30 exchange sessions after each symbol's last clean bar."""
    holidays = read_table(spark, root, "exchange_holidays")
    return calendar.future_sessions(_last_bars(clean_prices(spark, root)), holidays, FORECAST_HORIZON)


# The fixed baseline model ``lag_close_1 + 2`` as linear weights.
BASELINE_INTERCEPT = 2.0
BASELINE_WEIGHTS = [1.0 if c == "lag_close_1" else 0.0 for c in FEATURE_COLUMNS]


def _eligible_state(spark, root):
    series = _series(spark, root)
    train = training.training_rows(training.forecast_features(series))
    counts = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("train_rows"))
    eligible = counts.filter(F.col("train_rows") >= training.MIN_TRAINING_ROWS)
    state = recursion.forecast_state(series.join(eligible.select("symbol"), "symbol", "left_semi"), train)
    # One row per symbol, read by the calendar bounds and by the recursion.
    return state.persist(), eligible.persist()


def recursive_baseline_forecast(spark: SparkSession, root: str) -> DataFrame:
    """30-session recursive forecast with the fixed model ``lag_close_1 + 2``."""
    state, _ = _eligible_state(spark, root)
    holidays = read_table(spark, root, "exchange_holidays")
    sessions = calendar.future_sessions(
        state.select("symbol", "last_date"), holidays, FORECAST_HORIZON
    )
    return recursion.recursive_linear_forecast(
        state, sessions, intercept=BASELINE_INTERCEPT, weights=BASELINE_WEIGHTS
    )


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol summary of the baseline forecast."""
    state, eligible = _eligible_state(spark, root)
    holidays = read_table(spark, root, "exchange_holidays")
    sessions = calendar.future_sessions(state.select("symbol", "last_date"), holidays, FORECAST_HORIZON)
    path = recursion.recursive_linear_forecast(
        state, sessions, intercept=BASELINE_INTERCEPT, weights=BASELINE_WEIGHTS
    )
    spread = path.groupBy("symbol").agg(F.stddev_samp("pred_close").alias("pred_std"))
    scores = baseline_cv_mae(spark, root).filter(F.col("model_name") == "lag1_plus_2")
    return spread.join(scores, "symbol").join(eligible, "symbol").select(
        "symbol",
        F.lit("lag1_plus_2").alias("selected_model"),
        F.col("cv_mae").alias("best_cv_mae"),
        "pred_std",
        F.col("train_rows").cast("bigint").alias("train_rows"),
        F.lit(REPORT.forecast_run_id).alias("pipeline_run_id"),
    )


def fit_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """In-sample predictions of each symbol's elastic net fitted on all its training rows."""
    seg = _segmented(spark, root)
    fits = linear.fit_elastic_net_folds(seg).filter(F.col("fold") == linear.ALL_ROWS)
    return seg.join(fits.select("symbol", "intercept", "weights"), "symbol").select(
        "symbol", "date", "target", linear.linear_prediction().alias("prediction")
    )


def pooled_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """In-sample predictions of one elastic net fitted on every eligible symbol's rows."""
    seg = _segmented(spark, root)
    fit = linear.fit_pooled_elastic_net(seg).first()
    weights = F.array(*[F.lit(float(w)) for w in fit["weights"]])
    return seg.withColumn("intercept", F.lit(float(fit["intercept"]))).withColumn("weights", weights).select(
        "symbol", "date", "target", linear.linear_prediction().alias("prediction")
    )


def cross_validate_models(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold predictions and residuals of each symbol's model on each fold."""
    return forecasting.elastic_net_oof(_segmented(spark, root))


def flat_forecast_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecast runs whose predictions are nearly constant."""
    rows = read_table(spark, root, "model_forecasts").distinct()
    spread = rows.groupBy("symbol", "pipeline_run_id", "run_ts").agg(
        F.stddev_samp("pred_close").alias("pred_std")
    )
    return spread.filter(F.col("pred_std") < MIN_FORECAST_STD)
