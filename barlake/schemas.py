"""Declared schemas of the lakehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


RAW = _schema(
    ("date", TimestampType()), ("adj_close", DoubleType()), ("close", DoubleType()),
    ("high", DoubleType()), ("low", DoubleType()), ("open", DoubleType()), ("volume", LongType()),
    ("source_symbol", StringType()), ("source_system", StringType()), ("source_interval", StringType()),
    ("ingestion_run_id", StringType()), ("ingestion_ts", TimestampType()), ("ingestion_date", DateType()),
)

FEED_FILES = _schema(
    ("file_name", StringType()), ("landed_ts", TimestampType()), ("symbol", StringType()), ("content", StringType()),
)

CLEAN = _schema(
    ("symbol", StringType()), ("date", DateType()), ("open", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("close", DoubleType()), ("adj_close", DoubleType()), ("volume", LongType()),
    ("source_system", StringType()), ("source_interval", StringType()),
    ("ingestion_ts", TimestampType()), ("ingestion_date", DateType()), ("ingestion_run_id", StringType()),
)

DAILY = StructType(CLEAN.fields + [
    StructField(n, DoubleType(), True)
    for n in ("daily_return_pct", "sma_20", "sma_50", "avg_volume_20", "volatility_20d_pct")
] + [StructField("year", IntegerType(), True), StructField("month", IntegerType(), True)])

REJECTS = StructType(CLEAN.fields + [
    StructField("quality_issue", StringType(), True), StructField("is_valid", BooleanType(), True)
])

FORECAST = _schema(
    ("symbol", StringType()), ("forecast_date", DateType()), ("horizon_day", LongType()),
    ("pred_close", DoubleType()), ("pred_low_80", DoubleType()), ("pred_high_80", DoubleType()),
    ("model_name", StringType()), ("cv_mae", DoubleType()), ("pipeline_run_id", StringType()),
    ("run_ts", TimestampType()),
)

SUMMARY = _schema(
    ("symbol", StringType()), ("selected_model", StringType()), ("best_cv_mae", DoubleType()),
    ("pred_std", DoubleType()), ("train_rows", LongType()), ("pipeline_run_id", StringType()),
    ("run_ts", TimestampType()),
)

HISTORY = _schema(
    ("symbol", StringType()), ("forecast_date", DateType()), ("horizon_day", LongType()),
    ("pred_close", DoubleType()), ("pred_low_80", DoubleType()), ("pred_high_80", DoubleType()),
    ("model_name", StringType()), ("cv_mae", DoubleType()), ("forecast_ts", TimestampType()),
    ("pipeline_run_id", StringType()),
)

#: The history as stored: partitioned by the month that is forecast, so a run rewrites only the months it reaches.
HISTORY_STORED = StructType(HISTORY.fields + [StructField("forecast_month", StringType(), True)])

LATEST = _schema(
    ("symbol", StringType()), ("next_trading_day", DateType()), ("predicted_close", DoubleType()),
    ("predicted_low_80", DoubleType()), ("predicted_high_80", DoubleType()), ("model_name", StringType()),
    ("cv_mae", DoubleType()), ("exposed_ts", TimestampType()), ("pipeline_run_id", StringType()),
)

STATUS = _schema(
    ("symbol", StringType()), ("status", StringType()), ("pipeline_run_id", StringType()),
    ("history_rows", LongType()), ("metrics_rows", LongType()), ("updated_ts", TimestampType()),
)

RUN_LOG = _schema(
    ("pipeline_run_id", StringType()), ("run_ts", TimestampType()), ("symbol", StringType()),
    ("kind", StringType()), ("key", StringType()), ("value_num", DoubleType()), ("value_text", StringType()),
)

SERVING_METRICS = _schema(
    ("symbol", StringType()), ("selected_model", StringType()), ("best_cv_mae", DoubleType()),
    ("pred_std", DoubleType()), ("train_rows", LongType()), ("pipeline_run_id", StringType()),
    ("loaded_ts", TimestampType()),
)

QUALITY_REPORT = _schema(
    ("symbol", StringType()), ("pipeline_run_id", StringType()), ("latest_rows", LongType()),
    ("history_rows", LongType()), ("metrics_rows", LongType()), ("status_rows", LongType()),
    ("quality_status", StringType()), ("report_ts", TimestampType()),
)
