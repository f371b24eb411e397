"""Constants and parameters shared by the pipeline stages."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# First date fetched for a symbol that has never been ingested.
FIRST_LOAD_FLOOR = _dt.date(1999, 1, 1)
# Calendar days re-fetched before a symbol's newest ingested bar.
REFETCH_LOOKBACK_DAYS = 7

DEFAULT_SOURCE_SYSTEM = "quotes_api"
DEFAULT_SOURCE_INTERVAL = "1d"

# Row-quality rules of the clean table, in the order they are tested.  The
# first failing rule names the reject reason.
QUALITY_RULES = (
    "symbol_null",
    "date_null",
    "open_null",
    "high_null",
    "low_null",
    "close_null",
    "volume_null",
    "high_lt_low",
    "volume_negative",
)

# The 13 columns of the clean daily price table, in table order.
CLEAN_COLUMNS = (
    "symbol",
    "date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "source_system",
    "source_interval",
    "ingestion_ts",
    "ingestion_date",
    "ingestion_run_id",
)

# Columns of the raw (bronze) bar table, in table order.
RAW_COLUMNS = (
    "date",
    "adj_close",
    "close",
    "high",
    "low",
    "open",
    "volume",
    "source_symbol",
    "source_system",
    "source_interval",
    "ingestion_run_id",
    "ingestion_ts",
    "ingestion_date",
)

# Forecast model inputs, in model order: six price lags, two returns, the
# mean and deviation of four trailing windows, weekday, month, log volume.
LAGS = (1, 2, 3, 5, 10, 20)
RETURN_LAGS = (1, 5)
ROLL_SIZES = (5, 10, 20, 50)
FEATURE_COLUMNS = (
    tuple(f"lag_close_{k}" for k in LAGS)
    + tuple(f"ret_{k}" for k in RETURN_LAGS)
    + tuple(c for n in ROLL_SIZES for c in (f"roll_mean_{n}", f"roll_std_{n}"))
    + ("dow", "month", "log_volume")
)

MIN_TRAINING_ROWS = 250
CV_FOLDS = 5
FORECAST_HORIZON = 30
PREDICTION_FLOOR = 0.01
MIN_FORECAST_STD = 1e-4
BAND_MIN_RESIDUALS = 30
BAND_QUANTILES = (0.1, 0.9)

# Models fitted per symbol, in selection order.
MODEL_CANDIDATES = ("elastic_net",)
# Fixed baseline predictors in selection order.
BASELINE_CANDIDATES = ("persistence", "lag1_plus_2")

# Elastic net: RSS / (2n) + alpha * l1_ratio * L1 + alpha * (1 - l1_ratio) / 2 * L2^2.
ELASTIC_NET_ALPHA = 0.001
ELASTIC_NET_L1_RATIO = 0.2


@dataclass(frozen=True)
class ReportParams:
    """Fixed parameters of the packaged example reports.

    Clock readings and run ids are arguments everywhere in the library so
    that results are reproducible; the example reports pin them here.
    """

    run_time: _dt.datetime = _dt.datetime(2027, 1, 1, tzinfo=_dt.timezone.utc)
    nightly_time: _dt.datetime = _dt.datetime(2027, 1, 2, tzinfo=_dt.timezone.utc)
    forecast_run_id: str = "forecast-run"
    publish_run_id: str = "publish-run"
    audit_run_id: str = "audit-run"
    publisher_run_id: str = "publisher-1"
    publish_time: _dt.datetime = _dt.datetime(2027, 2, 1, tzinfo=_dt.timezone.utc)
    symbol: str = "QZA"
    feed_start: _dt.date = _dt.date(2026, 12, 21)
    refine_since: _dt.date = _dt.date(2026, 11, 1)
    trained_to: _dt.date = _dt.date(2026, 9, 30)
    raw_since: _dt.date = _dt.date(2026, 1, 1)
    prices_start: _dt.date = _dt.date(2025, 1, 1)
    prices_end: _dt.date = _dt.date(2026, 1, 1)
    upsert_cut: _dt.date = _dt.date(2026, 7, 1)
    extra: dict = field(default_factory=dict)


REPORT = ReportParams()
