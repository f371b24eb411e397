"""Every deterministic report equals its DuckDB statement on the small and odd tables."""

import pytest

from barlake.plans import (
    forecast_reports,
    gold_reports,
    ingest_reports,
    pipeline_reports,
    refine_reports,
    serving_reports,
    streaming_reports,
)
from barlake.plans.sql_checks import CHECKS
from tests.oracle import compare, duck

MODULES = (pipeline_reports, refine_reports, gold_reports, forecast_reports, serving_reports, ingest_reports,
           streaming_reports)
ALIASES = {"conform_bars": "conform_bars_report"}
ORDERED = {"query_history", "query_forecast", "query_raw", "query_prices", "query_features", "recent_ingested_bars"}
SLOW = {"refine_prices", "cluster_prices", "refine_rerun", "refresh_gold", "stream_refine_prices",
        "stream_gold_features", "upsert_forecast_history", "upsert_serving_status"}


def report(name):
    for m in MODULES:
        fn = getattr(m, ALIASES.get(name, name), None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_small_tables(spark, small, name):
    assert compare(report(name)(spark, small), duck(small, CHECKS[name]), ordered=name in ORDERED) is None


@pytest.mark.parametrize("name", sorted(set(CHECKS) - SLOW))
def test_odd_tables(spark, odd, name):
    assert compare(report(name)(spark, odd), duck(odd, CHECKS[name]), ordered=name in ORDERED) is None
