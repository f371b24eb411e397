"""Physical plan shapes that the design relies on."""

from pyspark.sql import functions as F

from barlake.operators import features, quality, versions
from barlake.plans.common import refined
from barlake.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_version_combines_before_the_shuffle(spark, small):
    text = plan(versions.latest_versions(quality.valid_rows(quality.classified_bars(
        read_table(spark, small, "raw_bars")))))
    assert "partial_max(" in text
    assert text.count("Exchange hashpartitioning") == 1


def test_all_windows_share_one_exchange_and_sort(spark, small):
    rows = refined(spark, small)
    clean = spark.createDataFrame(rows.collect(), rows.schema)
    text = plan(features.daily_features(clean))
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("Sort [symbol") == 1


def test_symbol_filter_reaches_the_scan(spark, small):
    raw = read_table(spark, small, "raw_bars")
    df = quality.conform_bars(raw).filter(F.col("symbol") == "QZA")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(source_symbol), EqualTo(source_symbol,QZA)]" in text


def test_one_symbols_reports_read_only_its_raw_rows(spark, small):
    from barlake.plans import gold_reports, refine_reports

    for report in (refine_reports.query_prices, gold_reports.query_features):
        assert "EqualTo(source_symbol,QZA)" in plan(report(spark, small))


def test_clean_table_reads_need_no_shuffle_for_windows(spark, small):
    from barlake.plans.common import clean_prices

    text = plan(features.daily_features(clean_prices(spark, small)))
    assert "Exchange" not in text
    assert "Bucketed: true" in text
