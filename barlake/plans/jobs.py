"""The pipeline's write jobs: ingest, refine, gold, publish and audit.

Each job composes pure operators, runs its gates, and only then writes.
Run ids and clock readings are arguments so that reruns are reproducible.
Writes are scoped: refining or forecasting some symbols never rewrites the
others, and a rerun over the same inputs leaves every table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barlake import schemas
from barlake.config import CLEAN_COLUMNS, FEATURE_COLUMNS, MIN_TRAINING_ROWS, RAW_COLUMNS
from barlake.functions.columns import timestamp_literal
from barlake.operators import features, gates, ingest, quality, serving, versions
from barlake.session import checkpoint_root, saved, sorting_tasks
from barlake.sources.tables import Lakehouse

RAW_TABLE = "bronze.prices_raw"
CLEAN_TABLE = "silver.prices"
REJECTS_TABLE = "silver.rejects"
DAILY_TABLE = "gold.daily_features"
DAILY_ORDER = ("year", "symbol", "date")
#: The daily features once more, laid out for filters on symbol or on date alone.
CLUSTERED_TABLE = "gold.daily_features_clustered"
MONTHLY_TABLE = "gold.monthly"
FORECAST_TABLE = "gold.forecast"
FORECAST_METRICS_TABLE = "gold.forecast_metrics"
RUN_LOG_TABLE = "gold.run_log"
LATEST_TABLE = "serving.latest"
LATEST_VIEW = "serving_vw_latest"
HISTORY_TABLE = "serving.history"
METRICS_TABLE = "serving.metrics"
STATUS_TABLE = "serving.status"
REPORT_TABLE = "serving.quality_report"


def run_ingest(lake: Lakehouse, feed: DataFrame, watchlist: DataFrame, run_time: dt.datetime,
               source_system: str = "quotes_api", source_interval: str = "1d",
               held: DataFrame | None = None, only_new: bool = False, fail_when_empty: bool = True) -> int:
    """Append the next incremental batch of ``feed`` to the raw table.

    Column names of the landed feed are normalised first; each symbol's
    mark comes from the raw rows already held (the lakehouse raw table, or
    ``held`` when the raw bars live elsewhere).  With ``only_new`` the batch
    is the first load of watched symbols that have no raw rows.  Fails when
    no row qualifies (unless ``fail_when_empty`` is off); returns the number
    of rows appended.
    """
    raw = held if held is not None else lake.read_or_empty(RAW_TABLE, schemas.RAW)
    normalized = ingest.normalize_columns(feed).withColumnRenamed("source_symbol", "symbol")
    batch = ingest.ingest_batch(normalized, raw, watchlist, run_time, source_system, source_interval,
                                only_new=only_new)
    if batch.isEmpty():
        if fail_when_empty:
            raise gates.GateError("no feed rows qualify for ingest")
        lake.ensure_table(RAW_TABLE, schemas.RAW, partition_by=("ingestion_date",))
        return 0
    appended = Observation("ingest_rows")
    counted = batch.select(*RAW_COLUMNS).observe(appended, F.count(F.lit(1)).alias("rows"))
    lake.append(counted, RAW_TABLE, partition_by=("ingestion_date",))
    return int(appended.get["rows"])


def read_clean(lake: Lakehouse) -> DataFrame:
    return lake.read_or_empty(CLEAN_TABLE, schemas.CLEAN).select(*CLEAN_COLUMNS)


def by_symbol(clean: DataFrame) -> DataFrame:
    """``clean`` dealt out by symbol for windows over each series: more bars give more tasks, not larger ones."""
    return clean.repartition(sorting_tasks(clean.sparkSession, clean.count()), "symbol")


def run_refine(lake: Lakehouse, raw: DataFrame | None = None, since: dt.date | None = None) -> dict[str, int]:
    """Conform, validate, de-duplicate and upsert raw bars into the clean table.

    The clean table is partitioned by symbol and only the partitions of
    symbols present in the batch are rewritten.  Rejects are appended once
    per ingest run: runs already recorded in the reject table are skipped,
    so neither a restarted job nor rows without a day, which every batch
    reads, double them.  ``since`` limits the batch to raw partitions ingested
    on or after that day, and the one of rows without a day.  The raw bars are
    scanned twice: for the newest versions and counts, and for rejects.
    Returns total, valid and rejected row counts of the batch.
    """
    if raw is None:
        raw = lake.read(RAW_TABLE, schemas.RAW)
    if since is not None:
        # The raw table is partitioned by ingestion day, so this prunes files.
        raw = raw.filter((F.col("ingestion_date") >= F.lit(since)) | F.col("ingestion_date").isNull())
    classified = quality.classified_bars(raw)
    dealt = classified.repartition(sorting_tasks(lake.spark, raw.count()), *versions.KEY)
    batch = saved(versions.counted_versions(dealt), "batch")
    upsert_clean(lake, versions.newest_of(batch))
    record_rejects(lake, classified)
    counts = batch.agg(F.sum("total").alias("total"), F.sum("valid").alias("valid")).first()
    total, valid = counts["total"] or 0, counts["valid"] or 0
    return {"total": total, "valid": valid, "rejected": total - valid}


def upsert_clean(lake: Lakehouse, newest: DataFrame, stored: DataFrame | None = None) -> None:
    """Newest-wins upsert of a batch's newest versions, saved rows, into the clean table.

    Only symbols that gain a bar or another version of one are written again.
    ``stored`` is the clean table as it stands, if the caller has read it already.
    """
    if not lake.exists(CLEAN_TABLE):
        lake.replace(newest.select(*CLEAN_COLUMNS), CLEAN_TABLE, partition_by=("symbol",), one_file_per_partition=True, settled=True)
        return
    stored = read_clean(lake) if stored is None else stored
    newest = saved(versions.taken_versions(stored, newest), "taken")
    if newest.isEmpty():
        return
    target = stored.join(newest.select("symbol").distinct(), "symbol", "left_semi")
    merged = versions.upsert_versions(target, newest).select(*CLEAN_COLUMNS)
    lake.replace(merged, CLEAN_TABLE, partition_by=("symbol",), one_file_per_partition=True)


def record_rejects(lake: Lakehouse, classified: DataFrame) -> None:
    """Append the batch's rejects, skipping ingest runs already recorded."""
    lake.ensure_table(REJECTS_TABLE, schemas.REJECTS)
    seen = lake.read(REJECTS_TABLE).select("ingestion_run_id").distinct()
    rejects = quality.reject_rows(classified).join(seen, "ingestion_run_id", "left_anti")
    lake.append(rejects.select(*schemas.REJECTS.fieldNames()), REJECTS_TABLE)


def run_gold(lake: Lakehouse) -> None:
    """Replace the daily feature and monthly bar tables from the clean table.

    The daily table is partitioned by year, so that later upkeep rewrites only
    the years that new or revised bars reach; files hold ranges of symbols.
    """
    clean = read_clean(lake)
    gates.require_rows(clean, CLEAN_TABLE)
    lake.replace(features.daily_features(by_symbol(clean)), DAILY_TABLE, partition_by=("year",), order_by=DAILY_ORDER)
    lake.replace(features.monthly_bars(clean), MONTHLY_TABLE)


def replace_symbols(lake: Lakehouse, name: str, rows: DataFrame, schema, symbols: DataFrame | None = None) -> None:
    """Replace the rows of ``symbols`` (default: those in ``rows``) by ``rows``; keep the others."""
    symbols = rows.select("symbol").distinct() if symbols is None else symbols
    current = lake.read_or_empty(name, schema)
    kept = current.join(symbols, "symbol", "left_anti")
    lake.replace(kept.unionByName(rows.select(*current.columns)), name)


def _merge_history(lake: Lakehouse, rows: DataFrame, merge) -> None:
    """``merge(stored, rows)`` in the months that ``rows`` forecast; other months stay untouched."""
    rows = saved(rows.withColumn("forecast_month", F.date_format("forecast_date", "yyyy-MM")), "history")
    stored = lake.read_or_empty(HISTORY_TABLE, schemas.HISTORY_STORED)
    stored = stored.join(rows.select("forecast_month").distinct(), "forecast_month", "left_semi")
    names = schemas.HISTORY_STORED.fieldNames()
    lake.replace(merge(stored.select(*names), rows.select(*names)), HISTORY_TABLE, partition_by=("forecast_month",))


def _store_newest(lake: Lakehouse, latest: DataFrame, metrics: DataFrame, status: DataFrame, symbols: DataFrame) -> None:
    """Replace the latest forecast, metrics and status of ``symbols``, and point the view at the result."""
    replace_symbols(lake, LATEST_TABLE, latest, schemas.LATEST, symbols)
    replace_symbols(lake, METRICS_TABLE, metrics, schemas.SERVING_METRICS, symbols)
    replace_symbols(lake, STATUS_TABLE, status, schemas.STATUS, symbols)
    lake.publish_view(LATEST_VIEW, LATEST_TABLE)


def run_publish(lake: Lakehouse, forecasts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Publish forecast runs to the serving tables, replaying them in run order.

    Symbol-runs with an invalid row are withheld and returned.  History is
    upserted on (symbol, forecast_date, horizon_day); latest, metrics and
    status are replaced for the symbols published; the latest view is
    re-pointed.  Publishing the same runs again changes no table.
    """
    published = saved(serving.published_rows(forecasts), "published")
    _merge_history(lake, serving.forecast_history(published),
                   lambda stored, rows: serving.newest_history(stored.unionByName(rows)))

    # An older run than the one a symbol's status names must not take its place again.
    held = lake.read_or_empty(STATUS_TABLE, schemas.STATUS).select(
        "symbol", F.struct(F.col("updated_ts").alias("run_ts"), "pipeline_run_id").alias("held"))
    newest = saved(serving.last_published_runs(published).join(held, "symbol", "left").filter(
        F.col("held").isNull() | (F.struct("run_ts", "pipeline_run_id") >= F.col("held"))).select("symbol"), "symbols")
    published = published.join(newest, "symbol", "left_semi")
    _store_newest(
        lake, serving.latest_forecasts(published),
        serving.serving_metrics(published, summaries).withColumnRenamed("run_ts", "loaded_ts"),
        serving.serving_status_table(serving.serving_status_rows(published, summaries)), newest)
    return saved(serving.gated_symbol_runs(forecasts), "withheld")


def publish_run(lake: Lakehouse, forecasts: DataFrame, summaries: DataFrame, publisher_run_id: str,
                published_at: dt.datetime) -> DataFrame:
    """Publish one forecast run under the publisher's own run id and time.

    Its rows replace stored ones of the same symbol, date and step.  Symbols
    with an invalid row are withheld, keep all their serving rows and are
    returned; those of other runs are untouched.  A published symbol without a
    summary loses its old metrics.  Repeating the call changes nothing.
    """
    stamp, run = timestamp_literal(published_at), F.lit(publisher_run_id)
    published = saved(serving.published_rows(forecasts), "published")

    def put_over(stored: DataFrame, rows: DataFrame) -> DataFrame:
        return stored.join(rows, list(serving.HISTORY_KEY), "left_anti").unionByName(rows)

    _merge_history(lake, serving.stamp_publication(serving.forecast_history(published), stamp, run), put_over)

    def stamped(rows: DataFrame, time: str) -> DataFrame:
        return rows.withColumns({time: stamp, "pipeline_run_id": run})

    metrics = serving.serving_metrics(published, summaries).withColumnRenamed("run_ts", "loaded_ts")
    status = serving.serving_status_table(serving.serving_status_rows(published, summaries))
    _store_newest(lake, stamped(serving.latest_forecasts(published), "exposed_ts"), stamped(metrics, "loaded_ts"),
                  stamped(status, "updated_ts"), published.select("symbol").distinct())
    return saved(serving.gated_symbol_runs(forecasts), "withheld")


#: What became of each watched symbol in each run.
REQUESTS_TABLE = "gold.forecast_requests"
#: Symbols that a forecast run left out, and symbol-runs withheld from publishing, with the reason.
DROPPED_TABLE = "gold.forecast_dropped"
WITHHELD_TABLE = "serving.withheld_runs"
SERVING_TABLES = (LATEST_TABLE, HISTORY_TABLE, METRICS_TABLE, STATUS_TABLE)


def run_audit(lake: Lakehouse, report_time: dt.datetime, audit_run_id: str,
              max_age_hours: float | None = None) -> DataFrame:
    """One PASS or FAIL row per symbol of the latest table.

    The rows are appended to the report table only if every symbol passes.
    Fails when a serving table is missing.
    """
    missing = [t for t in SERVING_TABLES if not lake.exists(t)]
    if missing:
        raise gates.GateError(f"serving tables missing: {missing}")
    latest, history, metrics, status = (lake.read(t) for t in SERVING_TABLES)
    report = saved(serving.quality_report(latest, history, metrics, status, report_time, audit_run_id, max_age_hours), "audit")
    if report.filter(F.col("quality_status") != "PASS").isEmpty():
        lake.ensure_table(REPORT_TABLE, schemas.QUALITY_REPORT)
        lake.append(report.select(*schemas.QUALITY_REPORT.fieldNames()), REPORT_TABLE)
    return report


def run_forecast(
    lake: Lakehouse,
    holidays: DataFrame,
    run_id: str,
    run_time: dt.datetime,
    symbols: list[str] | None = None,
    horizon: int = 30,
    min_std: float = 1e-4,
    horizons: DataFrame | None = None,
    only: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Train, select and forecast per symbol from the clean table, then write.

    With ``symbols`` given, every gate failure of a requested symbol raises
    (a series rule, fewer than 250 training rows, a flat forecast) and
    nothing is written.  Without it the job covers every clean symbol,
    leaves out the symbols that fail a gate and returns them.  The forecast
    and metrics tables are replaced only for the symbols forecast; the run
    log gets the run parameters, one ``cv_mae_<model>`` per candidate and
    the summary metrics and selected-model tag of each symbol.  ``horizons``
    (``symbol``, ``forecast_horizon``, e.g. the watchlist) sets per-symbol
    session counts; a missing or NULL one uses ``horizon``.  ``only``
    (``symbol``) limits a job that may leave out symbols.
    """
    from barlake.operators import calendar, forecasting, recursion, training

    clean = read_clean(lake)
    if symbols is not None:
        clean = clean.filter(F.col("symbol").isin(list(symbols)))
        found = {r["symbol"] for r in clean.select("symbol").distinct().collect()}
        if set(symbols) - found:
            raise gates.GateError(f"no clean bars for requested symbols: {sorted(set(symbols) - found)}")
    if only is not None:
        clean = clean.join(only.select("symbol").distinct(), "symbol", "left_semi")
    gates.require_rows(clean, CLEAN_TABLE)
    series = training.training_series(clean)
    violations = training.series_violations(series)
    train_all = training.training_rows(training.forecast_features(series))
    short = training.history_shortfall(clean, train_all, MIN_TRAINING_ROWS)
    if symbols is not None:
        gates.enforce(violations, "training series checks failed")
        gates.enforce(short, "fewer than 250 training rows")
    ok_series = series.join(violations.select("symbol"), "symbol", "left_anti")
    train = training.training_rows(training.forecast_features(ok_series))
    seg = training.with_segments(train, minimum=MIN_TRAINING_ROWS).persist()
    # One row per symbol, read by the calendar and by the forecast.
    state = saved(recursion.forecast_state(ok_series.join(seg.select("symbol").distinct(), "symbol", "left_semi"), seg), "state")
    last = state.select("symbol", "last_date")
    if horizons is not None:
        per_symbol = horizons.select("symbol", F.col("forecast_horizon").cast("int").alias("_fh")).dropDuplicates(
            ["symbol"]
        )
        last = last.join(per_symbol, "symbol", "left").withColumn(
            "_h", F.coalesce(F.col("_fh"), F.lit(int(horizon)))
        ).drop("_fh")
        sessions = calendar.future_sessions(last, holidays, "_h")
    else:
        sessions = calendar.future_sessions(last, holidays, horizon)
    result = forecasting.forecast(seg, state, sessions, run_id)
    # The forecast's lineage holds every fit and the recursion; it is cut
    # here so that gates, metrics and the run log plan against stored rows.
    checkpoint_root(lake.spark)
    fc = result["forecast"].checkpoint(eager=True)
    selected = result["selected"].checkpoint(eager=True)
    scores_all = result["scores"].checkpoint(eager=True)
    spread = fc.groupBy("symbol").agg(F.stddev_samp("pred_close").alias("pred_std"))
    flat = spread.filter(F.col("pred_std") < min_std)
    if symbols is not None:
        gates.enforce(flat, "flat forecast")
    fc = fc.join(flat.select("symbol"), "symbol", "left_anti")
    counts = seg.groupBy("symbol").agg(F.count(F.lit(1)).alias("train_rows"))
    metrics = (
        selected.join(spread, "symbol").join(counts, "symbol")
        .join(fc.select("symbol").distinct(), "symbol", "left_semi")
        .select("symbol", "selected_model", "best_cv_mae", "pred_std",
                F.col("train_rows").cast("bigint").alias("train_rows"), F.lit(run_id).alias("pipeline_run_id"))
    ).checkpoint(eager=True)
    replace_symbols(lake, FORECAST_TABLE, fc, fc.schema)
    replace_symbols(lake, FORECAST_METRICS_TABLE, metrics, metrics.schema)

    ts = timestamp_literal(run_time)
    forecast_rows = fc.groupBy("symbol").agg(F.count(F.lit(1)).cast("double").alias("forecast_rows"))
    params = metrics.join(forecast_rows, "symbol").select(
        "symbol",
        F.explode(F.array(
            F.struct(F.lit("forecast_horizon").alias("key"), F.col("forecast_rows").alias("v")),
            F.struct(F.lit("min_std_threshold").alias("key"), F.lit(float(min_std)).alias("v")),
            F.struct(F.lit("train_rows").alias("key"), F.col("train_rows").cast("double").alias("v")),
            F.struct(F.lit("feature_count").alias("key"), F.lit(float(len(FEATURE_COLUMNS))).alias("v")),
        )).alias("p"),
    ).select("symbol", F.lit("param").alias("kind"), "p.key", F.col("p.v").alias("value_num"),
             F.lit(None).cast("string").alias("value_text"))
    scores = scores_all.join(metrics.select("symbol"), "symbol", "left_semi").select(
        "symbol", F.lit("metric").alias("kind"), F.concat(F.lit("cv_mae_"), "model_name").alias("key"),
        F.col("cv_mae").alias("value_num"), F.lit(None).cast("string").alias("value_text"),
    )
    scores = scores.unionByName(forecast_rows.select(
        "symbol", F.lit("metric").alias("kind"), F.lit("forecast_rows").alias("key"),
        F.col("forecast_rows").alias("value_num"), F.lit(None).cast("string").alias("value_text"),
    ))
    summary = metrics.withColumn("run_ts", ts)
    from barlake.operators.serving import run_records

    log = (
        params.unionByName(scores)
        .withColumn("pipeline_run_id", F.lit(run_id)).withColumn("run_ts", ts)
        .unionByName(run_records(summary))
        .select(*schemas.RUN_LOG.fieldNames())
    )
    lake.ensure_table(RUN_LOG_TABLE, schemas.RUN_LOG)
    lake.append(log, RUN_LOG_TABLE)
    dropped = violations.select("symbol", F.col("rule").alias("reason")).unionByName(
        short.select("symbol", F.lit("short_history").alias("reason"))
    ).unionByName(flat.select("symbol", F.lit("flat_forecast").alias("reason")))
    return {"forecast": lake.read(FORECAST_TABLE), "metrics": lake.read(FORECAST_METRICS_TABLE), "dropped": dropped,
            "trained": selected.join(spread, "symbol")}


def forecast_requests(lake: Lakehouse, watchlist: DataFrame, holidays: DataFrame, run_id: str, run_time: dt.datetime,
                      min_std: float = 1e-4) -> DataFrame:
    """Forecast every active symbol of ``watchlist`` over its own horizon; returns what became of each.

    ``outcome`` is the first that applies of no_bars, bad_series, short_history
    and trained.  A failing symbol leaves the others as they are.  A flat
    forecast counts as trained, but no row of it is written.
    """
    from barlake.operators import training

    horizon = F.when(F.col("forecast_horizon") >= 1, F.col("forecast_horizon")).otherwise(30).cast("int")
    requested = saved(watchlist.filter("is_active").select("symbol", horizon.alias("forecast_horizon")), "requested")
    series = training.training_series(read_clean(lake).join(requested, "symbol", "left_semi"))
    bars = series.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"))
    rows = training.training_rows(training.forecast_features(series)).groupBy("symbol").agg(F.count(F.lit(1)).alias("train_rows"))
    broken = training.series_violations(series).select("symbol", F.lit(True).alias("broken")).distinct()
    outcome = (F.when(F.col("bars").isNull(), "no_bars").when(F.col("broken"), "bad_series")
               .when(F.col("train_rows") < MIN_TRAINING_ROWS, "short_history").otherwise("trained"))
    found = saved(requested.join(bars, "symbol", "left").join(rows, "symbol", "left").join(broken, "symbol", "left")
                  .withColumn("train_rows", F.coalesce("train_rows", F.lit(0)))
                  .select("symbol", "forecast_horizon", outcome.alias("outcome"), "train_rows"), "outcomes")
    fit = found.filter("outcome = 'trained'")
    if fit.isEmpty():
        trained = lake.spark.createDataFrame([], "symbol string, selected_model string, best_cv_mae double, pred_std double")
    else:
        trained = run_forecast(lake, holidays, run_id, run_time, min_std=min_std, horizons=fit, only=fit)["trained"]
    written = F.when((F.col("outcome") == "trained") & ~F.coalesce(F.col("pred_std") < min_std, F.lit(False)), F.col("forecast_horizon")).otherwise(0)
    log = found.join(trained, "symbol", "left").select(
        "symbol", "forecast_horizon", "outcome", "train_rows", written.cast("bigint").alias("forecast_rows"),
        "selected_model", "best_cv_mae", "pred_std")
    log = saved(log, "requests")
    lake.append(log.withColumn("pipeline_run_id", F.lit(run_id)), REQUESTS_TABLE)
    return log
