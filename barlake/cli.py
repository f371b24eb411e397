"""Command line for the pipeline stages, for ``spark-submit`` or a scheduler.

    spark-submit barlake/cli.py refine --lake s3a://bucket/lake
    python -m barlake.cli ingest --lake /data/lake --landing /data/landing --run-time 2027-01-04T22:00:00Z

Each stage reads its inputs from the lakehouse (and the landing folder for
ingest, forecasting calendars and publishing), runs its gates and writes.
The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are whatever the submitter sets.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barlake.operators import gates
from barlake.plans import jobs, nightly
from barlake.sources.tables import Lakehouse, read_table


def _instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="barlake")
    parser.add_argument("stage", choices=["ingest", "refine", "gold", "nightly", "forecast", "publish", "audit"])
    parser.add_argument("--lake", required=True, help="lakehouse root folder")
    parser.add_argument("--landing", help="folder of landed tables (feed_bars, watchlist, exchange_holidays, ...)")
    parser.add_argument("--run-time", default=None, help="ISO instant of the run; default now")
    parser.add_argument("--run-id", default="interactive")
    parser.add_argument("--symbols", default=None, help="comma-separated symbols (forecast)")
    parser.add_argument("--since", default=None, help="refine only raw partitions from this day")
    parser.add_argument("--max-age-hours", type=float, default=None, help="audit freshness limit")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"barlake-{args.stage}").getOrCreate()
    lake = Lakehouse(spark, args.lake)
    when = _instant(args.run_time or _now())
    result: dict = {"stage": args.stage}
    if args.stage == "ingest":
        result["rows"] = jobs.run_ingest(
            lake, read_table(spark, args.landing, "feed_bars"), read_table(spark, args.landing, "watchlist"), when
        )
    elif args.stage == "refine":
        since = dt.date.fromisoformat(args.since) if args.since else None
        result.update(jobs.run_refine(lake, since=since))
    elif args.stage == "gold":
        jobs.run_gold(lake)
    elif args.stage == "nightly":
        changed, silent = nightly.run_nightly(
            lake, read_table(spark, args.landing, "feed_bars"), read_table(spark, args.landing, "watchlist"), when
        )
        result.update(changed=changed.count(), nothing_landed=silent.count())
        lake.append(silent.withColumn("run_ts", F.lit(when).cast("timestamp")), nightly.SILENT_TABLE)
    elif args.stage == "forecast":
        symbols = args.symbols.split(",") if args.symbols else None
        watch = read_table(spark, args.landing, "watchlist")
        out = jobs.run_forecast(lake, read_table(spark, args.landing, "exchange_holidays"), args.run_id, when,
                                symbols=symbols, horizons=watch)
        dropped = out["dropped"].withColumn("pipeline_run_id", F.lit(args.run_id))
        lake.append(dropped, jobs.DROPPED_TABLE)
        result["dropped"] = dropped.count()
    elif args.stage == "publish":
        stamp, run = F.lit(when).cast("timestamp"), F.lit(args.run_id)
        # The gold tables hold each symbol's latest forecast, whichever run made it.
        gated = jobs.publish_run(
            lake,
            lake.read(jobs.FORECAST_TABLE).withColumns({"run_ts": stamp, "pipeline_run_id": run}),
            lake.read(jobs.FORECAST_METRICS_TABLE).withColumns({"run_ts": stamp, "pipeline_run_id": run}),
            args.run_id, when,
        )
        lake.append(gated, jobs.WITHHELD_TABLE)
        result["gated"] = gated.count()
    elif args.stage == "audit":
        report = jobs.run_audit(lake, when, args.run_id, args.max_age_hours)
        gates.require_rows(report, jobs.LATEST_TABLE)
        gates.enforce(report.filter("quality_status <> 'PASS'"), "serving audit failed")
        result["symbols"] = report.count()
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
