import os

from barlake import cli
from barlake.plans import jobs
from barlake.sources.tables import Lakehouse


def test_stages_end_to_end(spark, small, tmp_root):
    """Ingest, refine, gold, forecast, publish and audit from the command line entry."""
    lake_root = os.path.join(tmp_root, "lake")
    lake = Lakehouse(spark, lake_root)
    lake.append(spark.read.parquet(f"{small}/raw_bars.parquet"), jobs.RAW_TABLE, partition_by=("ingestion_date",))
    when = "2027-01-01T00:00:00Z"
    assert cli.main(["ingest", "--lake", lake_root, "--landing", small, "--run-time", when])["rows"] > 0
    counts = cli.main(["refine", "--lake", lake_root])
    assert counts["total"] == counts["valid"] + counts["rejected"]
    cli.main(["gold", "--lake", lake_root])
    cli.main(["forecast", "--lake", lake_root, "--landing", small, "--run-time", when, "--run-id", "cli-run",
              "--symbols", "QZA"])
    row = spark.read.parquet(f"{small}/watchlist.parquet").filter("symbol = 'QZA'").first()
    horizon = row["forecast_horizon"] if row is not None and row["forecast_horizon"] is not None else 30
    assert lake.read(jobs.FORECAST_TABLE).count() == horizon
    cli.main(["publish", "--lake", lake_root, "--run-time", when])
    assert cli.main(["audit", "--lake", lake_root, "--run-time", when, "--run-id", "cli-audit"])["symbols"] == 1
