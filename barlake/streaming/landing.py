"""Landing vendor download files in the raw bar table as they arrive.

A file's bars are parsed and appended by one task, so after a stop each file is
in the raw table whole or not at all.  A batch that is run again leaves out the
files whose names are there already.  A restart thus neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.columns import utc_day
from barlake.operators import landing
from barlake.plans import jobs
from barlake.sources.tables import Lakehouse

#: Files that held no bar, by the batch that read them.
EMPTY_FILES_TABLE = "bronze.empty_files"


def _append_files(lake: Lakehouse, files: DataFrame, batch_id: int) -> None:
    lake.ensure_table(jobs.RAW_TABLE, schemas.RAW, partition_by=("ingestion_date",))
    days = files.select(utc_day("landed_ts").alias("ingestion_date")).distinct()
    held = lake.read(jobs.RAW_TABLE, schemas.RAW).join(F.broadcast(days), "ingestion_date", "left_semi")
    new = files.join(held.select(F.col("ingestion_run_id").alias("file_name")).distinct(), "file_name", "left_anti")
    lake.append(landing.landed_bars(landing.file_lines(new)), jobs.RAW_TABLE, partition_by=("ingestion_date",))
    empty = landing.file_lines(files).filter(F.size("rows") == 0).select("file_name", "landed_ts", "symbol")
    lake.replace(empty.withColumn("batch_id", F.lit(batch_id)), EMPTY_FILES_TABLE, partition_by=("batch_id",))


def land_files(lake: Lakehouse, stream: DataFrame, checkpoint: str) -> None:
    """Append the bars of all files in ``stream`` to the raw table, until it is drained."""
    query = (
        stream.writeStream.foreachBatch(lambda files, batch_id: _append_files(lake, files, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
