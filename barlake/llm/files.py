"""Binary files in shared storage, written and read inside Spark tasks.

Spark has no writer for raw bytes, so tasks write through ``pyarrow.fs``,
which speaks to local mounts, HDFS and object stores alike.  Every attempt
writes a file under a fresh name and reports it as a row.  Only the rows of
the attempt that Spark commits name files, so what a lost or repeated attempt
leaves behind is never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import scratch_path

#: Tables of ids up to this many rows (some 100 MB) are broadcast, larger ones shuffled.
BROADCAST_ROWS = 4_000_000


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri``; a bare path means a mounted folder."""
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str):
    """Open a new file of ``folder`` for writing; returns its URI and the stream."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    stream = system.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)
    return f"{folder.rstrip('/')}/{name}", stream


def open_file(uri: str):
    """Open ``uri`` for random access."""
    system, path = locate(uri)
    return system.open_input_file(path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later jobs start from the written rows: they don't compute them again,
    and a lost executor takes nothing with it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(ids: DataFrame) -> DataFrame:
    """``ids``, a written table of ids, marked for broadcast if its row count allows it."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
