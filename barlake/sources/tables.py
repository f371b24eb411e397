"""Reading landed tables and writing the lakehouse layers.

Tables are Parquet folders under one root, one folder per ``layer/table``.
Writes follow three patterns:

* append (raw bars, rejects, run logs, quality reports), optionally
  partitioned so later reads prune by partition;
* key-scoped replace: only the partitions present in the new rows are
  rewritten (dynamic partition overwrite), so forecasting or refining one
  set of symbols never wipes the others.  Because Spark refuses to
  overwrite files it is reading, the rows are staged first;
* whole replace of a small table without partitions: the new rows become a
  new version beside the old one, and readers take the newest version that is
  complete, so a job that stops midway leaves the table as it was;
* clustering: a rewrite of a table range-partitioned and sorted on its
  keys, which compacts files and co-locates rows for range pruning.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.operators import layout
from barlake.operators.gates import GateError
from barlake.session import file_system, local_path, parallelism, scratch_path, sorting_tasks

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_price_feed(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    symbols: list[str] | None = None,
    start: dt.date | None = None,
) -> DataFrame:
    """Landed vendor bars, optionally restricted to symbols and a start day; fails if none is left.

    Symbols match exactly, and values stay as they landed.  Bar stamps of a day are at its midnight or later, so both filters compare
    columns with literals, reach the Parquet scan and skip row groups.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if symbols is not None:
        df = df.filter(F.col("symbol").isin(list(symbols)))
    if start is not None:
        df = df.filter(F.col("date") >= F.lit(dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)))
    if df.isEmpty():
        raise GateError(f"no landed bars for {symbols or 'any symbol'} from {start or 'the first day'} on")
    return df


def table_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000) -> DataFrame:
    """The Parquet files at ``path``, a folder or a single file, as a stream of rows."""
    fs, found = file_system(spark, path)
    if fs.exists(found) and fs.getFileStatus(found).isFile():
        # Spark streams folders and patterns only; this pattern matches nothing but the file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """List the folders of a table in a few tasks instead of one for each folder.

    A table partitioned by symbol has as many folders as symbols.  Listing one
    takes less time than starting a task for it.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * parallelism(spark)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


class Lakehouse:
    """Parquet tables under ``root``, addressed as ``layer.table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        layer, _, table = name.partition(".")
        return f"{self.root}/{layer}/{table}" if table else f"{self.root}/{layer}"

    def exists(self, name: str) -> bool:
        path = self.path(name)
        lp = local_path(path)
        if lp is not None:
            return os.path.isdir(lp) and any(
                not f.startswith((".", "_")) or f == "_SUCCESS" for f in os.listdir(lp)
            )
        fs, found = file_system(self.spark, path)
        return fs.exists(found)

    def _versions(self, name: str) -> list[str]:
        """Complete versions of a table that is replaced whole, oldest first."""
        fs, found = file_system(self.spark, f"{self.path(name)}/version-*/_SUCCESS")
        return sorted(str(s.getPath().getParent().toString()) for s in fs.globStatus(found) or [])

    def files(self, name: str) -> str:
        """Folder that holds the current files of ``name``."""
        return (self._versions(name) or [self.path(name)])[-1]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read ``name``; a declared ``schema`` also fixes partition column types
        (inference would turn a numeric-looking ticker folder into a number)."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        with few_listing_tasks(self.spark):
            return reader.parquet(self.files(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def ensure_table(self, name: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> None:
        """Create ``name`` as an empty table of ``schema`` if it does not exist yet."""
        if self.exists(name):
            return
        writer = self.spark.createDataFrame([], schema).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = (),
                one_file_per_partition: bool = False, order_by: tuple[str, ...] = (), settled: bool = False) -> None:
        """Replace ``name``; with ``partition_by``, only the partitions in ``df``.

        ``df`` may read from ``name`` itself: the rows of a partitioned table
        are then staged under the shared checkpoint folder and copied in from
        there, and a table without partitions gets a new version.  Versions
        that other runs wrote are left for the store's own clean-up rules.
        ``one_file_per_partition`` hashes rows on the partition columns first;
        use it only where a partition's size is bounded (e.g. one symbol's
        daily bars).  ``order_by`` gives each file a range of these columns.
        ``settled`` says that ``df`` reads rows saved outside the table, which
        then need no staging.
        """
        def laid_out(rows: DataFrame) -> DataFrame:
            if not order_by and not one_file_per_partition:
                return rows
            tasks = sorting_tasks(self.spark, rows.count())
            if order_by:
                return rows.repartitionByRange(tasks, *order_by).sortWithinPartitions(*order_by)
            return rows.repartition(tasks, *partition_by)

        if not partition_by:
            number = 1 + max((int(v.rpartition("-")[2]) for v in self._versions(name)), default=0)
            df.write.mode("overwrite").parquet(f"{self.path(name)}/version-{number:010d}")
            return
        if settled or not (order_by or one_file_per_partition or self.exists(name)):
            (laid_out(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if self.exists(name) else "static")
             .partitionBy(*partition_by).parquet(self.path(name)))
            return
        # Staged as they come, in few files: only the table itself has a folder per partition.
        # Counting the rows and finding the ranges of ``order_by`` read them once more, so these are always staged.
        staged = scratch_path(self.spark, "stage")
        df.write.parquet(staged)
        rows = self.spark.read.schema(df.schema).parquet(staged)
        (laid_out(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
        self._remove(staged)

    def cluster(self, name: str, keys: tuple[str, ...], partition_by: tuple[str, ...] = (),
                schema: StructType | None = None) -> None:
        """Rewrite ``name`` range-partitioned and sorted on ``keys``.

        Range partitioning gives each output file a disjoint key range and
        the sort orders rows inside it, so Parquet min/max statistics prune
        row groups for key and range predicates.  The row multiset is
        unchanged.  Partitions are swapped only once all of them are written,
        so a job that stops early leaves the table as it was.
        """
        order = tuple(partition_by) + tuple(k for k in keys if k not in partition_by)
        self.replace(self.read(name, schema), name, partition_by, order_by=order)

    def write_grid(self, df: DataFrame, name: str, first: str, second: str, sides: tuple[int, int]) -> None:
        """Write ``df`` so that a filter on ``first`` alone, or on ``second`` alone, reads few files.

        Files form a grid: ranges of ``first`` with about equally many rows,
        each cut into such ranges of ``second``.  Neither column may be NULL.
        """
        across, down = sides
        order = ("_cell", first, second)
        cells = layout.grid_cells(df, first, second, across, down)
        self.replace(cells.repartitionById(across * down, F.col("_cell")).sortWithinPartitions(*order).drop("_cell"), name)

    def publish_view(self, view: str, name: str) -> None:
        """Give consumers a stable SQL name over the current files of ``name``.

        The table is registered in the session catalog as an external table
        over its current folder (dropping it removes only the registration), and the
        view is re-pointed at it, so SQL clients keep one name across runs.
        """
        source = f"{view}_source"
        self.spark.sql(f"DROP TABLE IF EXISTS {source}")
        self.spark.catalog.createTable(source, path=self.files(name), source="parquet")
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {source}")

    def _remove(self, staged: str) -> None:
        # Only folders made by this object in the same call are removed.
        lp = local_path(staged)
        if lp is not None:
            shutil.rmtree(lp, ignore_errors=True)
            return
        fs, found = file_system(self.spark, staged)
        fs.delete(found, True)
