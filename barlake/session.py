"""Session helpers: shared checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor and
    the driver can reach.  Only a local-mode session without the setting
    gets a private temporary folder, which is then registered so that
    ``DataFrame.checkpoint`` uses it too.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote sessions have no local SparkContext; the server's setting rules.
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    configured = configured or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder of the cluster"
        )
    folder = tempfile.mkdtemp(prefix="barlake-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def application_id(spark: SparkSession) -> str:
    """Id of the running application (also without a local SparkContext)."""
    return spark.conf.get("spark.app.id", None) or spark.sparkContext.applicationId


def parallelism(spark: SparkSession) -> int:
    """Task slots to plan for: the default parallelism, else the shuffle partitions."""
    value = spark.conf.get("spark.default.parallelism", None)
    if value:
        return int(value)
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Bars that one task sorts at most, on average: so its memory stays the same however many bars there are.
BARS_PER_TASK = 1_500_000


def sorting_tasks(spark: SparkSession, bars: int) -> int:
    """Partitions to deal ``bars`` rows into before they are sorted: as in any shuffle, more for large tables."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-bars // BARS_PER_TASK))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/barlake/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later jobs start from the written rows: they don't compute them again,
    and a lost executor takes nothing with it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and ``path`` as it takes it: works for every store Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` or None for remote schemes."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The proof is a bounded count (``limit(max_rows + 1)``).  ``df`` is kept
    (memory, then disk) first, so the count and the join share one
    computation of it.  A frame over the bound is returned unbroadcast and
    the planner keeps a shuffle join.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def ensure_dir(path: str) -> None:
    """Create a local folder if ``path`` is local."""
    p = local_path(path)
    if p is not None:
        os.makedirs(p, exist_ok=True)
