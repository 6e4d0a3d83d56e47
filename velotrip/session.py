"""Helpers that depend on the caller's SparkSession.

The library never creates or stops a session and never changes a setting
that is already set.  Two things need a session:

* a *shared folder* for lineage cuts (``checkpoint()``) and for the tables
  that jobs write.  It is the folder the cluster names in
  ``spark.checkpoint.dir``.  Only when that is unset and Spark runs in local
  mode (tests, a laptop) does the library pick a fresh local folder; on a
  cluster an unset checkpoint folder is an error, because a machine-local
  folder is not visible to executors.
* size-checked broadcasts: a side is broadcast only after counting that it
  holds at most a given number of rows; otherwise the planner's shuffle
  join is kept, with adaptive execution splitting skewed partitions.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default row bound for a broadcast side.  Small dimension tables (station
# register, per-file headers, per-station aggregates) sit far below it; the
# widest broadcast rows (a file path and a few numbers) stay near 100 bytes,
# so a broadcast stays within tens of megabytes.
BROADCAST_MAX_ROWS = 500_000

# Narrow rows that a task sorts or groups in some hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor "
            "can reach (for example an hdfs:// or s3a:// URI)"
        )
    folder = tempfile.mkdtemp(prefix="velotrip-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder; return it."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_uri(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location under the shared folder."""
    return f"{shared_dir(spark)}/velotrip/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, task_per_core: bool = False) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The written table cuts lineage: a lost executor costs a reread, never a
    recomputation of what came before, and a frame used twice is computed
    once.  With ``task_per_core`` the cluster writes no more files than it
    has cores, which suits the many small tables of a loop.
    """
    spark = df.sparkSession
    if task_per_core:
        df = df.coalesce(max(1, spark.sparkContext.defaultParallelism))
    uri = scratch_uri(spark, name)
    df.write.parquet(uri)
    return spark.read.schema(df.schema).parquet(uri)


def dealt_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` to as many
    tasks as it takes for each to get some ``ROWS_PER_TASK``."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check runs a small job (``limit(max_rows + 1).count()``) so the
    decision rests on the real size, not an estimate.  Above the bound the
    frame is returned unmarked and Spark plans a shuffle join.
    """
    rows = df.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(df)
    return df
