"""Tables that grow by one micro-batch at a time, each exactly once.

A stream that was stopped in the middle of a micro-batch runs it again.  Every
run of a batch adds its rows under a name of its own and then enters that name
in the table's log; readers take one finished run of each batch.  Nothing is
ever replaced or deleted, so a reader always finds whole batches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "batch long, run string"


def append_batch(rows: DataFrame, uri: str, batch_id: int) -> None:
    """Add the rows of micro-batch ``batch_id`` to the table at ``uri``."""
    run = uuid.uuid4().hex
    rows.withColumns({"batch": F.lit(batch_id).cast("long"), "run": F.lit(run)}).write.mode("append").parquet(f"{uri}/rows")
    log = rows.sparkSession.range(0, 1, 1, 1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(run).alias("run"))
    log.write.mode("append").parquet(f"{uri}/log")


def read_batches(spark: SparkSession, uri: str, schema: str, before: int | None = None, last_only: bool = False) -> DataFrame:
    """Rows of all batches at ``uri``, or of those before batch ``before``, or
    only of the last of these.  ``schema`` is that of the rows."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{uri}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if before is not None:
        log = log.where(F.col("batch") < before)
    runs = log.groupBy("batch").agg(F.min("run").alias("run"))
    if last_only:
        runs = runs.orderBy(F.col("batch").desc()).limit(1)
    rows = spark.read.schema(f"{schema}, batch long, run string").parquet(f"{uri}/rows")
    # One row for each micro-batch so far.
    return rows.join(F.broadcast(runs), ["batch", "run"], "left_semi").drop("batch", "run")
