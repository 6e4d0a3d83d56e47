"""The rentals store: a columnar table at any Hadoop-compatible URI.

``write_rentals`` saves rentals as Parquet (or CSV) partitioned by the
calendar date of ``start_time`` in a ``start_date=`` folder per day; rows
with no start time go to Spark's NULL partition and come back as NULL.
Readers that filter on ``start_date`` skip every other folder (partition
pruning).  Parquet keeps every value as it is: microsecond timestamps,
leading and trailing spaces, empty strings versus NULL.

Before writing, rows are range-partitioned on (start date, rental id):
each task then writes to one or two date folders instead of every task
writing a small file into every folder, and a very busy day is still split
over several tasks because the rental id breaks up the range.

URIs are handed to Spark untouched (``file:``, ``hdfs:``, ``s3a:`` ...).
The default save mode refuses to write into an existing store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrip.schema import RENTAL_COLUMNS, RENTAL_SCHEMA

PARTITION_COLUMN = "start_date"


def write_rentals(
    df: DataFrame,
    uri: str,
    format: str = "parquet",
    partition_by_date: bool = True,
    mode: str = "errorifexists",
    partitions: int | None = None,
    max_rows_per_file: int = 5_000_000,
) -> None:
    """Save rentals at ``uri``; ``mode`` 'errorifexists' refuses an existing
    target.  No file holds more than ``max_rows_per_file`` rows."""
    out = df.select(*RENTAL_COLUMNS)
    writer_df = out
    if partition_by_date:
        out = out.withColumn(PARTITION_COLUMN, F.to_date("start_time"))
        keys = [F.col(PARTITION_COLUMN), F.col("rental_id")]
        writer_df = (
            out.repartitionByRange(partitions, *keys) if partitions else out.repartitionByRange(*keys)
        )
    writer = writer_df.write.mode(mode).format(format).option("maxRecordsPerFile", max_rows_per_file)
    if format == "csv":
        writer = (
            writer.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("emptyValue", '""')
        )
    if partition_by_date:
        writer = writer.partitionBy(PARTITION_COLUMN)
    writer.save(uri)


def load_rentals(spark: SparkSession, uri: str, format: str = "parquet") -> DataFrame:
    """Load a store written by ``write_rentals``: the ten rental columns in
    standard order (the partition column is dropped)."""
    reader = spark.read.format(format)
    if format == "csv":
        reader = (
            reader.schema(RENTAL_SCHEMA)
            .option("header", "true")
            # An unquoted empty field is NULL; a quoted "" is an empty string.
            .option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        )
    return reader.load(uri).select(*RENTAL_COLUMNS)


def store_roundtrip(df: DataFrame, uri: str, format: str = "parquet") -> DataFrame:
    """Write ``df`` to a new date-partitioned store at ``uri`` and return the
    rows loaded back from it."""
    write_rentals(df, uri, format=format, partition_by_date=True, mode="errorifexists")
    return load_rentals(df.sparkSession, uri, format=format)



# A round trip through the store gives back exactly the input rows.
ROUNDTRIP_SQL = "SELECT * FROM rentals"
