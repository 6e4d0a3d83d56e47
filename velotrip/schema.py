"""The rentals data model.

A rental is one trip.  Column names and their order are those of the trip
export files; every field is nullable and nothing is validated on load.
Times are wall-clock values with no zone, so they are ``timestamp_ntz``:
the hour of a trip is the hour written in the file whatever the session
time zone is.
"""

from pyspark.sql import types as T

# The ten rental columns, in the order of the export files' standard header.
RENTAL_COLUMNS = (
    "rental_id",
    "user_id",
    "age",
    "gender",
    "start_time",
    "end_time",
    "start_station",
    "end_station",
    "duration_minutes",
    "price",
)

RENTAL_SCHEMA = T.StructType(
    [
        T.StructField("rental_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("start_time", T.TimestampNTZType(), True),
        T.StructField("end_time", T.TimestampNTZType(), True),
        T.StructField("start_station", T.StringType(), True),
        T.StructField("end_station", T.StringType(), True),
        T.StructField("duration_minutes", T.IntegerType(), True),
        T.StructField("price", T.DoubleType(), True),
    ]
)

# Rider age bands: inclusive (low, high, label).  Every other age, including
# under-18s, outliers and NULL, falls into OTHER_AGE_BAND.
AGE_BANDS = ((18, 30, "18-30"), (31, 40, "31-40"), (41, 50, "41-50"))
OTHER_AGE_BAND = "51+"

# Timestamp text format of the export files.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType(), True),
        T.StructField("station_name", T.StringType(), True),
        T.StructField("district", T.StringType(), True),
        T.StructField("capacity", T.IntegerType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("opened_on", T.DateType(), True),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
    + list(RENTAL_SCHEMA.fields)
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# What a station's docks report.
DOCK_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.LongType(), True),
        T.StructField("reported_at", T.TimestampNTZType(), True),
        T.StructField("station_id", T.LongType(), True),
        T.StructField("bikes_available", T.IntegerType(), True),
    ]
)
