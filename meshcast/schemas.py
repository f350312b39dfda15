"""Declared schemas of inputs and stored tables."""

from pyspark.sql import types as T

GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("geometry", GEOMETRY),
    T.StructField("properties", T.StructType([T.StructField("value", T.StringType())])),
])

# The body of one landed GeoJSON file, as the JSON reader is asked to parse it.
GEOJSON_BODY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(FEATURE)),
    T.StructField("_corrupt_record", T.StringType()),
])

# A file as it lies in the landing folder.
RAW_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# One row per landed file: what the landing readers produce.
LANDING_FILES = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("doc_type", T.StringType()),
    T.StructField("features", T.ArrayType(FEATURE)),
    T.StructField("unparsed_body", T.StringType()),
])

# One manifest entry.
MANIFEST = T.StructType([
    T.StructField("basetime", T.StringType()),
    T.StructField("validtime", T.StringType()),
    T.StructField("elements", T.ArrayType(T.StringType())),
])

TARGET_TIMES = T.StructType([T.StructField("fetched_at", T.TimestampType(), False)] + MANIFEST.fields)

# Exported records of an archived copy.
RECORDS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("at_date", T.StringType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("min_temp", T.IntegerType()),
    T.StructField("max_temp", T.IntegerType()),
])

# Star schema written by the ingest.  first_run / first_file record which
# delivery added a dimension row, so change counts survive a repeated batch.
DATES = T.StructType([
    T.StructField("date_id", T.IntegerType(), False),
    T.StructField("valid_date", T.StringType(), False),
    T.StructField("first_run", T.StringType()),
    T.StructField("first_file", T.StringType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.IntegerType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("lat", T.DoubleType(), False),
    T.StructField("first_run", T.StringType()),
    T.StructField("first_file", T.StringType()),
])

# Partitioned by date_id; a stamp per measure says which issue wrote it.
TEMPERATURE = T.StructType([
    T.StructField("point_id", T.IntegerType(), False),
    T.StructField("min_temp", T.IntegerType()),
    T.StructField("max_temp", T.IntegerType()),
    T.StructField("min_temp_stamp", T.StringType()),
    T.StructField("max_temp_stamp", T.StringType()),
    T.StructField("date_id", T.IntegerType(), False),
])

ROWS_AFFECTED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("dates_inserted", T.LongType()),
    T.StructField("points_inserted", T.LongType()),
    T.StructField("facts_upserted", T.LongType()),
    T.StructField("run", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("bad_features", T.LongType()),
    T.StructField("run", T.StringType()),
])

COMMITS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
])

LAKE_POINTS = T.StructType([
    T.StructField("point_id", T.IntegerType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("lat", T.DoubleType(), False),
])

LAKE_TEMPERATURE = T.StructType([
    T.StructField("at_date", T.DateType(), False),
    T.StructField("point_id", T.IntegerType(), False),
    T.StructField("min_temp", T.IntegerType()),
    T.StructField("max_temp", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])
