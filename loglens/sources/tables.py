"""Declared schemas of the log tables and readers for them, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglens.sources.storage import is_directory, join_path

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("layout", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

LOG_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("thread", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("logger", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

LEVEL_RANGE = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("bounds", T.ArrayType(T.DoubleType())),
    ]
)

SYNTH_SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("min_string", T.IntegerType()),
        T.StructField("max_string", T.IntegerType()),
        T.StructField("min_symbol", T.IntegerType()),
        T.StructField("max_symbol", T.IntegerType()),
        T.StructField("duration_minutes", T.IntegerType()),
        T.StructField("max_count", T.LongType()),
        T.StructField("time_period_ms", T.LongType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("rng_init", T.LongType()),
        T.StructField("level_ranges", T.ArrayType(LEVEL_RANGE)),
    ]
)

SYNTH_PATTERNS_SCHEMA = T.StructType(
    [
        T.StructField("pattern_id", T.LongType()),
        T.StructField("pattern", T.StringType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "log_lines": LOG_LINES_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
    "log_records": LOG_RECORDS_SCHEMA,
    "synth_settings": SYNTH_SETTINGS_SCHEMA,
    "synth_patterns": SYNTH_PATTERNS_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one parquet table under ``root`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one parquet table under ``root`` as a stream of newly arriving files.

    A landing folder is watched as is; a table stored as a single file is
    watched through a one-entry glob, since the file source watches folders.
    """
    path = table_path(root, name)
    if not is_directory(spark, path):
        parent, _, leaf = path.rpartition("/")
        path = f"{parent}/{{{leaf}}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
