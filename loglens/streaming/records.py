"""Counting structured log records per minute of event time while they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.sources.storage import join_path, run_folder
from loglens.sources.tables import stream_table
from loglens.streaming.sinks import read_result, run_complete_aggregate

PER_MINUTE_SCHEMA = T.StructType(
    [
        T.StructField("minute", T.TimestampNTZType()),
        T.StructField("level", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def records_per_minute(records: DataFrame) -> DataFrame:
    """Distinct records per minute of event time and level, levels compared as written.

    Every record counts however late it arrives, so no watermark bounds the
    state: the counts keep one entry per minute and level, and the
    de-duplication one key per record.
    """
    distinct = records.dropDuplicates(["record_id"])
    # Subtracting the seconds keeps the time whatever the session's zone.
    minute = F.expr("ts - make_dt_interval(0, 0, 0, extract(SECOND FROM ts))")
    return distinct.groupBy(minute.alias("minute"), F.col("level")).agg(F.count(F.lit(1)).alias("n"))


def stream_record_counts_per_minute(
    spark: SparkSession, root: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-minute, per-level record counts, updated as record files arrive."""
    base = output if output is not None else run_folder(spark, "stream_record_counts_per_minute")
    records = stream_table(spark, root, "log_records", max_files_per_trigger)
    run_complete_aggregate(records_per_minute(records), join_path(base, "result"), join_path(base, "_checkpoint"))
    return read_result(spark, join_path(base, "result"), PER_MINUTE_SCHEMA)
