"""The log reports kept current while lines stream in.

Lines are read as a stream of newly arriving files. The same operators as
the batch reports run on the stream; Spark keeps the running counts and
maxima in its state store, one small entry per level or second, and the
checkpoint folder makes restarts exact. Re-delivered copies count each time,
as in the batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglens.constants import PATTERN
from loglens.operators import reports as R
from loglens.sources.storage import join_path, run_folder
from loglens.sources.tables import stream_table
from loglens.streaming.sinks import read_result, run_complete_aggregate

LEVEL_COUNTS_SCHEMA = T.StructType([T.StructField("level", T.StringType()), T.StructField("n", T.LongType())])
DISTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
INTERVALS_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
MAX_LENGTH_SCHEMA = T.StructType(
    [T.StructField("level", T.StringType()), T.StructField("max_length", T.LongType())]
)


def _folders(spark: SparkSession, job: str, output: str | None) -> tuple[str, str]:
    base = output if output is not None else run_folder(spark, job)
    return join_path(base, "result"), join_path(base, "_checkpoint")


def stream_level_counts(
    spark: SparkSession, root: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-level counts of accepted lines, updated as line files arrive."""
    result, checkpoint = _folders(spark, "stream_level_counts", output)
    lines = stream_table(spark, root, "log_lines", max_files_per_trigger)
    run_complete_aggregate(R.level_counts(lines), result, checkpoint)
    return read_result(spark, result, LEVEL_COUNTS_SCHEMA)


def stream_level_distribution(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    pattern: str = PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-level, per-second counts of matching lines, updated as line files arrive."""
    result, checkpoint = _folders(spark, "stream_level_distribution", output)
    lines = stream_table(spark, root, "log_lines", max_files_per_trigger)
    run_complete_aggregate(R.level_distribution(lines, pattern), result, checkpoint)
    return read_result(spark, result, DISTRIBUTION_SCHEMA)


def stream_error_intervals(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    pattern: str = PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Seconds ranked by matching ERROR lines, re-ranked after every batch."""
    result, checkpoint = _folders(spark, "stream_error_intervals", output)
    lines = stream_table(spark, root, "log_lines", max_files_per_trigger)
    run_complete_aggregate(R.error_intervals(lines, pattern), result, checkpoint, finalize=R.rank_error_intervals)
    return read_result(spark, result, INTERVALS_SCHEMA)


def stream_max_message_length(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    pattern: str = PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Greatest matching message length per level, updated as line files arrive."""
    result, checkpoint = _folders(spark, "stream_max_message_length", output)
    lines = stream_table(spark, root, "log_lines", max_files_per_trigger)
    run_complete_aggregate(R.max_message_length(lines, pattern), result, checkpoint)
    return read_result(spark, result, MAX_LENGTH_SCHEMA)
