"""Line-level jobs over the ``log_lines`` table under a root folder.

Each function reads the table with its declared schema and returns a
DataFrame; the ones that keep a table also write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.constants import PATTERN
from loglens.operators import approx as A
from loglens.operators import multiline as M
from loglens.operators import parse as P
from loglens.operators import quality as Q
from loglens.operators import reports as R
from loglens.operators.changes import error_rate_changes
from loglens.operators.outages import outages
from loglens.operators.sampling import host_balanced_sample
from loglens.operators.templates import message_templates
from loglens.operators.timeline import error_incidents, merged_timeline, timed_heads
from loglens.sources.storage import run_folder
from loglens.sources.tables import read_table

_KEY = ["source", "line_no"]


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its parsed fields; rejected lines keep null fields."""
    parsed = P.parse_logs(log_lines(spark, root), on_malformed="keep")
    return parsed.select(
        "source", "line_no", "value", "log_time", "level", "last_token", "thread", "logger", "message"
    )


def line_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines with a one-second bucket: ``source, line_no, log_time, bucket``."""
    acc = P.with_time_bucket(P.accepted_lines(log_lines(spark, root)))
    return acc.where(F.col("bucket").isNotNull()).select("source", "line_no", "log_time", "bucket")


def pattern_matching_lines(spark: SparkSession, root: str, pattern: str = PATTERN) -> DataFrame:
    """Lines whose raw text contains ``pattern`` anywhere, unchanged."""
    return P.filter_pattern(log_lines(spark, root), pattern)


def error_lines(spark: SparkSession, root: str, level: str = "ERROR") -> DataFrame:
    """Accepted lines whose level is exactly ``level``, unchanged."""
    lines = log_lines(spark, root)
    return P.filter_level(P.accepted_lines(lines), level).select("source", "line_no", "value")


def line_message_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines with their last token and its length in code points."""
    acc = P.with_message_length(P.accepted_lines(log_lines(spark, root)))
    return acc.select("source", "line_no", "level", "last_token", "message_length")


def dedupe_log_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One row per physical line, written as a parquet table and read back."""
    path = output if output is not None else run_folder(spark, "dedupe_log_lines")
    P.dedupe_lines(log_lines(spark, root), _KEY).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def malformed_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Quarantine of rejected lines with their reason, written as a parquet table."""
    path = output if output is not None else run_folder(spark, "malformed_lines")
    Q.malformed_lines(log_lines(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def error_intervals_by_key(spark: SparkSession, root: str, pattern: str = PATTERN) -> DataFrame:
    """The error-interval report ranked by bucket text, the order a text key gives."""
    return R.rank_error_intervals_by_key(R.error_intervals(log_lines(spark, root), pattern))


def error_intervals_latest_first(spark: SparkSession, root: str, pattern: str = PATTERN) -> DataFrame:
    """The error-interval report ranked with the latest second first."""
    return R.rank_error_intervals_latest_first(R.error_intervals(log_lines(spark, root), pattern))


def top_error_intervals(spark: SparkSession, root: str, k: int = 10, pattern: str = PATTERN) -> DataFrame:
    """The ``k`` seconds with the most matching ERROR lines."""
    return R.top_error_intervals(R.error_intervals(log_lines(spark, root), pattern), k)


def assemble_multiline_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per logging call, stack-trace and other continuation lines joined in."""
    return M.assemble_events(log_lines(spark, root))


def merged_log_timeline(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The events of all files in order of time, written as a parquet table in that order."""
    path = output if output is not None else run_folder(spark, "merged_log_timeline")
    merged_timeline(log_lines(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def error_incidents_by_host(
    spark: SparkSession, root: str, gap_seconds: int = 60, pattern: str = PATTERN
) -> DataFrame:
    """Runs of ERROR events of each host that follow one another closely, with start, end and size."""
    return error_incidents(log_lines(spark, root), gap_seconds, pattern)


def approx_distinct_threads_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct threads per level."""
    return A.approx_distinct_threads(log_lines(spark, root))


def approx_message_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile message length per level."""
    return A.length_quantiles(log_lines(spark, root))


def approx_top_error_intervals(spark: SparkSession, root: str, k: int = 10, pattern: str = PATTERN) -> DataFrame:
    """Estimated top ``k`` seconds by matching ERROR lines, from a bounded sketch."""
    return A.approx_top_error_intervals(log_lines(spark, root), k, pattern)


def outages_across_hosts(spark: SparkSession, root: str, min_hosts: int = 2) -> DataFrame:
    """Periods in which error incidents of at least ``min_hosts`` hosts were open at the same time."""
    return outages(error_incidents(log_lines(spark, root)), min_hosts)


def error_rate_changes_by_host(spark: SparkSession, root: str, penalty: float = 5.0) -> DataFrame:
    """When each host's error rate changed, with the rate between the changes."""
    return error_rate_changes(timed_heads(log_lines(spark, root)), penalty)


def learn_message_templates(spark: SparkSession, root: str, min_lines: int = 10) -> DataFrame:
    """The fixed texts that messages are made of, with the number of messages of each."""
    return message_templates(log_lines(spark, root), min_lines)


def host_balanced_line_sample(spark: SparkSession, root: str, size: int = 100, seed: int = 42) -> DataFrame:
    """Lines of every level for reading through, from all hosts alike."""
    return host_balanced_sample(log_lines(spark, root), size, seed)
