"""Breakdown and registry jobs over ``log_lines`` and ``log_files`` under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.constants import PATTERN
from loglens.operators import breakdowns as B
from loglens.operators import messages as M
from loglens.operators import quality as Q
from loglens.sources.tables import read_table


def level_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines per file date and level."""
    return B.level_counts_by_day(read_table(spark, root, "log_lines"))


def error_intervals_by_day(spark: SparkSession, root: str, pattern: str = PATTERN) -> DataFrame:
    """Seconds ranked by matching ERROR lines within each file date."""
    return B.error_intervals_by_day(read_table(spark, root, "log_lines"), pattern)


def level_counts_by_host(spark: SparkSession, root: str, pattern: str = PATTERN) -> DataFrame:
    """Accepted and matching lines per host and level."""
    return B.level_counts_by_host(read_table(spark, root, "log_lines"), pattern)


def pattern_hit_rate_by_level(spark: SparkSession, root: str, pattern: str = PATTERN) -> DataFrame:
    """Per level: lines, matching lines and the share that match."""
    return B.pattern_hit_rate_by_level(read_table(spark, root, "log_lines"), pattern)


def longest_matching_messages(spark: SparkSession, root: str, pattern: str = PATTERN) -> DataFrame:
    """The matching lines with the longest message of each level."""
    return B.longest_matching_messages(read_table(spark, root, "log_lines"), pattern)


def log_file_registry_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Unregistered files, registered files without lines, and double registrations."""
    return Q.registry_gaps(read_table(spark, root, "log_lines"), read_table(spark, root, "log_files"))


def file_layout_check(spark: SparkSession, root: str) -> DataFrame:
    """Registered files whose lines use another layout than the registration states."""
    return Q.layout_check(read_table(spark, root, "log_lines"), read_table(spark, root, "log_files"))


def layout_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines in the regular layout with their thread, logger and message."""
    return M.layout_lines(read_table(spark, root, "log_lines"))


def recurring_error_messages(spark: SparkSession, root: str, min_lines: int = 2) -> DataFrame:
    """Kinds of ERROR messages that recur, with how often, where and when."""
    return M.recurring_error_messages(read_table(spark, root, "log_lines"), min_lines)


def fit_generator_settings(spark: SparkSession, root: str) -> DataFrame:
    """Generator settings that resemble the log of each host."""
    return M.generator_profile(read_table(spark, root, "log_lines"))
