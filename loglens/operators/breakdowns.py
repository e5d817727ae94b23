"""Report breakdowns: per file date, per host, hit rates and the longest lines.

All are aggregates with a partial stage before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import PATTERN
from loglens.functions import lines as L
from loglens.operators.parse import (
    accepted_lines,
    dedupe_lines,
    filter_level,
    filter_pattern,
    with_host,
    with_log_date,
    with_message_length,
    with_time_bucket,
)
from loglens.operators.ranking import by_count_keys, checkpointed, rank_within

_SMALL = 100_000  # levels, of some bytes each, that may be sent to every task


def level_counts_by_day(lines: DataFrame) -> DataFrame:
    """Accepted lines per file date and level: ``log_date, level, n``.

    The date comes from the file name, so a line written just before midnight
    counts under its file's day.
    """
    return (
        with_log_date(accepted_lines(lines))
        .groupBy("log_date", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def error_intervals_by_day(lines: DataFrame, pattern: str = PATTERN, level: str = "ERROR") -> DataFrame:
    """Matching ERROR lines per file date and second, ranked within each date.

    The ranking window is partitioned by date and holds at most one row per
    second of the day, whatever the number of lines.
    """
    errors = with_time_bucket(filter_level(accepted_lines(lines), level)).where(F.col("bucket").isNotNull())
    counts = (
        with_log_date(filter_pattern(errors, pattern))
        .groupBy("log_date", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return rank_within(counts, ["log_date"], by_count_keys()).select("log_date", "bucket", "n", "rank")


def level_counts_by_host(lines: DataFrame, pattern: str = PATTERN) -> DataFrame:
    """Accepted and matching lines per host and level: ``host, level, n, n_matching``."""
    acc = with_host(accepted_lines(lines))
    return acc.groupBy("host", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(L.matches(F.col("value"), pattern).cast("long")).alias("n_matching"),
    )


def pattern_hit_rate_by_level(lines: DataFrame, pattern: str = PATTERN) -> DataFrame:
    """Per level: accepted lines, matching lines and the share that match."""
    acc = accepted_lines(lines)
    counts = acc.groupBy("level").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(L.matches(F.col("value"), pattern).cast("long")).alias("n_matching"),
    )
    return counts.withColumn("hit_rate", (F.col("n_matching") / F.col("n")).cast("double"))


def longest_matching_messages(lines: DataFrame, pattern: str = PATTERN) -> DataFrame:
    """Matching lines whose message is the longest of their level, all ties kept.

    The maxima, one row per level, are computed first and counted. If they are
    few, every task gets them and only the winners are shuffled, to
    de-duplicate them.
    """
    accepted = with_message_length(accepted_lines(lines))
    longest = checkpointed(filter_pattern(accepted, pattern).groupBy("level").agg(F.max("message_length").alias("max_length")))
    if longest.count() <= _SMALL:
        longest = F.broadcast(longest)
    # One condition, so that only lines of the right length are searched for the pattern again.
    wins = F.when(F.col("message_length") == F.col("max_length"), L.matches(F.col("value"), pattern))
    winners = accepted.join(longest, "level").where(wins)
    return dedupe_lines(winners, ["source", "line_no"]).select(
        "level", "source", "line_no", "value", "last_token", "message_length"
    )
