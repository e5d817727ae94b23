"""What log lines say: their layout fields, recurring error messages, and the profile of each host's log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import PATTERN
from loglens.functions import lines as L
from loglens.operators.parse import dedupe_lines, parse_logs, with_host, with_log_date

_PROFILE_LEVELS = ("ERROR", "WARN", "DEBUG", "INFO")
_DAY_MS = 86_400_000


def layout_lines(lines: DataFrame) -> DataFrame:
    """Lines in the regular layout, split into thread, logger and message; copies stay."""
    parsed = parse_logs(lines, on_malformed="keep").where(F.col("message").isNotNull())
    return parsed.select("source", "line_no", "thread", "logger", "message")


def recurring_error_messages(lines: DataFrame, min_lines: int = 2, pattern: str = PATTERN) -> DataFrame:
    """ERROR messages grouped by template, with how often, where and when each occurs.

    A template is the message with matches of ``pattern`` as ``<*>`` and runs of digits
    as ``#``. Returns template, n, n_hosts, first_date and last_date.
    """
    parsed = parse_logs(dedupe_lines(lines), on_malformed="keep")
    errors = parsed.where((F.col("level") == "ERROR") & F.col("message").isNotNull())
    template = F.regexp_replace(F.regexp_replace("message", pattern, "<*>"), "[0-9]+", "#")
    found = with_log_date(with_host(errors)).groupBy(template.alias("template"))
    return found.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("host").alias("n_hosts"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
    ).where(F.col("n") >= min_lines)


def generator_profile(lines: DataFrame, pattern: str = PATTERN) -> DataFrame:
    """Generator settings that resemble each host's log: volume, period, share of pattern hits and level ranges."""
    parsed = parse_logs(dedupe_lines(lines), on_malformed="keep").where(F.col("level").isin(*_PROFILE_LEVELS))
    counts = with_log_date(with_host(parsed)).groupBy("host").agg(
        F.count(F.lit(1)).alias("max_count"),
        F.count_distinct("log_date").alias("days"),
        F.count_if(L.matches(F.col("value"), pattern)).alias("hits"),
        *(F.count_if(F.col("level") == name).alias(name) for name in _PROFILE_LEVELS),
    )
    before, ranges = F.lit(0), []
    for name in _PROFILE_LEVELS:
        after = before + F.col(name)
        bounds = F.array(before / F.col("max_count"), after / F.col("max_count"))
        # Draws lie below 1, so a range at 2 is never hit.
        bounds = F.when(F.col(name) > 0, bounds).otherwise(F.array(F.lit(2.0), F.lit(2.0)))
        ranges.append(F.struct(F.lit(name.lower()).alias("level"), bounds.alias("bounds")))
        before = after
    period = F.when(F.col("days") > 0, F.floor(F.lit(_DAY_MS) * F.col("days") / F.col("max_count")).cast("long"))
    return counts.select(
        "host",
        "max_count",
        period.alias("time_period_ms"),
        (F.col("hits") / F.col("max_count")).alias("frequency"),
        F.array(*ranges).alias("level_ranges"),
    )
