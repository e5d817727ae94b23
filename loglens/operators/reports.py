"""The four log reports: lines per level, matching lines per level and second,
matching ERROR lines per second, and the longest matching message per level.

Each takes a table with a raw ``value`` column and returns a small aggregate.
Spark plans each as a partial aggregate before the shuffle and a final one
after it, so a level holding most lines (INFO) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import PATTERN
from loglens.functions import lines as L
from loglens.operators.parse import (
    accepted_lines,
    filter_level,
    filter_pattern,
    with_message_length,
    with_report_key,
    with_time_bucket,
)
from loglens.operators.ranking import by_count_keys, by_key_keys, global_rank, latest_first_keys, top_k


def level_counts(lines: DataFrame) -> DataFrame:
    """Accepted lines per level, with no pattern filter: ``level, n``."""
    return accepted_lines(lines).groupBy("level").agg(F.count(F.lit(1)).alias("n"))


def level_distribution(lines: DataFrame, pattern: str = PATTERN) -> DataFrame:
    """Matching lines per level and one-second bucket: ``level, bucket, key, n``."""
    matched = filter_pattern(accepted_lines(lines), pattern)
    counts = (
        with_time_bucket(matched)
        .where(F.col("bucket").isNotNull())
        .groupBy("level", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return with_report_key(counts).select("level", "bucket", "key", "n")


def error_intervals(lines: DataFrame, pattern: str = PATTERN, level: str = "ERROR") -> DataFrame:
    """Matching lines of one level per one-second bucket: ``bucket, n`` (unordered).

    The cheap level test runs before the regex.
    """
    errors = filter_level(accepted_lines(lines), level)
    bucketed = with_time_bucket(errors).where(F.col("bucket").isNotNull())
    return filter_pattern(bucketed, pattern).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))


def error_intervals_of_rendered(lines: DataFrame, pattern: str = PATTERN, level: str = "ERROR") -> DataFrame:
    """The same as ``error_intervals``, for lines that are computed rather than read.

    The tests are counted instead of filtered on, since a filter would be pushed below the
    rendering and compute each line once more for every condition.
    """
    bucketed = with_time_bucket(accepted_lines(lines))
    hit = (F.col("level") == level) & L.matches(F.col("value"), pattern) & F.col("bucket").isNotNull()
    return bucketed.groupBy("bucket").agg(F.count_if(hit).alias("n")).where("n > 0")


def max_message_length(lines: DataFrame, pattern: str = PATTERN) -> DataFrame:
    """Greatest message length per level among matching lines: ``level, max_length``.

    The true maximum, whatever the order in which lines arrive.
    """
    matched = with_message_length(filter_pattern(accepted_lines(lines), pattern))
    return matched.groupBy("level").agg(F.max("message_length").alias("max_length"))


def rank_error_intervals(intervals: DataFrame) -> DataFrame:
    """Rank buckets by count, most lines first; ties go to the earlier second."""
    return global_rank(intervals, by_count_keys()).select("bucket", "n", "rank")


def rank_error_intervals_by_key(intervals: DataFrame) -> DataFrame:
    """Rank buckets by their text, the order a text key gives."""
    return global_rank(intervals, by_key_keys()).select("bucket", "n", "rank")


def rank_error_intervals_latest_first(intervals: DataFrame) -> DataFrame:
    """Rank buckets with the latest second first."""
    return global_rank(intervals, latest_first_keys()).select("bucket", "n", "rank")


def top_error_intervals(intervals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` buckets with the most lines, ranked as in ``rank_error_intervals``."""
    return top_k(intervals, by_count_keys(), k).select("bucket", "n", "rank")


# ---------------------------------------------------------------------------
# All four reports from one scan.


def line_summary(lines: DataFrame, pattern: str = PATTERN) -> DataFrame:
    """One pass over the lines, grouped by ``level, bucket, matched``.

    Keeps the line count and the longest matching message of each group. Its
    size depends on the number of levels and seconds of the day, not on the
    number of lines, and every report can be rolled up from it.
    """
    acc = with_message_length(with_time_bucket(accepted_lines(lines)))
    hit = L.matches(F.col("value"), pattern)
    return (
        acc.withColumn("matched", hit)
        .groupBy("level", "bucket", "matched")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.when(F.col("matched"), F.col("message_length"))).alias("max_length"),
        )
    )


def reports_from_summary(summary: DataFrame, level: str = "ERROR") -> dict[str, DataFrame]:
    """Roll the four reports up from ``line_summary``."""
    with_bucket = summary.where(F.col("matched") & F.col("bucket").isNotNull())
    return {
        "level_counts": summary.groupBy("level").agg(F.sum("n").cast("long").alias("n")),
        "level_distribution": with_report_key(
            with_bucket.groupBy("level", "bucket").agg(F.sum("n").cast("long").alias("n"))
        ).select("level", "bucket", "key", "n"),
        "error_intervals": with_bucket.where(F.col("level") == F.lit(level))
        .groupBy("bucket")
        .agg(F.sum("n").cast("long").alias("n")),
        "max_message_length": summary.where(F.col("matched"))
        .groupBy("level")
        .agg(F.max("max_length").alias("max_length")),
    }


def stacked_from_summary(summary: DataFrame, level: str = "ERROR") -> DataFrame:
    """The four reports stacked as ``report, level, bucket, n, max_length``, in one pass.

    A rollup over the summary yields per-level rows (line counts and longest
    matching message) and per-level-and-second rows (matching counts, whose
    ``level`` slice is the error report) in a single aggregate, so the input is
    scanned once; a union of four roll-ups would scan it four times, since each
    branch gets its own filters pushed into the scan.
    """
    hit = F.col("matched") & F.col("bucket").isNotNull()
    rolled = (
        summary.rollup("level", "bucket")
        .agg(
            F.sum("n").cast("long").alias("n_all"),
            F.sum(F.when(hit, F.col("n"))).cast("long").alias("n_hit"),
            F.max(F.when(F.col("matched"), F.col("max_length"))).alias("longest"),
            F.grouping_id().alias("gid"),
        )
        .where(F.col("gid") < 3)
    )
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("long")

    def row(report, lv, bucket, n, longest):
        return F.struct(
            F.lit(report).alias("report"), lv.alias("level"), bucket.alias("bucket"), n.alias("n"),
            longest.alias("max_length"),
        )

    per_level = F.col("gid") == 1
    per_second = (F.col("gid") == 0) & F.col("bucket").isNotNull() & (F.col("n_hit") > 0)
    candidates = F.array(
        F.when(per_level, row("level_counts", F.col("level"), null_s, F.col("n_all"), null_l)),
        F.when(
            per_level & F.col("longest").isNotNull(),
            row("max_message_length", F.col("level"), null_s, null_l, F.col("longest")),
        ),
        F.when(per_second, row("level_distribution", F.col("level"), F.col("bucket"), F.col("n_hit"), null_l)),
        F.when(
            per_second & (F.col("level") == F.lit(level)),
            row("error_intervals", null_s, F.col("bucket"), F.col("n_hit"), null_l),
        ),
    )
    return rolled.select(F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("r")).select("r.*")


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack the four reports as ``report, level, bucket, n, max_length``."""
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("long")
    parts = [
        reports["level_counts"].select(
            F.lit("level_counts").alias("report"), "level", null_s.alias("bucket"), "n", null_l.alias("max_length")
        ),
        reports["level_distribution"].select(
            F.lit("level_distribution").alias("report"), "level", "bucket", "n", null_l.alias("max_length")
        ),
        reports["error_intervals"].select(
            F.lit("error_intervals").alias("report"), null_s.alias("level"), "bucket", "n", null_l.alias("max_length")
        ),
        reports["max_message_length"].select(
            F.lit("max_message_length").alias("report"),
            "level",
            null_s.alias("bucket"),
            null_l.alias("n"),
            "max_length",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
