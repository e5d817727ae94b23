"""Data-quality checks on log lines and the file registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import STANDARD_LEVELS, WITH_LOGGER, WITHOUT_LOGGER
from loglens.functions import lines as L
from loglens.operators.parse import dedupe_lines

_KEY = ["source", "line_no"]


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines the reports reject or cannot place, once per ``(source, line_no)``.

    Reasons, first failing check wins: ``too_few_tokens``, ``bad_time`` (no
    bucket) and ``unknown_level`` (not exactly ERROR, WARN, INFO or DEBUG).
    The reason is computed before de-duplication, so only rejected lines are
    shuffled.
    """
    line = L.clean_line(F.col("value"))
    tok = L.head_tokens(line)
    bucket = L.time_bucket(F.get(tok, 0))
    level = F.get(tok, 2)
    reason = (
        F.when(~L.is_accepted(tok), F.lit("too_few_tokens"))
        .when(bucket.isNull(), F.lit("bad_time"))
        .when(~level.isin(*STANDARD_LEVELS), F.lit("unknown_level"))
    )
    flagged = lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return dedupe_lines(flagged, _KEY).select("source", "line_no", "value", "reason")


def registry_gaps(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Sources that are unregistered, registered without lines, or registered twice.

    Both sides are first reduced to one row per source, so the join works on
    small per-file tables whatever the number of lines.
    """
    line_counts = (
        lines.select("source", "line_no")
        .distinct()
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    registrations = files.groupBy("source").agg(F.count(F.lit(1)).alias("n_registrations"))
    joined = line_counts.join(registrations, "source", "full_outer").select(
        "source",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_registrations", F.lit(0)).cast("long").alias("n_registrations"),
    )
    issues = F.array(
        F.when((F.col("n_lines") > 0) & (F.col("n_registrations") == 0), F.lit("unregistered")),
        F.when((F.col("n_registrations") > 0) & (F.col("n_lines") == 0), F.lit("empty")),
        F.when(F.col("n_registrations") > 1, F.lit("registered_twice")),
    )
    return (
        joined.withColumn("issue", F.explode(F.filter(issues, lambda x: x.isNotNull())))
        .select("source", "issue", "n_lines", "n_registrations")
    )


def layout_check(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compare each registered file's lines with the layout its registration states.

    Only lines that fit the regular layout are judged; a line has a logger or
    not. The per-line flags are computed before de-duplication, so only the
    key and two booleans are shuffled.
    """
    line = L.clean_line(F.col("value"))
    fits = L.fits_layout(line)
    fields = L.layout_fields(line)
    flags = lines.select(
        "source",
        "line_no",
        fits.alias("fits"),
        (fits & fields["logger"].isNotNull()).alias("has_logger"),
    )
    per_file = (
        dedupe_lines(flags, _KEY)
        .groupBy("source")
        .agg(
            F.sum(F.col("fits").cast("long")).alias("n_lines"),
            F.sum(F.col("has_logger").cast("long")).alias("n_with_logger"),
            F.sum((F.col("fits") & ~F.col("has_logger")).cast("long")).alias("n_without_logger"),
        )
    )
    registered = (
        files.where(F.col("layout").isNotNull())
        .groupBy("source")
        .agg(F.min("layout").alias("lo"), F.max("layout").alias("hi"))
        .select("source", F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.lit("conflict")).alias("layout"))
    )
    consistent = (
        F.when(F.col("layout") == WITH_LOGGER, F.col("n_without_logger") == 0)
        .when(F.col("layout") == WITHOUT_LOGGER, F.col("n_with_logger") == 0)
        .otherwise(F.lit(False))
    )
    return registered.join(per_file, "source").select(
        "source", "layout", "n_lines", "n_with_logger", "n_without_logger", consistent.alias("consistent")
    )
