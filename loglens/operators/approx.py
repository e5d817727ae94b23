"""Reports over values too many to list, with bounded memory per group.

Distinct counts (HyperLogLog++) and the heaviest seconds (frequent items) come from
mergeable sketches that every task builds of its own rows. Quantiles of
lengths are exact: there are few different lengths, so these are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.constants import PATTERN
from loglens.operators.parse import (
    accepted_lines,
    filter_level,
    filter_pattern,
    parse_logs,
    with_message_length,
    with_time_bucket,
)
from loglens.operators.ranking import bucket_order_keys

# Relative standard deviation of the distinct-thread estimate.
DISTINCT_RSD = 0.01
# Items tracked by the frequent-items sketch; its count error is a small
# multiple of N / items, well under 0.1% of the lines at this size.
TOP_K_ITEMS_TRACKED = 100000
# Sketches are first merged into so many, then into one.
_MERGE_GROUPS = 256


def approx_distinct_threads(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct thread names per level: ``level, threads``."""
    parsed = parse_logs(lines, on_malformed="drop").where(F.col("thread").isNotNull())
    return parsed.groupBy("level").agg(F.approx_count_distinct("thread", rsd).cast("double").alias("threads"))


def length_quantiles(lines: DataFrame) -> DataFrame:
    """Per level, the line count and the 50th, 90th and 99th percentile message lengths.

    A percentile is the smallest length that the given share of lines does not exceed.
    """
    counts = with_message_length(accepted_lines(lines)).groupBy("level", "message_length").agg(F.count(F.lit(1)).alias("c"))
    level = Window.partitionBy("level")
    up_to = F.sum("c").over(level.orderBy("message_length"))
    counts = counts.withColumns({"up_to": up_to, "n": F.sum("c").over(level)})

    def percentile(p: int):
        return F.min(F.when(F.col("up_to") * 100 >= F.col("n") * p, F.col("message_length"))).alias(f"p{p}")

    return counts.groupBy("level").agg(F.max("n").alias("n"), percentile(50), percentile(90), percentile(99))


def approx_top_error_intervals(
    lines: DataFrame, k: int = 10, pattern: str = PATTERN, items_tracked: int = TOP_K_ITEMS_TRACKED
) -> DataFrame:
    """Estimated top ``k`` seconds by matching ERROR lines: ``bucket, n_est, rank``.

    One frequent-items sketch per task, merged in two steps so that no task
    receives them all; the result has at most ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    errors = with_time_bucket(filter_level(accepted_lines(lines), "ERROR")).where(F.col("bucket").isNotNull())
    hits = filter_pattern(errors, pattern)
    groups = hits.select("bucket", (F.spark_partition_id() % _MERGE_GROUPS).alias("part")).groupBy("part")
    sketches = groups.agg(F.expr(f"approx_top_k_accumulate(bucket, {int(items_tracked)})").alias("sketch"))
    merged = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {int(items_tracked)})").alias("sketch"))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("top"))
    rows = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("bucket"), F.col("t.count").cast("long").alias("n_est")
    )
    h, m, s = bucket_order_keys("bucket")
    order = [F.col("n_est").desc(), h.asc_nulls_last(), m.asc_nulls_last(), s.asc_nulls_last(), F.col("bucket")]
    # At most k rows, so ranking them in one partition is bounded by k.
    return rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
