"""Profiles of log levels over any range of days, from stored daily summaries.

A summary describes the lines of one day and level: their exact number, a sketch of the distinct threads
(HyperLogLog) and one of the message lengths (KLL quantiles). Summaries merge, so lines that arrive later are summed up alone and
added to their days, and a range of days is answered without any line.

Each micro-batch writes new versions of the summaries of the days that it has lines for. The newest version of a day and level counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.parse import parse_logs, with_log_date, with_message_length
from loglens.sources.storage import join_path, run_folder
from loglens.sources.tables import stream_table
from loglens.streaming.sinks import finish_batch, finished_batches

_SUMMARIES = "log_date date, level string, n bigint, threads binary, lengths binary"
# Standard errors: 0.8% of the distinct threads, and 0.3% of the lines for a quantile's place.
_THREADS_SIZE = 14
_LENGTHS_SIZE = 1000
# The lines of one day and level are first summed up in so many parts, so that no task merges the sketches of all.
_PARTS = 64


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary per key from any number of them; a missing sketch stands for no values."""
    return summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.hll_union_agg("threads").alias("threads"),
        F.expr(f"kll_merge_agg_bigint(lengths, {_LENGTHS_SIZE})").alias("lengths"),
    )


def daily_summaries(lines: DataFrame) -> DataFrame:
    """The summary of each day and level among accepted lines: ``log_date, level, n, threads, lengths``.

    Copies of a line count each time; lines of files without a date in their name are left out.
    """
    parsed = with_message_length(with_log_date(parse_logs(lines, on_malformed="drop"))).where("log_date is not null")
    parts = parsed.groupBy("log_date", "level", (F.spark_partition_id() % _PARTS).alias("part")).agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("thread", _THREADS_SIZE).alias("threads"),
        F.expr(f"kll_sketch_agg_bigint(cast(message_length as bigint), {_LENGTHS_SIZE})").alias("lengths"),
    )
    return _merged(parts, "log_date", "level")


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """The newest summary of each day and level: ``log_date, level, n, threads, lengths``."""
    folders = [join_path(table, folder) for folder in finished_batches(spark, table).values()]
    if not folders:
        return spark.createDataFrame([], _SUMMARIES)
    stored = spark.read.schema(f"{_SUMMARIES}, version bigint").parquet(*folders)
    newest = F.max_by(F.struct("n", "threads", "lengths"), "version").alias("s")
    return stored.groupBy("log_date", "level").agg(newest).select("log_date", "level", "s.*")


def summary_writer(table: str):
    """A ``foreachBatch`` function that adds a batch of lines to the summaries of their days."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in finished_batches(spark, table):
            return
        name = uuid.uuid4().hex
        daily_summaries(batch).write.parquet(join_path(table, name, "added"))
        added = spark.read.schema(_SUMMARIES).parquet(join_path(table, name, "added"))
        before = read_summaries(spark, table).join(added.select("log_date", "level"), ["log_date", "level"], "left_semi")
        renewed = _merged(before.unionByName(added), "log_date", "level").withColumn("version", F.lit(batch_id).cast("bigint"))
        renewed.write.parquet(join_path(table, name, "summaries"))
        finish_batch(spark, table, batch_id, f"{name}/summaries")

    return write


def _quantile(share: float) -> Column:
    return F.expr(f"kll_sketch_get_quantile_bigint(lengths, {share}D)")


def level_profile(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Each level over the ``days`` days up to every day that has a summary.

    Returns ``log_date, level, n, threads, p50, p90, p99``. ``n`` is exact, ``threads`` an estimate of the distinct ones, and the quantiles are
    message lengths that occur.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    until = F.explode(F.sequence("log_date", F.date_add("log_date", days - 1)))
    ranges = summaries.withColumn("until", until).drop("log_date").withColumnRenamed("until", "log_date")
    ranges = ranges.join(summaries.select("log_date").distinct(), "log_date", "left_semi")
    return _merged(ranges, "log_date", "level").select(
        "log_date",
        "level",
        "n",
        F.hll_sketch_estimate("threads").cast("double").alias("threads"),
        *(_quantile(p / 100).alias(f"p{p}") for p in (50, 90, 99)),
    )


def rolling_level_profile(
    spark: SparkSession, root: str, table: str | None = None, days: int = 7, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Add the log lines that no earlier run has read to the stored summaries; profile each level day by day."""
    base = table if table is not None else run_folder(spark, "level_profiles")
    lines = stream_table(spark, root, "log_lines", max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(summary_writer(join_path(base, "summaries")))
    writer.option("checkpointLocation", join_path(base, "_checkpoint")).trigger(availableNow=True).start().awaitTermination()
    return level_profile(read_summaries(spark, join_path(base, "summaries")), days)
