"""Keeping a per-day level count table current as log files are registered.

Each run builds a new snapshot of the table: the rows of untouched days as they were,
and fresh counts of the days that new registrations touch. A snapshot also holds the
registrations it has handled. It counts only once its marker is written, as the
last step, so a run that stops part-way leaves the table as it was and is simply repeated.

Only lines of sources that belong to touched days are parsed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.parse import accepted_lines
from loglens.sources.storage import filesystem, join_path, make_dirs, path_exists, run_folder
from loglens.sources.tables import read_table

_COUNTS = "log_date date, level string, n bigint"
_HANDLED = "source string, log_date date, arrived_at timestamp_ntz"


def _snapshots(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the published snapshots, ascending."""
    fs, path = filesystem(spark, join_path(table, "published"))
    return sorted(int(f.getPath().getName()) for f in fs.listStatus(path)) if fs.exists(path) else []


def _read(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    published = _snapshots(spark, table)
    if not published:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(join_path(table, f"snapshot-{published[-1]}", part))


def _days(registrations: DataFrame) -> DataFrame:
    """A source's day is the smallest log_date among its registrations."""
    return registrations.groupBy("source").agg(F.min("log_date").alias("log_date"))


def write_snapshot(
    spark: SparkSession, lines: DataFrame, files: DataFrame, table: str, until: datetime | None = None
) -> int | None:
    """Write the next snapshot without publishing it; return its number, or None if no registration is new.

    Registrations that arrived after ``until`` are left for a later run; those without an arrival time
    count as arrived.
    """
    now = files.select("source", "log_date", "arrived_at").distinct()
    if until is not None:
        now = now.where(F.col("arrived_at").isNull() | (F.col("arrived_at") <= F.lit(until)))
    handled = _read(spark, table, "handled", _HANDLED)
    new = now.exceptAll(handled)
    if new.isEmpty():
        return None

    registered = handled.unionByName(new)
    sources = new.select("source").distinct()
    day = _days(registered)
    touched = day.unionByName(_days(handled)).join(sources, "source", "left_semi").select("log_date").distinct()
    to_count = day.join(touched, "log_date", "left_semi")
    own_lines = lines.join(to_count.select("source"), "source", "left_semi")
    per_source = accepted_lines(own_lines).groupBy("source", "level").agg(F.count(F.lit(1)).alias("n"))
    fresh = per_source.join(to_count, "source").groupBy("log_date", "level").agg(F.sum("n").alias("n"))
    kept = _read(spark, table, "counts", _COUNTS).join(touched, "log_date", "left_anti")

    number = max(_snapshots(spark, table), default=0) + 1
    while path_exists(spark, join_path(table, f"snapshot-{number}")):
        number += 1  # left by a run that stopped
    path = join_path(table, f"snapshot-{number}")
    kept.select("log_date", "level", "n").unionByName(fresh).write.parquet(join_path(path, "counts"))
    registered.write.parquet(join_path(path, "handled"))
    return number


def refresh_once(
    spark: SparkSession, lines: DataFrame, files: DataFrame, table: str, until: datetime | None = None
) -> bool:
    """Handle registrations that no run has handled; return False when there is none."""
    number = write_snapshot(spark, lines, files, table, until)
    if number is None:
        return False
    make_dirs(spark, join_path(table, "published", str(number)))
    return True


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The table as last published."""
    return _read(spark, table, "counts", _COUNTS)


def refresh_daily_level_counts(
    spark: SparkSession, root: str, table: str | None = None, until: datetime | None = None
) -> DataFrame:
    """Run one refresh of the per-day level counts over the tables under ``root``; return the table."""
    path = table if table is not None else run_folder(spark, "daily_level_counts")
    refresh_once(spark, read_table(spark, root, "log_lines"), read_table(spark, root, "log_files"), path, until)
    return read_counts(spark, path)
