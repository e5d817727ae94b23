"""Sequences of event types that many users go through before a certain event.

Paths grow from their end. A path that gets another type in front has at most as many users, so only the
frequent paths of one length are grown to the next. For each path, a projection holds the events that
can still stand in front of it, with the earliest end that the path then has:

1. Counting the users of each type in the projection tells which longer paths are frequent.
2. For each of these, the next event of the new type after an event gives that event's new end.

Time is cut into cells as long as the longest path may take. A path that ends in a cell starts there or in the cell
before, so every event belongs to two cells, and no task needs all events of a busy user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.times import micros
from loglens.sources.storage import join_path

_PATHS = "path array<string>, n_users bigint"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_next_end(rows: DataFrame, group: list[str], end: Column, window: int) -> DataFrame:
    """Set ``end`` to the next one in the group that begins later; keep rows that reach it within ``window``."""
    later = Window.partitionBy(*group).orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    # Later starts never have earlier ends, so the nearest start is the best one.
    rows = rows.withColumn("end", F.min(end).over(later))
    return rows.where(F.col("end") - F.col("at") <= window)


def frequent_paths(
    events: DataFrame, folder: str, last: str = "error", window_hours: float = 6, min_share: float = 0.05
) -> DataFrame:
    """Paths of event types that end in ``last``, with their users: ``path, n_users``.

    A user takes a path if they have events of its types in its order, each later than the one before, and all within
    ``window_hours``; other events may lie between. Paths of two or more types are returned if at least ``min_share`` of the users
    with a ``last`` event take them. Events without a user, time or type are left out, and repeated ones change nothing.

    ``folder`` is a new folder that keeps the paths and projections of each length.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    if window_hours < 0:
        raise ValueError("window_hours must not be negative")
    spark = events.sparkSession
    window = round(window_hours * 3_600_000_000)
    events = events.where("user_id is not null and ts is not null and event_type is not null")
    n_users = events.where(F.col("event_type") == last).select("user_id").distinct().count()

    at = micros("ts")
    own_cell = F.floor(at / F.lit(max(window, 1)))
    rows = events.select(
        "user_id", F.col("event_type").alias("type"), at.alias("at"), F.explode(F.array(own_cell, own_cell + 1)).alias("cell")
    )
    ends_here = (F.col("type") == last) & (F.floor(F.col("at") / F.lit(max(window, 1))) == F.col("cell"))
    rows = _with_next_end(rows, ["user_id", "cell"], F.when(ends_here, F.col("at")), window)
    rows = _written(rows.withColumn("path", F.array(F.lit(last))), join_path(folder, "projection-1"))

    found = []
    while True:
        length = len(found) + 2
        counts = rows.select("path", "type", "user_id").distinct().groupBy("path", "type").agg(F.count(F.lit(1)).alias("n_users"))
        frequent = _written(
            counts.where(F.col("n_users") / F.lit(n_users) >= min_share), join_path(folder, f"paths-{length}")
        )
        if frequent.isEmpty():
            break
        found.append(frequent.select(F.concat(F.array("type"), "path").alias("path"), "n_users"))
        # A type that is rare in front of a path stays rare when others are put between them.
        firsts = frequent.groupBy("path").agg(F.collect_list("type").alias("firsts"))
        grown = rows.join(firsts, "path").where(F.array_contains("firsts", F.col("type")))
        grown = grown.withColumn("first", F.explode("firsts")).drop("firsts")
        starts = F.when(F.col("type") == F.col("first"), F.col("end"))
        grown = _with_next_end(grown, ["user_id", "cell", "path", "first"], starts, window)
        grown = grown.withColumn("path", F.concat(F.array("first"), "path")).drop("first")
        rows = _written(grown, join_path(folder, f"projection-{length}"))

    out = spark.createDataFrame([], _PATHS)
    for paths in found:
        out = out.unionByName(paths)
    return out
