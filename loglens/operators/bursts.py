"""Rows of one key that follow one another closely, joined into bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.times import micros


def bursts(events: DataFrame, key: str, gap_seconds: float, counts: dict[str, Column]) -> DataFrame:
    """One row per longest run of a key's rows, each at most ``gap_seconds`` after the one before.

    Returns ``key, started_at, ended_at`` and, for each name in ``counts``, the sum of that number over the run. Rows need a
    time ``ts``; a null key is a key too.

    Time is cut into cells as wide as the gap. Rows in one cell always belong together, so they
    are summed before the shuffle, and only one row per key and cell is put in order.
    """
    if gap_seconds < 0:
        raise ValueError("gap_seconds must not be negative")
    gap = round(gap_seconds * 1_000_000)
    rows = events.select(F.col(key), "ts", micros("ts").alias("at"), *(c.alias(name) for name, c in counts.items()))
    cells = rows.groupBy(key, F.floor(F.col("at") / F.lit(max(gap, 1))).alias("cell")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        *(F.sum(name).alias(name) for name in counts),
    )
    in_time = Window.partitionBy(key).orderBy("cell")
    begins = F.coalesce((F.col("first") - F.lag("last").over(in_time) > gap).cast("int"), F.lit(1))
    numbered = cells.withColumn("begins", begins).withColumn("burst", F.sum("begins").over(in_time))
    return (
        numbered.groupBy(key, "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .drop("burst")
    )
