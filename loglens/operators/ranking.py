"""Ordering and ranking of report rows.

A global rank is computed without moving the report into one task: the rows
are range-partitioned and sorted, each row's position inside its partition
comes from ``monotonically_increasing_id`` and the partition offsets from a
table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.lines import bucket_order_keys

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there by later steps."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise ValueError("a checkpoint folder is needed: set spark.checkpoint.dir")
        context.setCheckpointDir(configured)
    return df.checkpoint(eager=True)


def by_count_keys() -> list[Column]:
    """Most lines first, then the earlier second, then the bucket text."""
    h, m, s = bucket_order_keys("bucket")
    return [
        F.col("n").desc(),
        h.asc_nulls_last(),
        m.asc_nulls_last(),
        s.asc_nulls_last(),
        F.col("bucket").asc(),
    ]


def by_key_keys() -> list[Column]:
    """Bucket text in code point order, as a text key sorts: 12:00:10 before 12:00:4."""
    return [F.col("bucket").asc()]


def latest_first_keys() -> list[Column]:
    """Latest second first: hour, minute and second as numbers, each descending."""
    h, m, s = bucket_order_keys("bucket")
    return [h.desc_nulls_last(), m.desc_nulls_last(), s.desc_nulls_last(), F.col("bucket").asc()]


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """Add the 1-based position of each row under a total order, as a number of type ``kind``.

    The sorted rows are checkpointed so that the partition layout the
    offsets are computed from is the one the positions are read from.
    """
    mid = "_rank_mid"
    ranked = checkpointed(df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(mid), _ROW_BITS)
    offsets = (
        ranked.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        # One row per partition, so this window stays tiny.
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    row_in_part = F.col(mid).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ranked.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + row_in_part + 1).cast(kind))
        .drop(mid, "_part", "_offset")
    )


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row within its ``partition`` group, as INT."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their rank.

    Plans as a distributed take-ordered: each task keeps its own best ``k``
    rows, so only ``k`` rows per task reach the final merge.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one partition is bounded by k.
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_sums(df: DataFrame, order: Sequence[Column], values: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``values``, the sum of that whole number over all rows before this one in a total order.

    As in ``global_rank``, each sorted range sums its own rows, and what comes before it is taken from a table with one row
    per range.
    """
    mid = "_sum_mid"
    own = {f"_own_{name}": value.cast("long") for name, value in values.items()}
    rows = checkpointed(df.withColumns(own).orderBy(*order).withColumn(mid, F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright(F.col(mid), _ROW_BITS))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    parts = rows.groupBy("_part").agg(*(F.sum(f"_own_{n}").alias(f"_all_{n}") for n in values))
    parts = parts.select("_part", *(before(f"_all_{n}", earlier.orderBy("_part")).alias(f"_base_{n}") for n in values))
    inside = {n: before(f"_own_{n}", earlier.partitionBy("_part").orderBy(mid)) for n in values}
    # One row per range, so this side stays tiny.
    out = rows.withColumns(inside).join(F.broadcast(parts), "_part")
    out = out.withColumns({n: F.col(n) + F.col(f"_base_{n}") for n in values})
    return out.drop(mid, "_part", *own, *(f"_base_{n}" for n in values))
