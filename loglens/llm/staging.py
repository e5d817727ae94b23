"""Tables written once part-way through a job, and running totals over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from loglens.sources.storage import run_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it read back.

    Later steps then start from files that every executor can read, so a
    lost executor costs its own tasks and not the steps before.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bytes(df: DataFrame) -> Column:
    """About how many bytes each row of a table holds."""
    sizes = {"string": F.octet_length, "binary": F.octet_length}
    size = F.lit(0)
    for name, kind in df.dtypes:
        nested = kind.startswith(("array", "map", "struct"))
        of = (lambda c: F.octet_length(F.to_json(F.struct(c)))) if nested else sizes.get(kind, lambda c: F.lit(0))
        size = size + F.lit(16) + F.coalesce(of(F.col(name)), F.lit(0))
    return size.cast("bigint")


def sent_if_small(df: DataFrame, most: int, most_bytes: int = 100_000_000) -> DataFrame:
    """Measure a table and send it whole to every task of a join if it has at most ``most`` rows and ``most_bytes``.

    A larger one is left to Spark, which shuffles both sides. The table is read twice, so it should be a written one.
    """
    first = df.limit(most + 1).select(_bytes(df).alias("size"))
    n, size = first.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    return F.broadcast(df) if n <= most and size <= most_bytes else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal a small table whose rows stand for much work out to as many tasks as a shuffle has."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """These names, with underscores behind those that a column of ``df`` already has."""
    taken = {c.lower() for c in df.columns}
    return [next(n for n in (name + "_" * i for i in range(len(taken) + 1)) if n.lower() not in taken) for name in names]


def without(docs: DataFrame, ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """The documents whose doc_id is not in ``ids``; those without an id stay."""
    ids = staged(ids.select("doc_id").where("doc_id is not null").distinct(), "left_out")
    return docs.join(sent_if_small(ids, most), "doc_id", "left_anti").select(docs.columns)


def running_totals(df: DataFrame, order: Sequence[Column], values: dict[str, str], job: str) -> DataFrame:
    """Add, for each name in ``values``, the sum of that column over all rows before this one in a total order.

    Rows are range-partitioned and sorted. Each range sums its own rows, and
    the totals of the ranges before it come from a table with one row per
    range, so no task reads the whole table.
    """
    rows = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id())
    rows = staged(rows.withColumn("_range", F.shiftright("_at", _ROW_BITS)), job)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)

    def earlier(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    ranges = rows.groupBy("_range").agg(*(F.sum(c).alias(f"_sum_{n}") for n, c in values.items()))
    bases = {f"_base_{n}": earlier(f"_sum_{n}", before.orderBy("_range")) for n in values}
    inside = {n: earlier(c, before.partitionBy("_range").orderBy("_at")) for n, c in values.items()}
    # One row per range: its size is the number of shuffle partitions.
    out = rows.withColumns(inside).join(F.broadcast(ranges.select("_range", *(c.alias(n) for n, c in bases.items()))), "_range")
    return out.withColumns({n: F.col(n) + F.col(f"_base_{n}") for n in values}).drop("_at", "_range", *bases)
