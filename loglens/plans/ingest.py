"""Loading raw log lines into a parsed table partitioned by the file's date.

A store is a folder with two tables, each partitioned by ``log_date``:
``table=parsed`` holds the accepted lines and ``table=quarantine`` the text of
the rejected ones. One write fills both, so the raw text is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators import parse as P
from loglens.sources.storage import path_exists, run_folder
from loglens.sources.tables import read_table

PARSED_COLUMNS = [
    "source",
    "line_no",
    "log_date",
    "log_time",
    "level",
    "last_token",
    "thread",
    "logger",
    "message",
    "bucket",
]

_TEXT_COLUMNS = ["log_time", "level", "last_token", "thread", "logger", "message", "bucket", "value", "table"]
STORE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *(T.StructField(name, T.StringType()) for name in _TEXT_COLUMNS),
        T.StructField("log_date", T.DateType()),
    ]
)
STORE_PARTITIONS = ["table", "log_date"]


def stored_lines(lines: DataFrame) -> DataFrame:
    """Lines as a store keeps them: parsed fields for accepted lines, the text alone for rejected ones."""
    parsed = P.with_log_date(P.with_time_bucket(P.parse_logs(lines, on_malformed="keep")))
    rejected = F.col("level").isNull()
    return parsed.withColumns(
        {
            "table": F.when(rejected, "quarantine").otherwise("parsed"),
            "value": F.when(rejected, F.col("value")),
        }
    ).select(STORE_SCHEMA.names)


def read_store(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(output)


def read_parsed(spark: SparkSession, output: str) -> DataFrame:
    return read_store(spark, output).where("table = 'parsed'").select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return read_store(spark, output).where("table = 'quarantine'").select("source", "line_no", "value")


def _not_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The lines whose key is not in the store, of which only the days of these lines are read."""
    dated = P.with_log_date(lines)
    # At most one row per calendar day.
    days = [row.log_date for row in dated.select("log_date").distinct().collect()]
    same_days = F.col("log_date").isin([d for d in days if d is not None])
    if None in days:
        same_days = same_days | F.col("log_date").isNull()
    keys = stored.where(same_days).select(F.col("source").alias("_source"), F.col("line_no").alias("_line_no"))
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("line_no").eqNullSafe(F.col("_line_no"))
    return lines.join(keys, same, "left_anti")


def load_lines(spark: SparkSession, lines: DataFrame, output: str) -> None:
    """Add lines (source, line_no, value) to the store under ``output``.

    A line that is there already is not added again, so a load can be repeated, also
    after it was stopped half-way, and a late file joins the other files of
    its day. Loads of one store must not overlap in time.

    Copies are dropped on the raw rows before parsing, so the shuffle carries
    the narrowest rows. Rows are then dealt by day, busy days over several
    tasks, which keeps the number of files small.
    """
    if path_exists(spark, output):
        lines = _not_stored(lines, read_store(spark, output))
    rows = stored_lines(P.dedupe_lines(lines, ["source", "line_no"]))
    rows.hint("rebalance", *STORE_PARTITIONS).write.mode("append").partitionBy(*STORE_PARTITIONS).parquet(output)


def ingest_log_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Parse, de-duplicate and store the ``log_lines`` table; return the parsed table."""
    path = output if output is not None else run_folder(spark, "ingest_log_lines")
    load_lines(spark, read_table(spark, root, "log_lines"), path)
    return read_parsed(spark, path)
