"""Continuous ingestion of log lines and log records, exactly once across restarts.

Copies re-delivered in later batches are dropped with a streaming
de-duplication on the line's key (the key alone is kept in the state store).
Results go to Spark's file sink, whose commit log makes each batch appear
exactly once even when a batch is replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.parse import dedupe_lines
from loglens.operators.render import render_records
from loglens.plans.ingest import STORE_PARTITIONS, read_parsed, stored_lines
from loglens.sources.storage import join_path, run_folder
from loglens.sources.tables import stream_table
from loglens.streaming.sinks import state_on_disk


def _run_file_sink(df: DataFrame, fmt: str, path: str, checkpoint: str, partition_by: list[str], once: bool):
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
    )
    if fmt == "text":
        writer = writer.option("lineSep", "\n")
    if once:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(df.sparkSession):
        query = writer.start(path)
    if once:
        query.awaitTermination()
    return query


def stream_ingest_log_lines(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Parse arriving lines into the store under ``output``, laid out as a batch load leaves it.

    Raw lines are de-duplicated on ``(source, line_no)`` before they are parsed.
    Returns the parsed table.
    """
    base = output if output is not None else run_folder(spark, "stream_ingest_log_lines")
    lines = dedupe_lines(stream_table(spark, root, "log_lines", max_files_per_trigger), ["source", "line_no"])
    store = join_path(base, "store")
    _run_file_sink(stored_lines(lines), "parquet", store, join_path(base, "_checkpoint"), STORE_PARTITIONS, once)
    return read_parsed(spark, store)


def stream_render_log_records(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Render arriving records into daily text folders under ``output/logs``.

    A late record goes to the folder of its own date, however late. A second
    sink keeps ``record_id, log_date, value`` as a parquet table under
    ``output/rendered``, which is what this function returns.
    """
    base = output if output is not None else run_folder(spark, "stream_render_log_records")
    rendered = render_records(stream_table(spark, root, "log_records", max_files_per_trigger))
    _run_file_sink(
        rendered.select("log_date", "value"),
        "text",
        join_path(base, "logs"),
        join_path(base, "_checkpoints", "logs"),
        ["log_date"],
        once,
    )
    _run_file_sink(
        rendered, "parquet", join_path(base, "rendered"), join_path(base, "_checkpoints", "rendered"), [], once
    )
    return spark.read.schema("record_id BIGINT, log_date DATE, value STRING").parquet(join_path(base, "rendered"))
