"""Alerts for bursts of errors while structured log records stream in.

Each micro-batch adds its ERROR records to those of bursts that are still open, finds the bursts
among them, and gives out those that no record in time can join any more. It writes three tables to a
new folder:

- ``alerts``: the bursts that have ended
- ``open``: the error records of all other bursts, which the next batch starts from
- ``late``: the records that came too late

A short note under the batch's number then names the folder and the newest time so far. Only folders with a note
count, so a batch that is repeated after a failure starts from the same open records and gives out nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import micros
from loglens.operators.bursts import bursts
from loglens.sources.storage import join_path, run_folder
from loglens.sources.tables import LOG_RECORDS_SCHEMA, stream_table
from loglens.streaming.sinks import finish_batch, finished_batches

_ALERTS = "logger string, started_at timestamp_ntz, ended_at timestamp_ntz, n_errors bigint"
_OPEN = "record_id bigint, logger string, ts timestamp_ntz"


def _batches(spark: SparkSession, output: str) -> dict[int, tuple[str, int | None]]:
    """The folder and the newest time of every finished batch, in order."""
    notes = {n: note.split(" ") for n, note in finished_batches(spark, output).items()}
    return {n: (join_path(output, folder), int(newest) if newest else None) for n, (folder, newest) in notes.items()}


def _read(spark: SparkSession, folders: list[str], part: str, schema) -> DataFrame:
    paths = [join_path(folder, part) for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _folders(spark: SparkSession, output: str) -> list[str]:
    return [folder for folder, _ in _batches(spark, join_path(output, "batches")).values()]


def _error_bursts(records: DataFrame, gap_seconds: float) -> DataFrame:
    return bursts(records, "logger", gap_seconds, {"n_errors": F.lit(1)})


def alert_writer(output: str, gap_seconds: float, max_late_hours: float):
    """A ``foreachBatch`` function that keeps the batches under ``output``."""
    gap, late_by = round(gap_seconds * 1_000_000), round(max_late_hours * 3_600_000_000)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _batches(spark, output)
        if batch_id in done:
            return
        before, known = done[max(done)] if done else (None, None)
        name = uuid.uuid4().hex
        folder = join_path(output, name)
        newest = max((t for t in (known, batch.agg(F.max(micros("ts"))).first()[0]) if t is not None), default=None)
        errors = batch.where((F.col("level") == "ERROR") & F.col("ts").isNotNull())

        # Late is what was too old before this batch came, so the order inside a batch does not matter.
        too_late = F.lit(False) if known is None else micros("ts") < known - late_by
        errors.where(too_late).write.parquet(join_path(folder, "late"))

        new = errors.where(~too_late).select("record_id", "logger", "ts")
        records = _read(spark, [before] if before else [], "open", _OPEN).unionByName(new)
        records.dropDuplicates(["record_id"]).write.parquet(join_path(folder, "records"))
        records = _read(spark, [folder], "records", _OPEN)
        has_ended = F.lit(False) if newest is None else micros("ended_at") + gap < newest - late_by
        _error_bursts(records, gap_seconds).where(has_ended).write.parquet(join_path(folder, "alerts"))

        # All of a logger's records up to the end of its last ended burst belong to ended ones.
        ended = _read(spark, [folder], "alerts", _ALERTS)
        until = ended.groupBy(F.col("logger").alias("of")).agg(F.max("ended_at").alias("until"))
        over = F.col("logger").eqNullSafe(F.col("of")) & (F.col("ts") <= F.col("until"))
        records.join(until, over, "left_anti").write.parquet(join_path(folder, "open"))
        finish_batch(spark, output, batch_id, f"{name} {'' if newest is None else newest}")

    return write


def run_alerts(
    records: DataFrame, output: str, gap_seconds: float = 60, max_late_hours: float = 12, once: bool = True
):
    """Give out alerts for the bursts in a stream of log records; progress is kept under ``output``.

    A burst is a longest run of one logger's ERROR records, each at most ``gap_seconds`` after the one before. It is given out
    once, when no record at most ``max_late_hours`` behind the newest one can join it. With ``once`` the query handles
    what has arrived and stops; otherwise it keeps running. Either way the query is returned.
    """
    writer = records.writeStream.foreachBatch(alert_writer(join_path(output, "batches"), gap_seconds, max_late_hours))
    writer = writer.option("checkpointLocation", join_path(output, "_checkpoint"))
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts given out so far: ``logger, started_at, ended_at, n_errors``."""
    return _read(spark, _folders(spark, output), "alerts", _ALERTS)


def read_late(spark: SparkSession, output: str) -> DataFrame:
    """ERROR records that came too late to count, among them late copies of records that did count."""
    return _read(spark, _folders(spark, output), "late", LOG_RECORDS_SCHEMA)


def open_bursts(spark: SparkSession, output: str, gap_seconds: float = 60) -> DataFrame:
    """The bursts that later records may still join, in the form of alerts."""
    return _error_bursts(_read(spark, _folders(spark, output)[-1:], "open", _OPEN), gap_seconds)


def stream_error_alerts(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    gap_seconds: float = 60,
    max_late_hours: float = 12,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert for each burst of errors of a logger, with the arrived records as the whole input.

    The bursts still open at its end are returned too, but not stored as given out, so a later run with more records goes on
    from them.
    """
    base = output if output is not None else run_folder(spark, "stream_error_alerts")
    run_alerts(stream_table(spark, root, "log_records", max_files_per_trigger), base, gap_seconds, max_late_hours)
    return read_alerts(spark, base).unionByName(open_bursts(spark, base, gap_seconds))
