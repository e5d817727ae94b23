"""Exactly-once result tables for streaming aggregates.

A streaming aggregate in complete mode emits its whole (small) result every
micro-batch. Each batch is written to its own folder ``epoch=<batch_id>``;
a batch that is replayed after a failure rewrites the same folder, so the
write is idempotent, and readers take the newest finished epoch. Progress and
state live in the query's checkpoint folder, so a stopped query resumes where
it left off without losing or double-counting rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loglens.sources.storage import filesystem, join_path, path_exists, read_note, write_note

_EPOCH = "epoch="
_BATCH = "batch="

_DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Small stores then take only the disk space that they fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, since keys of rows seen are kept for ever.

    A query that already has a checkpoint goes on with the store it began with.
    """
    before = {name: spark.conf.get(name, None) for name in _DISK_STATE}
    for name, value in _DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def epoch_writer(output: str, finalize: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each complete result to ``output/epoch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result = finalize(batch) if finalize is not None else batch
        result.write.mode("overwrite").parquet(join_path(output, f"{_EPOCH}{batch_id}"))

    return write


def latest_epoch(spark: SparkSession, output: str) -> str | None:
    """The newest finished epoch folder under ``output``, or None."""
    fs, jpath = filesystem(spark, output)
    if not fs.exists(jpath):
        return None
    best = -1
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_EPOCH) and name[len(_EPOCH) :].isdigit():
            done = status.getPath().toString() + "/_SUCCESS"
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(done)):
                best = max(best, int(name[len(_EPOCH) :]))
    return join_path(output, f"{_EPOCH}{best}") if best >= 0 else None


def run_complete_aggregate(
    agg: DataFrame,
    output: str,
    checkpoint: str,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    once: bool = True,
):
    """Run a streaming aggregate in complete mode into versioned result folders.

    With ``once`` the query processes what is available and stops (a
    scheduled incremental run); otherwise it keeps running and the handle is
    returned.
    """
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(epoch_writer(output, finalize))
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(agg.sparkSession):
        query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_result(spark: SparkSession, output: str, schema) -> DataFrame:
    """The newest result of a streaming aggregate; empty before the first batch."""
    latest = latest_epoch(spark, output)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)


def finish_batch(spark: SparkSession, output: str, batch_id: int, note: str) -> None:
    """Mark a micro-batch as finished, as its last step; ``note`` says where its tables are."""
    write_note(spark, join_path(output, f"{_BATCH}{batch_id}"), note)


def finished_batches(spark: SparkSession, output: str) -> dict[int, str]:
    """The note of every finished micro-batch, in order."""
    if not path_exists(spark, output):
        return {}
    fs, path = filesystem(spark, output)
    names = [f.getPath().getName() for f in fs.listStatus(path)]
    numbers = sorted(int(n[len(_BATCH) :]) for n in names if n.startswith(_BATCH) and n[len(_BATCH) :].isdigit())
    return {n: read_note(spark, join_path(output, f"{_BATCH}{n}")) for n in numbers}
