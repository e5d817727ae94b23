"""Streaming jobs: lines arrive as files in any order with late copies; a stop and
restart from saved progress must give the batch result."""

from __future__ import annotations

import os

from conftest import normalize, table_dir
from pyspark.sql import functions as F

from loglens.operators import reports as R
from loglens.plans import ingest
from loglens.plans.records import render_log_records
from loglens.streaming import ingest as stream_ingest
from loglens.streaming import records as stream_records
from loglens.streaming import reports as stream_reports


def _land(spark, name, source_root, landing_root, pieces, first):
    """Split a table into ``pieces`` shuffled files and land the first ``first`` of them."""
    df = spark.read.parquet(os.path.join(source_root, f"{name}.parquet"))
    # Re-deliver some rows in a later file, on top of the copies already in the table.
    again = df.sample(fraction=0.05, seed=3)
    both = df.withColumn("_piece", F.pmod(F.xxhash64(*df.columns), F.lit(pieces))).unionByName(
        again.withColumn("_piece", F.lit(pieces - 1))
    )
    folder = os.path.join(landing_root, f"{name}.parquet")
    for i in range(first[0], first[1]):
        both.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


def test_stream_reports_survive_restart(spark, scratch_dir):
    src = table_dir("odd")
    landing = os.path.join(scratch_dir, "landing")
    out = {n: os.path.join(scratch_dir, n) for n in ("counts", "dist", "errors", "longest")}
    _land(spark, "log_lines", src, landing, 4, (0, 2))
    stream_reports.stream_level_counts(spark, landing, out["counts"], max_files_per_trigger=1)
    stream_reports.stream_error_intervals(spark, landing, out["errors"], max_files_per_trigger=1)
    _land(spark, "log_lines", src, landing, 4, (2, 4))
    counts = stream_reports.stream_level_counts(spark, landing, out["counts"], max_files_per_trigger=1)
    errors = stream_reports.stream_error_intervals(spark, landing, out["errors"], max_files_per_trigger=1)
    dist = stream_reports.stream_level_distribution(spark, landing, out["dist"])
    longest = stream_reports.stream_max_message_length(spark, landing, out["longest"])
    everything = spark.read.parquet(os.path.join(landing, "log_lines.parquet"))
    assert normalize(counts.collect()) == normalize(R.level_counts(everything).collect())
    batch_errors = R.rank_error_intervals(R.error_intervals(everything))
    assert normalize(errors.collect()) == normalize(batch_errors.collect())
    assert normalize(dist.collect()) == normalize(R.level_distribution(everything).collect())
    assert normalize(longest.collect()) == normalize(R.max_message_length(everything).collect())


def test_stream_ingest_equals_batch_ingest(spark, scratch_dir):
    src = table_dir("odd")
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "stream")
    _land(spark, "log_lines", src, landing, 3, (0, 1))
    stream_ingest.stream_ingest_log_lines(spark, landing, out, max_files_per_trigger=1)
    _land(spark, "log_lines", src, landing, 3, (1, 3))
    streamed = stream_ingest.stream_ingest_log_lines(spark, landing, out, max_files_per_trigger=1)
    batch = ingest.ingest_log_lines(spark, src, os.path.join(scratch_dir, "batch"))
    assert normalize(streamed.collect()) == normalize(batch.collect())
    q_stream = ingest.read_quarantine(spark, os.path.join(out, "store"))
    q_batch = ingest.read_quarantine(spark, os.path.join(scratch_dir, "batch"))
    assert normalize(q_stream.collect()) == normalize(q_batch.collect())


def test_stream_records_equal_batch(spark, scratch_dir):
    src = table_dir("odd")
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, "log_records", src, landing, 3, (0, 2))
    out_render = os.path.join(scratch_dir, "render")
    out_counts = os.path.join(scratch_dir, "counts")
    stream_ingest.stream_render_log_records(spark, landing, out_render, max_files_per_trigger=1)
    stream_records.stream_record_counts_per_minute(spark, landing, out_counts, max_files_per_trigger=1)
    _land(spark, "log_records", src, landing, 3, (2, 3))
    rendered = stream_ingest.stream_render_log_records(spark, landing, out_render, max_files_per_trigger=1)
    counts = stream_records.stream_record_counts_per_minute(spark, landing, out_counts, max_files_per_trigger=1)
    batch = render_log_records(spark, src, os.path.join(scratch_dir, "batch"))
    assert normalize(rendered.collect()) == normalize(batch.collect())
    records = spark.read.parquet(os.path.join(src, "log_records.parquet"))
    exact = (
        records.dropDuplicates(["record_id"])
        .groupBy(F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minute"), "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    assert normalize(counts.collect()) == normalize(exact.collect())
    text_lines = spark.read.option("lineSep", "\n").text(os.path.join(out_render, "logs")).count()
    assert text_lines == batch.select(F.sum(F.size(F.split("value", "\n")))).first()[0]
