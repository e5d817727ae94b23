"""Jobs over structured log records: rendering them as text logs and reporting on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import reports as R
from loglens.operators.render import render_records, split_into_lines
from loglens.sources.storage import run_folder
from loglens.sources.tables import read_table
from loglens.sources.text import write_logs


def render_log_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Render each distinct record as a line and write daily text folders under ``output``.

    Returns ``record_id, log_date, value``, the rows that were written.
    """
    path = output if output is not None else run_folder(spark, "render_log_records")
    rendered = render_records(read_table(spark, root, "log_records"))
    write_logs(rendered, path)
    return rendered


def log_records_reports(spark: SparkSession, root: str) -> DataFrame:
    """The four reports over the records rendered as lines, stacked as ``run_reports`` returns them."""
    lines = split_into_lines(render_records(read_table(spark, root, "log_records")))
    return R.stacked_from_summary(R.line_summary(lines))
