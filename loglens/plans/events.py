"""Jobs over the ``events`` table: its reports as log lines, and what users do before an error.

Rendering a table whose report results are known gives a large input for
checking the report jobs at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import reports as R
from loglens.operators.paths import frequent_paths
from loglens.operators.render import events_as_lines
from loglens.sources.storage import run_folder
from loglens.sources.tables import read_table


def events_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``events`` table rendered as lines in the logger layout: ``event_id, value``."""
    return events_as_lines(read_table(spark, root, "events"))


def events_top_error_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Seconds of the rendered events log ranked by matching ERROR lines."""
    lines = events_log_lines(spark, root)
    return R.rank_error_intervals(R.error_intervals_of_rendered(lines))


def events_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """The four reports over the rendered events log, stacked, from one scan."""
    lines = events_log_lines(spark, root)
    return R.stacked_from_summary(R.line_summary(lines))


def event_paths_to_errors(
    spark: SparkSession, root: str, window_hours: float = 6, min_share: float = 0.05, output: str | None = None
) -> DataFrame:
    """Sequences of event types that many users go through before an error: ``path, n_users``."""
    folder = output if output is not None else run_folder(spark, "event_paths_to_errors")
    return frequent_paths(read_table(spark, root, "events"), folder, "error", window_hours, min_share)
