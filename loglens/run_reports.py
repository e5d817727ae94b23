"""Command: the four log reports over text logs.

    spark-submit loglens/run_reports.py <input> <output> [--settings FILE] [--table]

``input`` is a file, folder or glob of text logs, whose lines end at a line feed, a carriage return or both; with
``--table`` it is a Parquet table with a ``value`` column, one line per row. Each report becomes a folder under
``output``. Without settings the default pattern is searched. Settings name patterns and the folders of their reports:

    [{"pattern": "time(d )?out", "folder": "timeouts", "names": {"error_intervals": "worst_seconds"}}]

The reports then go to ``output/timeouts``, and malformed patterns are listed in ``output/malformed_patterns``. The
command ends with a failure status if an argument or the input is missing, a report folder exists, or a report fails.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loglens.constants import REPORT_NAMES
from loglens.plans.pattern_reports import read_requests, reports_by_pattern
from loglens.plans.reports import run_reports
from loglens.sources.storage import join_path, path_exists, read_note
from loglens.sources.text import read_logs


def main(arguments: Sequence[str] | None = None) -> DataFrame:
    """Run the command; return the reports stacked, for callers in Python."""
    parser = argparse.ArgumentParser(prog="run_reports", description="Write the four log reports over text logs.")
    parser.add_argument("input", help="file, folder or glob of text logs")
    parser.add_argument("output", help="folder that receives one folder per report")
    parser.add_argument("--settings", help="JSON file with search patterns and the folders of their reports")
    parser.add_argument("--table", action="store_true", help="the input is a Parquet table with a column named value")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("loglens reports").getOrCreate()
    lines = spark.read.parquet(given.input) if given.table else read_logs(spark, given.input, any_line_end=True)
    if given.settings is None:
        existing = [name for name in REPORT_NAMES if path_exists(spark, join_path(given.output, name))]
        if existing:
            raise FileExistsError(f"{given.output} already holds {', '.join(existing)}")
        return run_reports(spark, lines, given.output)
    settings = read_note(spark, given.settings)
    if settings is None:
        raise FileNotFoundError(given.settings)
    return reports_by_pattern(spark, lines, read_requests(settings), given.output)


if __name__ == "__main__":
    main()
