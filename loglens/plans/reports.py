"""Report jobs: read log lines, compute a report and write it as a folder.

``lines`` is either a path (file, folder or glob) of plain-text logs or a
DataFrame with a raw ``value`` column. A job materializes its small result
once with a reliable checkpoint, writes the report folder from it and returns
it, so the input is scanned only once.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.constants import PATTERN, REPORT_NAMES
from loglens.operators import reports as R
from loglens.sources.reports import read_report, write_report
from loglens.sources.storage import finish_move, join_path, path_exists, read_note, run_folder, write_note
from loglens.sources.tables import read_table
from loglens.sources.text import read_logs


def _lines(spark: SparkSession, lines: DataFrame | str) -> DataFrame:
    return read_logs(spark, lines) if isinstance(lines, str) else lines


def _output(spark: SparkSession, output: str | None, job: str) -> str:
    return output if output is not None else run_folder(spark, job)


def level_counts_report(
    spark: SparkSession, lines: DataFrame | str, output: str | None = None, sep: str = "\t", single_file: bool = False
) -> DataFrame:
    """Count accepted lines per level and write ``level<TAB>n``; fails if ``output`` exists."""
    report = R.level_counts(_lines(spark, lines)).checkpoint(eager=True)
    write_report(report.select("level", "n"), _output(spark, output, "level_counts"), sep, ["level"], single_file)
    return report


def level_distribution_report(
    spark: SparkSession,
    lines: DataFrame | str,
    output: str | None = None,
    pattern: str = PATTERN,
    sep: str = "\t",
    single_file: bool = False,
) -> DataFrame:
    """Count matching lines per level and second; write ``key<TAB>n`` in the order of key, then n."""
    report = R.level_distribution(_lines(spark, lines), pattern).checkpoint(eager=True)
    write_report(report.select("key", "n"), _output(spark, output, "level_distribution"), sep, ["key", "n"], single_file)
    return report


def error_intervals_report(
    spark: SparkSession,
    lines: DataFrame | str,
    output: str | None = None,
    pattern: str = PATTERN,
    sep: str = "\t",
    single_file: bool = False,
) -> DataFrame:
    """Rank seconds by matching ERROR lines; write ``bucket<TAB>n`` in rank order."""
    report = R.rank_error_intervals(R.error_intervals(_lines(spark, lines), pattern))
    write_ranked_intervals(report, _output(spark, output, "error_intervals"), sep, single_file)
    return report


def write_ranked_intervals(report: DataFrame, path: str, sep: str = "\t", single_file: bool = False) -> None:
    """Write the ``bucket<TAB>n`` rows of a ranked interval report in rank order."""
    write_report(report.select("bucket", "n", "rank"), path, sep, ["rank"], single_file, columns=["bucket", "n"])


def max_message_length_report(
    spark: SparkSession,
    lines: DataFrame | str,
    output: str | None = None,
    pattern: str = PATTERN,
    sep: str = "\t",
    single_file: bool = False,
) -> DataFrame:
    """Greatest matching message length per level; write ``level<TAB>max_length``."""
    report = R.max_message_length(_lines(spark, lines), pattern).checkpoint(eager=True)
    write_report(
        report.select("level", "max_length"), _output(spark, output, "max_message_length"), sep, ["level"], single_file
    )
    return report


_REPORT_ORDER = {
    "level_counts": (["level", "n"], ["level"]),
    "level_distribution": (["key", "n"], ["key", "n"]),
    "error_intervals": (["bucket", "n"], ["rank"]),
    "max_message_length": (["level", "max_length"], ["level"]),
}


def _input_state(spark: SparkSession, lines: DataFrame) -> list[int | str | None]:
    """How many files the lines come from, their total size, and a digest of their paths, sizes and times."""
    files = [re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(f)) for f in lines.inputFiles()]
    if not files:
        return [0, 0, f"plan {lines.semanticHash()}"]
    # Lists the files in tasks; their content is not read.
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(files)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).cast("string")
    return list(found.agg(F.count(F.lit(1)), F.sum("length"), digest).first())


def stored_summary(spark: SparkSession, lines: DataFrame, summarise: Callable[[], DataFrame], root: str, settings: list) -> DataFrame:
    """The summary of the lines that the run in ``root`` is made from, computed if it is a new run.

    Raises if ``root`` holds a run with other settings, or if the files behind the lines have changed since it started.
    """
    note = join_path(root, "_run", "started")
    state = _input_state(spark, lines)
    before = json.loads(read_note(spark, note) or "null")
    if before is None:
        name = uuid.uuid4().hex
        summarise().write.parquet(join_path(root, "_run", "summary", name))
        before = {"settings": settings, "input": state, "summary": name}
        write_note(spark, note, json.dumps(before))
    elif before["settings"] != settings:
        raise ValueError(f"{root} holds reports of another input or with other settings")
    elif before["input"] != state:
        raise ValueError(f"{root} holds reports of an earlier state of the input; its files have changed since")
    return spark.read.parquet(join_path(root, "_run", "summary", before["summary"]))


def report_folders(names: dict[str, str] | None) -> dict[str, str]:
    """The folder name of each report."""
    unknown = set(names or {}) - set(REPORT_NAMES)
    if unknown:
        raise ValueError(f"unknown report names: {sorted(unknown)}")
    return {r: (names or {}).get(r, r) for r in REPORT_NAMES}


def refuse_foreign_folders(spark: SparkSession, root: str, names: dict[str, str]) -> None:
    """Raise if a report folder stands that no run under ``root`` planned."""
    for report_name, name in names.items():
        folder = join_path(root, name)
        if path_exists(spark, folder) and not path_exists(spark, join_path(root, "_run", "planned", report_name)):
            raise FileExistsError(f"{folder} exists but no run planned it; move it away first")


def write_reports(
    spark: SparkSession,
    root: str,
    names: dict[str, str],
    reports: dict[str, DataFrame],
    sep: str = "\t",
    single_file: bool = False,
) -> DataFrame:
    """Write each report to its folder under ``root``, going on where an earlier call stopped; return them stacked.

    A report is written to a staging folder, its planned move is noted, and then its files are moved into place.
    """
    reports = {**reports, "error_intervals": R.rank_error_intervals(reports["error_intervals"])}
    for report_name in REPORT_NAMES:
        plan = join_path(root, "_run", "planned", report_name)
        staging = read_note(spark, plan)
        if staging is None:
            columns, order = _REPORT_ORDER[report_name]
            df = reports[report_name]
            df = df.repartition(1).sortWithinPartitions(*order) if single_file else df.orderBy(*order)
            staging = join_path("_staging", uuid.uuid4().hex)
            write_report(df.select(*columns), join_path(root, staging), sep)
            write_note(spark, plan, staging)
        finish_move(spark, join_path(root, staging), join_path(root, names[report_name]))
    return R.stack_reports({**reports, "error_intervals": reports["error_intervals"].select("bucket", "n")})


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read the four report folders under ``root``: report, key, value and position.

    position is null for the two reports whose rows have no order.
    """
    ordered = ("level_distribution", "error_intervals")
    parts = [
        read_report(spark, join_path(root, name)).select(
            F.lit(name).alias("report"),
            "key",
            "value",
            (F.col("position") if name in ordered else F.lit(None).cast("long")).alias("position"),
        )
        for name in REPORT_NAMES
    ]
    return reduce(DataFrame.unionByName, parts)


def report_folder_read_back(spark: SparkSession, root: str) -> DataFrame:
    """Write the four reports over ``log_lines`` and read the folders back."""
    path = run_folder(spark, "report_folders")
    run_reports(spark, read_table(spark, root, "log_lines"), path)
    return read_reports(spark, path)


def run_reports(
    spark: SparkSession,
    lines: DataFrame | str,
    output: str | None = None,
    pattern: str = PATTERN,
    names: dict[str, str] | None = None,
    sep: str = "\t",
    single_file: bool = False,
) -> DataFrame:
    """Compute the four reports from one scan and write each to ``output/<name>``.

    The lines are aggregated once by level, bucket and match, and this summary, whose size does not grow with the
    input, is stored in ``output/_run``. The four reports are rolled up from it.

    A rerun with the same input and settings continues from the stored summary wherever the last run stopped: it
    keeps complete reports, finishes a move that was begun, and writes the missing ones. It raises if the settings
    or the input's files have changed, or if a report folder stands that no run planned. Any
    failure raises; nothing runs on after it.

    Returns the stacked reports, equal to what the folders hold: ``report, level, bucket, n, max_length``.
    """
    names = report_folders(names)
    root = _output(spark, output, "run_reports")
    refuse_foreign_folders(spark, root, names)
    settings = [lines if isinstance(lines, str) else "table", pattern, names, sep, single_file]
    table = _lines(spark, lines)
    summary = stored_summary(spark, table, lambda: R.line_summary(table, pattern), root, settings)
    return write_reports(spark, root, names, R.reports_from_summary(summary), sep, single_file)


def stacked_reports(lines: DataFrame, pattern: str = PATTERN) -> DataFrame:
    """The four reports stacked, without writing anything."""
    return R.stacked_from_summary(R.line_summary(lines, pattern))
