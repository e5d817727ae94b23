"""The four log reports for many search patterns, from one scan of the lines."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.constants import PATTERN
from loglens.functions.lines import matches
from loglens.operators import reports as R
from loglens.operators.parse import accepted_lines, with_message_length, with_time_bucket
from loglens.plans.reports import refuse_foreign_folders, report_folders, stored_summary, write_reports
from loglens.sources.reports import write_report
from loglens.sources.storage import join_path, path_exists

MALFORMED = "malformed_patterns"


@dataclass(frozen=True)
class RequestedReports:
    """A search pattern, the folder for its reports, and the names of the reports' own folders in it."""

    pattern: str
    folder: str
    names: dict[str, str] = field(default_factory=dict)


def read_requests(text: str) -> list[RequestedReports]:
    """Requests from JSON: a list of objects with pattern (null: the default one), folder, and names by report, which may be missing."""
    requests = []
    for given in json.loads(text):
        pattern = given.get("pattern")
        requests.append(RequestedReports(PATTERN if pattern is None else pattern, given["folder"], given.get("names", {})))
    folders = [r.folder.strip("/") for r in requests]
    if len(set(folders)) < len(folders) or MALFORMED in folders or any(not f or f.startswith("_") for f in folders):
        raise ValueError("each pattern needs a folder of its own, and its name may not begin with '_'")
    return requests


def fault_of(spark: SparkSession, pattern: str) -> str | None:
    """What is wrong with a regular expression, or None."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        return str(error).partition("\n")[0]
    except Py4JJavaError:
        return "too deeply nested"
    return None


def pattern_summary(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """One pass over the lines, grouped by ``number, level, bucket``: how many lines, and the longest message.

    ``number`` is that of the pattern that the lines contain. Number -1 holds all accepted lines, without their bucket. A line
    is repeated for the patterns it contains only, and summed up in its task before the shuffle.
    """
    hits = [F.when(matches("value", p), F.lit(i)) for i, p in enumerate(patterns)]
    rows = with_message_length(with_time_bucket(accepted_lines(lines)))
    rows = rows.withColumn("number", F.explode(F.array_compact(F.array(F.lit(-1), *hits))))
    bucket = F.when(F.col("number") >= 0, F.col("bucket")).alias("bucket")
    return rows.groupBy("number", "level", bucket).agg(F.count(F.lit(1)).alias("n"), F.max("message_length").alias("max_length"))


def reports_by_pattern(spark: SparkSession, lines: DataFrame, requests: Sequence[RequestedReports], output: str) -> DataFrame:
    """Compute the four reports for every requested pattern and write them to ``output/<folder>/<name>``.

    A malformed pattern gets no reports and stops no other; all of them are listed in ``output/malformed_patterns``, with
    what is wrong. A rerun with the same input and requests goes on where the last one stopped.
    Returns ``pattern, report, level, bucket, n, max_length``.
    """
    faults = {r.pattern: fault_of(spark, r.pattern) for r in requests}
    good = [r for r in requests if faults[r.pattern] is None]
    for request in good:
        refuse_foreign_folders(spark, join_path(output, request.folder), report_folders(request.names))
    patterns = list(dict.fromkeys(r.pattern for r in good))
    settings = [[r.pattern, r.folder, r.names] for r in requests]
    summary = stored_summary(spark, lines, lambda: pattern_summary(lines, patterns), output, settings)

    listed = [(pattern, fault) for pattern, fault in faults.items() if fault is not None]
    if listed and not path_exists(spark, join_path(output, MALFORMED, "_SUCCESS")):
        table = spark.createDataFrame(listed, "pattern string, fault string")
        write_report(table, join_path(output, MALFORMED), single_file=True, mode="append")
    level_counts = summary.where("number = -1").groupBy("level").agg(F.sum("n").alias("n"))
    parts = []
    for request in good:
        own = summary.where(F.col("number") == patterns.index(request.pattern)).withColumn("matched", F.lit(True))
        reports = {**R.reports_from_summary(own), "level_counts": level_counts}
        folder = join_path(output, request.folder)
        stacked = write_reports(spark, folder, report_folders(request.names), reports)
        parts.append(stacked.select(F.lit(request.pattern).alias("pattern"), "*"))
    nothing = spark.createDataFrame([], "pattern string, report string, level string, bucket string, n bigint, max_length bigint")
    return reduce(DataFrame.unionByName, parts, nothing)
