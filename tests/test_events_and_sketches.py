"""Multi-line events against a brute-force pass, layout checks, and sketch accuracy."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pandas as pd
from conftest import lines_df, table_dir
from pyspark.sql import functions as F

from loglens.operators import approx as A
from loglens.operators import quality as Q
from loglens.operators import reports as R
from loglens.operators.multiline import HEADER_REGEX, assemble_events, event_heads
from loglens.operators.parse import accepted_lines, parse_logs, with_message_length
from loglens.operators.timeline import merged_timeline, timed_events, timed_heads
from loglens.sources.tables import read_table

_HEADER = re.compile(HEADER_REGEX)


def brute_force_events(pdf: pd.DataFrame) -> set:
    out = []
    pdf = pdf.drop_duplicates(["source", "line_no"]).sort_values(["source", "line_no"])
    for source, group in pdf.groupby("source"):
        current = None
        for line_no, value in zip(group.line_no, group.value):
            if _HEADER.match(value) or current is None:
                if current is not None:
                    out.append(current)
                level = None
                if _HEADER.match(value):
                    toks = value.removesuffix("\r").rstrip(" ").split(" ")
                    level = toks[2] if len(toks) >= 3 else None
                current = [source, line_no, line_no, 0, level, []]
            current[2] = line_no
            current[3] += 1
            current[5].append(value.removesuffix("\r"))
        out.append(current)
    return {(s, f, last, n, lv, "\n".join(t)) for s, f, last, n, lv, t in out}


def test_multiline_events_match_brute_force_with_small_chunks(spark):
    # Made-up file: text before the first header, a stack trace crossing chunk borders.
    values = [
        "\tat orphan.Frame(X.java:1)",
        "12:00:00.000 [t] ERROR app.Db - failed",
        "java.io.IOException: closed",
        "\tat a.B(B.java:1)",
        "\tat a.C(C.java:2)",
        "\t... 3 more",
        "",
        "12:00:01,500 [t] WARN  app.Db - comma time\r",
        "12:00:02.000 [t] INFO  app.Db - next",
    ]
    df = lines_df(spark, values).unionByName(lines_df(spark, values[:3]))
    got = {tuple(r) for r in assemble_events(df, chunk_lines=2).collect()}
    assert got == brute_force_events(df.toPandas())


def test_multiline_events_on_odd_table(spark):
    df = spark.read.parquet(table_dir("odd") + "/log_lines.parquet")
    got = {tuple(r) for r in assemble_events(df, chunk_lines=64).collect()}
    assert got == brute_force_events(df.toPandas())


def test_events_leave_out_lines_without_file_or_number_and_count_lines_without_text(spark):
    file = "/srv/logs/h1/svc.2024-03-04.0.log"
    rows = [  # made-up lines
        (file, 1, "12:00:00.000 [t] INFO a"),
        (file, 1, "12:00:00.000 [t] INFO a"),
        (file, 2, None),
        (file, 3, "more"),
        (file, None, "11:00:00.000 [t] INFO b"),
        (None, 1, "11:00:00.000 [t] INFO c"),
        (None, None, None),
        ("no date", 5, None),
    ]
    lines = spark.createDataFrame(rows, "source string, line_no bigint, value string")
    text = "12:00:00.000 [t] INFO a\nmore"
    for n in (1, 2, 64):
        assert {tuple(r) for r in assemble_events(lines, n).collect()} == {(file, 1, 3, 3, "INFO", text), ("no date", 5, 5, 1, None, "")}
    assert [tuple(r) for r in merged_timeline(lines).orderBy("position").collect()] == [
        (1, datetime(2024, 3, 4, 12), file, 1, 3, "INFO", text),
        (2, None, "no date", 5, 1, None, ""),
    ]
    assert assemble_events(lines.limit(0)).count() == merged_timeline(lines.limit(0)).count() == 0


def brute_force_timeline(pdf: pd.DataFrame) -> list:
    out, opening = [], {}
    for source, first, _, n, level, text in sorted(brute_force_events(pdf), key=lambda e: e[:2]):
        ts, date = None, re.search(r"\d{4}-\d{2}-\d{2}", source.rsplit("/", 1)[-1])
        if date and _HEADER.match(text):
            try:
                ts = datetime.fromisoformat(date[0] + " " + text[:12].replace(",", "."))
            except ValueError:
                pass
        if ts and f"{ts:%H:%M}" != "23:59":
            opening[source] = True
        out.append([ts, source, first, n, level, text, source in opening])
    for event in out:
        if event[0] and not event.pop() and event[1] in opening:
            event[0] -= timedelta(days=1)
    out.sort(key=lambda e: (e[0] is None, e[0] or datetime.min, e[1], e[2]))
    return [(i, *e[:6]) for i, e in enumerate(out, 1)]


def test_timeline_orders_the_events_of_all_files(spark):
    # Made-up file that opens with the end of the day before and has a time that does not exist.
    values = ["no header", "23:59:59.900 [t] INFO a", "00:00:00.100 [t] INFO b", "23:59:30,000 [t] INFO c", "24:00:00.000 [t] INFO d"]
    made_up = lines_df(spark, values)
    assert [r.text[-1] for r in merged_timeline(made_up).orderBy("position").collect()] == ["a", "b", "c", "r", "d"]
    for lines in (made_up, spark.read.parquet(table_dir("odd") + "/log_lines.parquet")):
        got = [tuple(r) for r in merged_timeline(lines).orderBy("position").collect()]
        assert got == brute_force_timeline(lines.toPandas())


def test_lines_are_dealt_out_once_before_their_events_are_put_together(spark):
    lines = read_table(spark, table_dir("sf0.001"), "log_lines")
    plan = assemble_events(lines)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\((source.*?), \d+\)", re.sub(r"#\d+L?", "", plan))
    # Those of the texts come first, the others are for the table with a row per chunk.
    assert dealt[:2] == ["source, event_start", "source, chunk"] and "source, line_no" not in dealt


def test_times_of_events_need_no_scan_of_their_own(spark):
    lines = read_table(spark, table_dir("sf0.001"), "log_lines")
    for timed, events in ((timed_events(lines), assemble_events(lines)), (timed_heads(lines), event_heads(lines))):
        scans, without_time = (df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") for df in (timed, events))
        assert scans == without_time


def test_layout_check_against_brute_force(spark):
    root = table_dir("odd")
    lines = spark.read.parquet(root + "/log_lines.parquet")
    files = spark.read.parquet(root + "/log_files.parquet")
    got = {r.source: tuple(r)[1:] for r in Q.layout_check(lines, files).collect()}
    parsed = parse_logs(lines.dropDuplicates(["source", "line_no"])).toPandas()
    reg = files.where("layout IS NOT NULL").toPandas()
    for source, g in reg.groupby("source"):
        mine = parsed[parsed.source == source]
        if mine.empty:
            assert source not in got
            continue
        layouts = set(g.layout)
        layout = layouts.pop() if len(layouts) == 1 else "conflict"
        fit = mine[mine.thread.notna()]
        with_l = int(fit.logger.notna().sum())
        without = int(fit.logger.isna().sum())
        consistent = (layout == "with_logger" and without == 0) or (layout == "without_logger" and with_l == 0)
        assert got[source] == (layout, len(fit), with_l, without, consistent)


def test_sketches_within_their_bounds(spark):
    lines = spark.read.parquet(table_dir("sf0.01") + "/log_lines.parquet")
    exact_threads = dict(
        parse_logs(lines, on_malformed="drop")
        .where(F.col("thread").isNotNull())
        .groupBy("level")
        .agg(F.countDistinct("thread"))
        .collect()
    )
    for level, est in A.approx_distinct_threads(lines).collect():
        assert abs(est - exact_threads[level]) <= 0.05 * exact_threads[level]

    lengths = with_message_length(accepted_lines(lines)).select("level", "message_length").toPandas()
    for r in A.length_quantiles(lines).collect():
        v = lengths[lengths.level == r.level].message_length
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in set(v)
            assert (v <= got).mean() >= q - 0.01 and (v < got).mean() <= q + 0.01

    exact = {r.bucket: r.n for r in R.error_intervals(lines).collect()}
    total = sum(exact.values())
    top = A.approx_top_error_intervals(lines, k=10).collect()
    kth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    for r in top:
        assert exact.get(r.bucket, 0) > 0
        assert abs(r.n_est - exact[r.bucket]) <= 0.001 * total
    returned = {r.bucket for r in top}
    for b, n in exact.items():
        if n > kth + 0.002 * total:
            assert b in returned
