"""Writing jobs: report folders, text logs, ingestion, and the all-reports run."""

from __future__ import annotations

import glob
import json
import os

import pytest
from conftest import duck_for, lines_df, normalize, table_dir
from pyspark.sql import functions as F
from test_parsing import CORE_LOG

from loglens import run_reports as command
from loglens.constants import PATTERN
from loglens.operators import parse as P
from loglens.operators import reports as R
from loglens.plans import ingest, records
from loglens.plans import reports as jobs
from loglens.plans.reference_sql import RUN_ALL_REPORTS_SQL
from loglens.sources.storage import finish_move


def _read_parts(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(line.rstrip("\n") for line in f)
    return out


def test_report_folders_are_headerless_and_refuse_to_overwrite(spark, scratch_dir):
    lines = lines_df(spark, CORE_LOG)
    out = os.path.join(scratch_dir, "level_counts")
    jobs.level_counts_report(spark, lines, out)
    assert sorted(_read_parts(out)) == ["DEBUG\t1", "ERROR\t7", "INFO\t1", "WARN\t1"]
    with pytest.raises(Exception):
        jobs.level_counts_report(spark, lines, out)


def test_error_report_written_in_rank_order(spark, scratch_dir):
    out = os.path.join(scratch_dir, "errors")
    jobs.error_intervals_report(spark, lines_df(spark, CORE_LOG), out, sep=",", single_file=True)
    assert _read_parts(out) == ["09:15:5,2", "09:15:4,1", "09:15:10,1", "09:15:60,1", "09:16:0,1"]


def test_distribution_report_in_key_order(spark, scratch_dir):
    out = os.path.join(scratch_dir, "dist")
    jobs.level_distribution_report(spark, lines_df(spark, CORE_LOG), out)
    written = _read_parts(out)
    assert [w.split("\t")[0] for w in written] == sorted(w.split("\t")[0] for w in written)
    assert "ERROR_09:15:5\t2" in written


def test_run_reports_from_text_equals_reference_and_reruns(spark, scratch_dir):
    text = os.path.join(scratch_dir, "text")
    lines = spark.read.parquet(os.path.join(table_dir("odd"), "log_lines.parquet"))
    lines.select("value").write.option("lineSep", "\n").text(text)
    out = os.path.join(scratch_dir, "reports")
    names = {"level_counts": "counts"}
    stacked = jobs.run_reports(spark, text, out, names=names)
    expected = duck_for(table_dir("odd")).execute(RUN_ALL_REPORTS_SQL).fetchall()
    assert normalize(stacked.collect()) == normalize(expected)
    assert sorted(os.listdir(out)) == ["_run", "_staging", "counts", "error_intervals", "level_distribution", "max_message_length"]
    # A rerun keeps complete folders and writes only what is missing.
    before = _read_parts(os.path.join(out, "counts"))
    jobs.run_reports(spark, text, out, names=names)
    assert _read_parts(os.path.join(out, "counts")) == before
    with pytest.raises(ValueError):
        jobs.run_reports(spark, text, out, names={"nope": "x"})
    with pytest.raises(ValueError, match="another input"):
        jobs.run_reports(spark, lines.limit(5), out, names=names)


def test_run_reports_refuses_a_folder_that_no_run_planned(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "level_counts"))
    with pytest.raises(FileExistsError):
        jobs.run_reports(spark, lines_df(spark, CORE_LOG), scratch_dir)


def test_run_reports_goes_on_after_a_stop_at_any_step(spark, scratch_dir, monkeypatch):
    text, out = os.path.join(scratch_dir, "text"), os.path.join(scratch_dir, "reports")
    lines_df(spark, CORE_LOG).select("value").write.option("lineSep", "\n").text(text)
    steps = {name: getattr(jobs, name) for name in ("write_note", "write_report", "finish_move")}
    stops, allowed = 0, 0

    def stopping(name, after):
        def run(*args, **kwargs):
            nonlocal left
            left -= 1
            if left < 0 and not after:
                raise InterruptedError(name)
            steps[name](*args, **kwargs)
            if left < 0:
                raise InterruptedError(name)

        return run

    while True:  # each run gets one step further, and stops before or behind that step
        left = allowed
        for name in steps:
            monkeypatch.setattr(jobs, name, stopping(name, after=stops % 2))
        try:
            stacked = jobs.run_reports(spark, text, out)
            break
        except InterruptedError:
            stops, allowed = stops + 1, allowed + stops % 2
    assert stops > 5
    monkeypatch.undo()
    assert sorted(_read_parts(os.path.join(out, "level_counts"))) == ["DEBUG\t1", "ERROR\t7", "INFO\t1", "WARN\t1"]
    held = sorted((r.report, r.value) for r in jobs.read_reports(spark, out).collect())
    assert held == sorted((r.report, r.max_length if r.n is None else r.n) for r in stacked.collect())
    lines_df(spark, CORE_LOG[:2]).select("value").write.mode("append").text(text)
    with pytest.raises(ValueError, match="files have changed"):
        jobs.run_reports(spark, text, out)


def test_a_half_finished_move_is_completed(spark, scratch_dir):
    staged, folder = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "folder")
    spark.range(20).repartition(3).selectExpr("cast(id as string)").write.text(staged)
    os.makedirs(folder)
    part = next(n for n in sorted(os.listdir(staged)) if n.startswith("part"))
    os.rename(os.path.join(staged, part), os.path.join(folder, part))
    for _ in range(2):
        finish_move(spark, staged, folder)
        assert spark.read.text(folder).count() == 20


def test_equal_keys_of_a_report_are_in_the_order_of_their_values(spark, scratch_dir):
    """Made-up levels with an underscore, so that different groups share a key."""
    hit = "ae0af1ae0af1ae0"
    lines = [f"12:00:04 [t] A_x {hit}"] + [f"x_12:00:04 [t] A {hit}"] * 3 + [f"x_12:00:04 [t] A_x {hit}"] * 2
    jobs.run_reports(spark, lines_df(spark, lines), scratch_dir)
    rows = [r for r in jobs.read_reports(spark, scratch_dir).collect() if r.report == "level_distribution"]
    found = [(r.key, r.value) for r in sorted(rows, key=lambda r: r.position)]
    assert found == sorted(found)


def test_reports_command_ends_lines_at_carriage_returns(spark, scratch_dir):
    text = os.path.join(scratch_dir, "log.txt")
    with open(text, "w", newline="") as file:
        file.write("10:00:00 [t] INFO a\r10:00:01 [t] INFO b\r\n10:00:02 [t] WARN c\n")
    counts = {r.level: r.n for r in command.main([text, os.path.join(scratch_dir, "out")]).collect() if r.report == "level_counts"}
    assert counts == {"INFO": 2, "WARN": 1}
    with pytest.raises(FileExistsError):
        command.main([text, os.path.join(scratch_dir, "out")])


def test_reports_for_several_patterns_equal_separate_runs(spark, scratch_dir):
    lines = os.path.join(table_dir("odd"), "log_lines.parquet")
    patterns = [None, "pool", "", "(", "po+l"]
    requests = [{"pattern": p, "folder": f"p{i}"} for i, p in enumerate(patterns)]
    requests[1]["names"] = {"level_counts": "counts"}
    settings, out = os.path.join(scratch_dir, "settings.json"), os.path.join(scratch_dir, "out")
    with open(settings, "w") as file:
        json.dump(requests, file)
    for _ in range(2):  # a rerun changes nothing
        found = command.main([lines, out, "--table", "--settings", settings])
    for i, pattern in enumerate(patterns):
        own = found.where(F.col("pattern") == (PATTERN if pattern is None else pattern)).drop("pattern")
        expected = [] if pattern == "(" else jobs.stacked_reports(spark.read.parquet(lines), pattern if pattern is not None else PATTERN).collect()
        assert normalize(own.collect()) == normalize(expected)
        assert os.path.isdir(os.path.join(out, f"p{i}", "error_intervals")) == (pattern != "(")
    assert os.path.isdir(os.path.join(out, "p1", "counts"))
    assert _read_parts(os.path.join(out, "malformed_patterns"))[0].startswith("(\t")


def test_ingest_dedupes_quarantines_and_reruns(spark, scratch_dir):
    root = table_dir("odd")
    out = os.path.join(scratch_dir, "ingest")
    parsed = ingest.ingest_log_lines(spark, root, out)
    con = duck_for(root)
    distinct_accepted = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT source, line_no, value FROM log_lines "
        "WHERE len(string_split(rtrim(regexp_replace(value, '\\r$', ''), ' '), ' ')) >= 3)"
    ).fetchone()[0]
    assert parsed.count() == distinct_accepted
    assert parsed.select("source", "line_no").distinct().count() == distinct_accepted
    quarantine = ingest.read_quarantine(spark, out)
    total = con.execute("SELECT count(*) FROM (SELECT DISTINCT source, line_no FROM log_lines)").fetchone()[0]
    assert quarantine.count() + distinct_accepted == total
    late = parsed.where(F.col("log_time").startswith("23:5")).select("source", "log_date").collect()
    for r in late:
        assert r.log_date is None or r.log_date.isoformat() in r.source
    ingest.ingest_log_lines(spark, root, out)
    assert ingest.read_parsed(spark, out).count() == distinct_accepted


def test_late_files_and_repeated_loads_equal_one_load(spark, scratch_dir):
    # Made-up files of two days and one without a date, each with a rejected line.
    names = ["a.2024-03-04.log", "b.2024-03-05.log", "c.2024-03-04.log", "undated.log"]
    lines = spark.createDataFrame(
        [(n, i, v) for n in names for i, v in enumerate(["10:00:00.000 [t] INFO " + n, "bad line", "10:00:01.5 [t] WARN x"])],
        "source string, line_no long, value string",
    )
    parts, whole = os.path.join(scratch_dir, "parts"), os.path.join(scratch_dir, "whole")
    for name in [*names, names[0]]:
        ingest.load_lines(spark, lines.where(F.col("source") == name), parts)
    ingest.load_lines(spark, lines, whole)
    for read in (ingest.read_parsed, ingest.read_quarantine):
        assert normalize(read(spark, parts).collect()) == normalize(read(spark, whole).collect())
    assert ingest.read_parsed(spark, parts).count() == 8
    assert ingest.read_quarantine(spark, parts).count() == 4


def test_an_empty_load_leaves_an_empty_store(spark, scratch_dir):
    out = os.path.join(scratch_dir, "store")
    for _ in range(2):
        ingest.load_lines(spark, lines_df(spark, ["x"]).limit(0), out)
        assert ingest.read_parsed(spark, out).count() == ingest.read_quarantine(spark, out).count() == 0


def test_render_log_records_writes_daily_folders(spark, scratch_dir):
    out = os.path.join(scratch_dir, "rendered")
    rendered = records.render_log_records(spark, table_dir("odd"), out)
    days = {r.log_date.isoformat() for r in rendered.select("log_date").distinct().collect()}
    assert {d.split("=")[1] for d in os.listdir(out) if d.startswith("log_date=")} == days
    written = spark.read.option("lineSep", "\n").text(out).count()
    newlines = rendered.select(F.sum(F.size(F.split("value", "\n")))).first()[0]
    assert written == newlines
    assert rendered.count() == rendered.select("record_id").distinct().count()


def test_records_reports_equal_separate_reports(spark):
    stacked = records.log_records_reports(spark, table_dir("odd"))
    from loglens.operators.render import render_records, split_into_lines

    recs = spark.read.parquet(os.path.join(table_dir("odd"), "log_records.parquet"))
    lines = split_into_lines(render_records(recs))
    separate = R.stack_reports(R.reports_from_summary(R.line_summary(lines)))
    assert normalize(stacked.collect()) == normalize(separate.collect())
    counts = {r.level: r.n for r in stacked.collect() if r.report == "level_counts"}
    assert sum(counts.values()) == P.accepted_lines(lines).count()
