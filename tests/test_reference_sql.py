"""Each line query agrees with its reference SQL run in DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest
from conftest import duck_for, normalize, table_dir

from loglens.plans import breakdowns, events, lines
from loglens.plans import reference_sql as S

CASES = {
    "line_time_buckets": (lines.line_time_buckets, S.LINE_TIME_BUCKETS_SQL),
    "pattern_matching_lines": (lines.pattern_matching_lines, S.PATTERN_MATCHING_LINES_SQL),
    "error_lines": (lines.error_lines, S.ERROR_LINES_SQL),
    "line_message_lengths": (lines.line_message_lengths, S.LINE_MESSAGE_LENGTHS_SQL),
    "malformed_lines": (lines.malformed_lines, S.MALFORMED_LINES_SQL),
    "dedupe_log_lines": (lines.dedupe_log_lines, S.DEDUPE_LOG_LINES_SQL),
    "error_intervals_by_key": (lines.error_intervals_by_key, S.ERROR_INTERVALS_BY_KEY_SQL),
    "error_intervals_latest_first": (lines.error_intervals_latest_first, S.ERROR_INTERVALS_LATEST_FIRST_SQL),
    "top_error_intervals": (lines.top_error_intervals, S.TOP_ERROR_INTERVALS_SQL),
    "level_counts_by_day": (breakdowns.level_counts_by_day, S.LEVEL_COUNTS_BY_DAY_SQL),
    "error_intervals_by_day": (breakdowns.error_intervals_by_day, S.ERROR_INTERVALS_BY_DAY_SQL),
    "level_counts_by_host": (breakdowns.level_counts_by_host, S.LEVEL_COUNTS_BY_HOST_SQL),
    "pattern_hit_rate_by_level": (breakdowns.pattern_hit_rate_by_level, S.PATTERN_HIT_RATE_BY_LEVEL_SQL),
    "longest_matching_messages": (breakdowns.longest_matching_messages, S.LONGEST_MATCHING_MESSAGES_SQL),
    "log_file_registry_gaps": (breakdowns.log_file_registry_gaps, S.LOG_FILE_REGISTRY_GAPS_SQL),
    "events_log_lines": (events.events_log_lines, S.EVENTS_LOG_LINES_SQL),
    "events_top_error_intervals": (events.events_top_error_intervals, S.EVENTS_TOP_ERROR_INTERVALS_SQL),
    "events_all_reports": (events.events_all_reports, S.EVENTS_ALL_REPORTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    query, sql = CASES[name]
    root = table_dir(folder)
    df = query(spark, root)
    rel = duck_for(root).execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    assert normalize(df.collect()) == normalize(rel.fetchall())


def test_events_reports_match_published_figures(spark):
    rows = events.events_top_error_intervals(spark, table_dir("sf0.01")).collect()
    assert (len(rows), sum(r.n for r in rows), max(r.n for r in rows)) == (122, 691, 14)
    assert sum(1 for r in rows if r.bucket.endswith(":60")) == 2
    stacked = events.events_all_reports(spark, table_dir("sf0.001")).collect()
    counts = {r.level: r.n for r in stacked if r.report == "level_counts"}
    assert counts == {"DEBUG": 188, "ERROR": 201, "INFO": 412, "WARN": 199}
    longest = {r.level: r.max_length for r in stacked if r.report == "max_message_length"}
    assert longest == {"DEBUG": 129, "ERROR": 130, "INFO": 129, "WARN": 127}
