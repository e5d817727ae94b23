"""Profiles from stored daily summaries, against the lines themselves."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from conftest import table_dir

from loglens.operators.parse import parse_logs, with_log_date, with_message_length
from loglens.sources.tables import LOG_LINES_SCHEMA, read_table
from loglens.streaming import profiles
from loglens.streaming.sinks import finished_batches


def check(found, lines, days):
    """Compare each profile with the rows of its days."""
    parsed = with_message_length(with_log_date(parse_logs(lines, on_malformed="drop"))).where("log_date is not null")
    rows = parsed.select("log_date", "level", "thread", "message_length").collect()
    expected = {}
    for day in {r.log_date for r in rows}:
        for r in rows:
            if day - timedelta(days=days - 1) <= r.log_date <= day:
                expected.setdefault((day, r.level), []).append(r)
    assert sorted((r.log_date, r.level) for r in found) == sorted(expected)
    for r in found:
        own = expected[r.log_date, r.level]
        threads = len({o.thread for o in own} - {None})
        assert r.n == len(own) and abs(r.threads - threads) <= 0.05 * threads
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lengths = [o.message_length for o in own]
            assert value in lengths
            assert sum(n <= value for n in lengths) >= (share - 0.01) * len(own)
            assert sum(n < value for n in lengths) <= (share + 0.01) * len(own)


@pytest.mark.parametrize(("folder", "days"), [("odd", 7), ("sf0.01", 2)])
def test_profiles_fit_the_lines(spark, scratch_dir, folder, days):
    found = profiles.rolling_level_profile(spark, table_dir(folder), scratch_dir + "/store", days).collect()
    check(found, read_table(spark, table_dir(folder), "log_lines"), days)


def test_later_lines_renew_only_their_days(spark, scratch_dir):
    def line(day, number, thread="t"):  # made-up lines
        return (f"/srv/logs/h/svc.2024-03-{day:02}.0.log", number, f"10:00:00.000 [{thread}] INFO  a.B - {'x' * number}")

    def land(rows):
        table = spark.createDataFrame(rows, LOG_LINES_SCHEMA)
        table.coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, "log_lines.parquet"))
        return profiles.rolling_level_profile(spark, scratch_dir, store, days=2).collect()

    store = scratch_dir + "/store"
    land([line(4, 1), line(4, 2), line(5, 3), line(8, 1), ("/srv/logs/h/svc.log", 1, "10:00:00.000 [t] INFO a.B - x")])
    found = land([line(5, 4, "u"), line(5, 4, "u"), ("/srv/logs/h/svc.2024-03-06.0.log", 1, "short")])
    check(found, read_table(spark, scratch_dir, "log_lines"), 2)
    newest = list(finished_batches(spark, store + "/summaries").values())[-1]
    assert [r.log_date.day for r in spark.read.parquet(f"{store}/summaries/{newest}").collect()] == [5]


def test_no_lines_give_no_profile(spark):
    nothing = profiles.daily_summaries(spark.createDataFrame([], LOG_LINES_SCHEMA))
    assert profiles.level_profile(nothing).count() == 0
    with pytest.raises(ValueError):
        profiles.level_profile(nothing, days=0)
