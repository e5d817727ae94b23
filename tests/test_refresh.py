"""Incremental per-day counts: any spread of registrations over runs gives the same table."""

from __future__ import annotations

import os
from datetime import datetime

from conftest import duck_for, normalize, table_dir

from loglens.plans import refresh

BRUTE_FORCE_SQL = r"""
WITH reg AS (SELECT source, min(log_date) AS log_date FROM log_files GROUP BY source),
acc AS (
  SELECT source, string_split(rtrim(regexp_replace(value, '\r$', ''), ' '), ' ') AS tok FROM log_lines
)
SELECT reg.log_date, tok[3] AS level, CAST(count(*) AS BIGINT) AS n
FROM acc JOIN reg ON acc.source = reg.source
WHERE len(tok) >= 3
GROUP BY reg.log_date, tok[3]
"""


def test_refresh_in_steps_equals_one_run_and_brute_force(spark, scratch_dir):
    root = table_dir("odd")
    expected = normalize(duck_for(root).execute(BRUTE_FORCE_SQL).fetchall())
    single = refresh.refresh_daily_level_counts(spark, root, os.path.join(scratch_dir, "one"))
    assert normalize(single.collect()) == expected

    stepped = os.path.join(scratch_dir, "steps")
    cutoffs = [datetime(2024, 3, d) for d in (6, 9, 12, 15)] + [None]
    for cut in cutoffs:
        refresh.refresh_daily_level_counts(spark, root, stepped, until=cut)
    # Nothing new: a further run changes nothing.
    assert not refresh.refresh_once(
        spark,
        spark.read.parquet(os.path.join(root, "log_lines.parquet")),
        spark.read.parquet(os.path.join(root, "log_files.parquet")),
        stepped,
    )
    assert normalize(refresh.read_counts(spark, stepped).collect()) == expected


def _files(spark, rows):
    days = [(source, datetime(2024, 3, day).date(), arrived) for source, day, arrived in rows]
    return spark.createDataFrame(days, "source string, log_date date, arrived_at timestamp_ntz")


def test_a_moved_source_leaves_its_old_day_even_after_a_stop(spark, scratch_dir):
    """Made-up registrations: b moves to an earlier day and arrives at the same time as the last one handled."""
    lines = spark.createDataFrame([("a", 1, "t x INFO m"), ("b", 1, "t x WARN m")], "source string, line_no bigint, value string")
    at = datetime(2024, 3, 9)
    first, moved = [("a", 5, at), ("b", 6, at)], [("b", 4, at)]
    assert refresh.refresh_once(spark, lines, _files(spark, first), scratch_dir)
    files = _files(spark, first + moved)
    refresh.write_snapshot(spark, lines, files, scratch_dir)  # a run that stops before it publishes
    assert {(r.log_date.day, r.level, r.n) for r in refresh.read_counts(spark, scratch_dir).collect()} == {
        (5, "INFO", 1),
        (6, "WARN", 1),
    }
    assert refresh.refresh_once(spark, lines, files, scratch_dir)
    assert {(r.log_date.day, r.level, r.n) for r in refresh.read_counts(spark, scratch_dir).collect()} == {
        (5, "INFO", 1),
        (4, "WARN", 1),
    }
    assert not refresh.refresh_once(spark, lines, files, scratch_dir)
