"""Incidents of closely following ERROR events, against a loop over the timeline."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from conftest import table_dir

from loglens.constants import PATTERN
from loglens.operators.timeline import error_incidents
from loglens.plans import lines


@pytest.mark.parametrize("gap", [0, 7, 60])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incidents_equal_a_loop_over_the_timeline(spark, scratch_dir, folder, gap):
    events = lines.merged_log_timeline(spark, table_dir(folder), scratch_dir + "/timeline")
    expected, last = [], {}
    for e in events.where("level = 'ERROR' and ts is not null").orderBy("position").collect():
        host = e.source.split("/")[-2] if "/" in e.source else None
        hit = re.search(PATTERN, e.text) is not None
        now = last.get(host)
        if now is None or e.ts - now[2] > timedelta(seconds=gap):
            last[host] = now = [host, e.ts, e.ts, 0, 0]
            expected.append(now)
        now[2:] = [e.ts, now[3] + 1, now[4] + hit]
    found = [list(r) for r in lines.error_incidents_by_host(spark, table_dir(folder), gap).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_incidents_cross_midnight_and_files_and_split_just_beyond_the_gap(spark):
    rows = [  # made-up lines
        ("/srv/logs/h/svc.2024-03-04.0.log", 1, "23:59:30.000 [t] ERROR l - a"),
        ("/srv/logs/h/svc.2024-03-05.0.log", 1, "00:00:30.000 [t] ERROR l - b"),
        ("/srv/logs/h/svc.2024-03-05.0.log", 1, "00:00:30.000 [t] ERROR l - b"),
        ("/srv/logs/h/svc.2024-03-05.0.log", 2, "00:01:30.001 [t] ERROR l - c"),
        ("/srv/logs/h/svc.2024-03-05.0.log", 3, "00:01:31.000 [t] INFO  l - d"),
    ]
    found = error_incidents(spark.createDataFrame(rows, "source string, line_no bigint, value string"))
    assert sorted((str(r.started_at), str(r.ended_at), r.n_errors) for r in found.collect()) == [
        ("2024-03-04 23:59:30", "2024-03-05 00:00:30", 2),
        ("2024-03-05 00:01:30.001000", "2024-03-05 00:01:30.001000", 1),
    ]
