"""Frequent paths of events, against a search through every user's events."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from conftest import table_dir

from loglens.operators.paths import frequent_paths
from loglens.plans import events
from loglens.sources.tables import read_table


def paths_of(own, window):
    """Every path to an error among one user's (ts, type) pairs, found by trying all events before each error."""
    own, out = sorted(own), set()

    def grow(path, first, end):
        for ts, kind in own:
            if ts < first and end - ts <= window:
                out.add((kind, *path))
                grow((kind, *path), ts, end)

    for ts, kind in own:
        if kind == "error":
            grow(("error",), ts, ts)
    return out


def expected(rows, hours, share):
    users = {}
    for r in rows:
        if None not in (r.user_id, r.ts, r.event_type):
            users.setdefault(r.user_id, set()).add((r.ts, r.event_type))
    counts = {}
    for own in users.values():
        for path in paths_of(own, timedelta(hours=hours)):
            counts[path] = counts.get(path, 0) + 1
    n = sum(any(kind == "error" for _, kind in own) for own in users.values())
    return {path: c for path, c in counts.items() if c / n >= share}


@pytest.mark.parametrize(("folder", "hours", "share"), [("sf0.001", 6, 0.05), ("odd", 6, 0.05), ("odd", 20, 0.3)])
def test_paths_equal_a_search_through_every_user(spark, scratch_dir, folder, hours, share):
    found = events.event_paths_to_errors(spark, table_dir(folder), hours, share, scratch_dir + "/paths").collect()
    table = read_table(spark, table_dir(folder), "events").collect()
    assert len({tuple(r.path) for r in found}) == len(found) > 0
    assert {tuple(r.path): r.n_users for r in found} == expected(table, hours, share)


def test_equal_times_do_not_follow_and_the_window_includes_its_end(spark, scratch_dir):
    start = datetime(2024, 1, 1, 5, 59)
    rows = [  # made-up events: user, minutes after the start, type
        (1, 0, "a"), (1, 60, "error"), (1, 60, "b"), (1, 120, "error"),
        (2, 0, "a"), (2, 61, "error"),
        (3, 0, "error"), (None, 0, "a"), (4, 0, None),
    ]
    rows = [(u, start + timedelta(minutes=m), t) for u, m, t in rows]
    table = spark.createDataFrame(rows, "user_id bigint, ts timestamp_ntz, event_type string")
    found = frequent_paths(table, scratch_dir + "/one", window_hours=1, min_share=0.1).collect()
    assert {tuple(r.path): r.n_users for r in found} == {("a", "error"): 1, ("b", "error"): 1, ("error", "error"): 1}
    assert frequent_paths(table.where("false"), scratch_dir + "/none").count() == 0
    with pytest.raises(ValueError):
        frequent_paths(table, scratch_dir + "/bad", min_share=0)
