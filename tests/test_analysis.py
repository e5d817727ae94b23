"""Outages, changes of error rates, balanced samples and indexed searches, against plain loops."""

from __future__ import annotations

import math
import random
import time
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from conftest import table_dir

from loglens.functions.paths import host_of
from loglens.operators.changes import cheapest_cut
from loglens.operators.outages import outages
from loglens.operators.parse import parse_logs
from loglens.operators.sampling import host_balanced_sample
from loglens.operators.timeline import timed_events
from loglens.plans import lines, search

START = datetime(2024, 3, 4)


@pytest.mark.parametrize("min_hosts", [1, 2, 3])
def test_outages_equal_a_look_at_every_second(spark, min_hosts):
    """Made-up incidents at whole seconds; those of one host do not touch."""
    rng, incidents = random.Random(min_hosts), []
    for host in [None, "a", "b", "c", "d"]:
        at = rng.randrange(9)
        while at < 400:
            end = at + rng.choice([0, 0, 1, 3, 12])
            incidents.append((host, at, end))
            at = end + rng.randrange(1, 30)
    expected, now = [], None
    for second in range(500):
        met = {i for i in incidents if i[1] <= second <= i[2]}
        if len(met) < min_hosts:
            now = None
            continue
        # Between two whole seconds the incidents open at both are open.
        if now is None or len({i for i in met if i[1] < second}) < min_hosts:
            expected.append(now := [second, second, 0, set()])
        now[1], now[2], now[3] = second, max(now[2], len(met)), now[3] | met
    rows = [(h, START + timedelta(seconds=a), START + timedelta(seconds=b)) for h, a, b in incidents]
    table = spark.createDataFrame(rows, "host string, started_at timestamp_ntz, ended_at timestamp_ntz").repartition(4)
    found = sorted(map(tuple, outages(table, min_hosts).collect()))
    seconds = [timedelta(seconds=s) for s in range(500)]
    assert found == [(START + seconds[a], START + seconds[b], peak, len({i[0] for i in met}), len(met)) for a, b, peak, met in expected]
    assert len(found) > 5 and outages(table.where("false")).count() == 0


def test_outages_over_stored_lines(spark):
    found = lines.outages_across_hosts(spark, table_dir("sf0.001")).collect()
    assert all(r.started_at <= r.ended_at and 2 <= r.peak_hosts <= r.n_hosts <= r.n_incidents for r in found)


def cost_of(events, errors, begins, penalty):
    total = 0.0
    for a, b in zip(begins, [*begins[1:], len(events)]):
        n, e = int(sum(events[a:b])), int(sum(errors[a:b]))
        total += penalty - sum(part * math.log(part / n) for part in (e, n - e) if part)
    return total


def test_cheapest_cut_equals_trying_every_cut():
    rng = np.random.default_rng(4)
    for penalty in (0.0, 0.5, 2.0, 5.0):
        for _ in range(25):
            events = rng.integers(1, 30, 9)
            errors = rng.binomial(events, np.repeat(rng.random(3), 3))
            every = ([0, *cut] for k in range(9) for cut in combinations(range(1, 9), k))
            least = min(cost_of(events, errors, cut, penalty) for cut in every)
            assert cost_of(events, errors, cheapest_cut(events, errors, penalty), penalty) == pytest.approx(least)


def test_error_rate_segments_hold_every_event_once(spark):
    root = table_dir("odd")
    events = timed_events(lines.log_lines(spark, root)).where("ts is not null")
    found = lines.error_rate_changes_by_host(spark, root).collect()
    per_host = {r.host: r["count"] for r in events.groupBy(host_of().alias("host")).count().collect()}
    assert {h: sum(r.n_events for r in found if r.host == h) for h in per_host} == per_host
    assert sum(r.n_errors for r in found) == events.where("level = 'ERROR'").count()
    for a, b in zip(ordered := sorted(found, key=lambda r: (str(r.host), r.from_hour)), ordered[1:]):
        assert a.from_hour <= a.to_hour and (a.host != b.host or a.to_hour < b.from_hour)


def test_balanced_sample_draws_hosts_alike_and_repeats(spark):
    """Made-up lines: one host writes 60 times as many as the other two, some are delivered twice."""
    rows = [
        (f"/srv/logs/{host}/svc.log", i, f"10:00:00.000 [t] INFO  l - {i}")
        for host, n in (("busy", 1200), ("b", 20), ("c", 20))
        for i in range(n)
    ]
    table = spark.createDataFrame([*rows, *rows[:300], ("x", 1, "no layout")], "source string, line_no bigint, value string")
    drawn = host_balanced_sample(table, 10).collect()
    assert sorted(drawn) == sorted(host_balanced_sample(table.repartition(5), 10).collect())
    assert all((r.source, r.line_no, r.value) in rows and r.weight == (1 / 1200 if r.host == "busy" else 1 / 20) for r in drawn)
    hosts = [r.host for seed in range(25) for r in host_balanced_sample(table, 4, seed).collect()]
    # Each host has a third of the weight at first.
    assert len(hosts) == 100 and 20 <= hosts.count("busy") <= 52
    everything = host_balanced_sample(table, 5000)
    assert everything.count() == 1240


def test_sample_of_stored_lines_has_every_level(spark):
    table = lines.log_lines(spark, table_dir("odd"))
    levels = {}
    for r in parse_logs(table).where("thread is not null").select("source", "line_no", "level").distinct().collect():
        levels[r.level] = levels.get(r.level, 0) + 1
    found = lines.host_balanced_line_sample(spark, table_dir("odd"), 7).collect()
    assert {level: sum(r.level == level for r in found) for level in levels} == {level: min(7, n) for level, n in levels.items()}


def test_search_equals_reading_every_line_and_skips_files(spark, scratch_dir):
    table = lines.log_lines(spark, table_dir("sf0.001"))
    terms = ["pool", "user:4711", "ошибка", "10", "é", "😀", "pool", "no such text"]
    every = {(t, r.source, r.line_no, r.value) for r in table.collect() for t in terms if t in r.value}
    for name, parts in (("whole", [table]), ("parts", table.randomSplit([1.0, 1.0], 3))):
        for part in parts:
            search.store_lines(spark, part.unionByName(part.limit(20)), f"{scratch_dir}/{name}")
        found = search.search_lines(spark, f"{scratch_dir}/{name}", terms).collect()
        assert set(map(tuple, found)) == every and len(found) == len(every)
    one = spark.createDataFrame([("new.log", 1, "a rare wörd")], table.schema)
    search.store_lines(spark, one, f"{scratch_dir}/whole")
    assert len(search.files_with(spark, f"{scratch_dir}/whole", ["wörd"])) == 1
    assert search.search_lines(spark, f"{scratch_dir}/whole", ["wörd"]).first().source == "new.log"
    assert search.search_lines(spark, f"{scratch_dir}/whole", []).count() == search.search_lines(spark, f"{scratch_dir}/none").count() == 0


def test_index_is_read_only_around_the_runs_of_a_term(spark, scratch_dir):
    runs = spark.range(0, 200_000, 1, 1).selectExpr("lpad(string(id), 6, '0') AS run")
    runs.write.parquet(f"{scratch_dir}/runs")
    wanted = [f"{i:06d}" for i in (*range(30), 199_999)]
    found = spark.read.parquet(f"{scratch_dir}/runs").where(search._one_of(spark, wanted))
    assert sorted(r.run for r in found.collect()) == wanted
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000
    table = spark.read.parquet(f"{scratch_dir}/runs")
    for n in (0, 1, 30_000):
        assert table.where(search._one_of(spark, [f"{i:06d}" for i in range(n)])).count() == n


def test_runs_of_files_equal_plain_sets_in_less_time():
    rng = random.Random(4)
    letters = "abcdefgh :\x00é\U0001f600ж"
    values = ["".join(rng.choices(letters, k=rng.choice((0, 1, 2, 120)))) for _ in range(20_000)]
    files = ["a"] * 9_000 + ["b"] * 11_000
    names = ["file", "value"]
    batches = [pa.RecordBatch.from_arrays([pa.array(files[i : i + 4000]), pa.array(values[i : i + 4000])], names=names) for i in range(0, 20_000, 4000)]
    start = time.process_time()
    found = {b.column(0)[0].as_py(): b.column(1).to_pylist() for b in search._runs_of_files(iter(batches))}
    taken = time.process_time() - start
    start = time.process_time()
    plain = {f: set().union(*(search._runs(v) for g, v in zip(files, values) if f == g)) for f in "ab"}
    assert taken < (time.process_time() - start) / 2
    assert {f: {r for r in runs if "\n" not in r} for f, runs in found.items()} == plain
