"""Alerts for bursts of errors, against a loop over all records."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from conftest import table_dir

from loglens.sources.tables import LOG_RECORDS_SCHEMA, read_table
from loglens.streaming import alerts


def bursts_of(records, gap):
    """Each logger's bursts among the distinct ERROR records, found one record after the other."""
    found, last = [], {}
    errors = {(r.record_id, r.ts, r.logger) for r in records if r.level == "ERROR"}
    for _, ts, logger in sorted(errors, key=lambda e: (e[1], e[0])):
        burst = last.get(logger)
        if burst is None or ts - burst[2] > timedelta(seconds=gap):
            last[logger] = burst = [logger, ts, ts, 0]
            found.append(burst)
        burst[2:] = [ts, burst[3] + 1]
    return sorted(map(tuple, found), key=str)


def land(spark, root, records):
    rows = spark.createDataFrame(records, LOG_RECORDS_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(os.path.join(root, "log_records.parquet"))


def listed(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_alerts_equal_a_loop_over_all_records(spark, scratch_dir):
    records = read_table(spark, table_dir("odd"), "log_records").collect()
    found = alerts.stream_error_alerts(spark, table_dir("odd"), scratch_dir + "/out", gap_seconds=3600)
    assert listed(found) == bursts_of(records, 3600)


def test_alerts_come_once_and_survive_stops_whatever_the_order(spark, scratch_dir):
    records = sorted(read_table(spark, table_dir("sf0.01"), "log_records").collect(), key=lambda r: (r.ts, r.record_id))
    day = [[r for r in records if r.ts.day // 3 == d] for d in range(1, 6)]
    out, given = scratch_dir + "/out", []
    for i, part in enumerate(day):
        land(spark, scratch_dir, part[::-1] + (day[i - 1][-20:] if i else []))
        whole = alerts.stream_error_alerts(spark, scratch_dir, out, gap_seconds=1800)
        given.append(set(listed(alerts.read_alerts(spark, out))))
    assert listed(whole) == bursts_of(records, 1800)
    assert all(a < b for a, b in zip(given, given[1:], strict=False))
    assert alerts.open_bursts(spark, out, 1800).count() < 20


def test_late_records_go_to_their_own_table_and_repeated_batches_change_nothing(spark, scratch_dir):
    noon = datetime(2024, 3, 4, 12)

    def record(number, hours, level="ERROR", logger=None):  # made-up records
        return (number, noon + timedelta(hours=hours), "t", level, logger, "m")

    write = alerts.alert_writer(scratch_dir + "/out/batches", 60, 1)
    parts = [[record(1, 0), record(2, 0), record(3, 3, "INFO")], [record(4, 1.5), record(1, 0), record(5, 2.5)], []]
    for number, part in enumerate(parts):
        for _ in range(2):
            write(spark.createDataFrame(part, LOG_RECORDS_SCHEMA), number)
    assert listed(alerts.read_alerts(spark, scratch_dir + "/out")) == [(None, noon, noon, 2)]
    assert sorted(r.record_id for r in alerts.read_late(spark, scratch_dir + "/out").collect()) == [1, 4]
    later = noon + timedelta(hours=2.5)
    assert listed(alerts.open_bursts(spark, scratch_dir + "/out")) == [(None, later, later, 1)]
