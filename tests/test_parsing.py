"""Exact cases for parsing, bucketing, matching and the four reports on hand-written logs."""

from __future__ import annotations

from conftest import lines_df
from pyspark.sql import functions as F

from loglens.functions.lines import time_bucket
from loglens.functions.lines import time_bucket
from loglens.operators import parse as P
from loglens.operators import reports as R
from loglens.operators.ranking import by_count_keys, by_key_keys, global_rank, latest_first_keys

HIT = "ae0bf1cg2A5fZ9w"  # five units: matches the default pattern
NEAR = "ae0bf1cg2A5f"  # four units: does not

# A made-up log for the tests, covering rounding, carrying, hits outside the
# message, near misses and a line without a logger.
CORE_LOG = [
    f"09:15:04.499 [w-1] ERROR app.Db - {HIT}",
    f"09:15:04.500 [w-1] ERROR app.Db - ######{HIT}####",
    f"09:15:05.499 [w-1] ERROR app.Db - #{HIT}",
    f"09:15:10.000 [w-1] ERROR - {HIT}",
    f"09:15:59.500 [w-1] ERROR app.Db - {HIT}",
    f"09:16:00.100 [w-1] ERROR app.Db - {HIT}",
    f"09:15:04.000 [w-1] ERROR app.Db - {NEAR}",
    f"09:15:04.122 [w-2] INFO  app.Web - saw {HIT} then quit",
    f"09:15:04.200 [{HIT}] WARN  app.Web - plain",
    "09:15:04.300 [w-2] DEBUG app.Web - quiet",
]


def test_time_bucket_rounds_half_up_without_carry(spark):
    cases = {
        "12:00:04.122": "12:00:4",
        "09:15:04.499": "09:15:4",
        "09:15:04.500": "09:15:5",
        "09:15:59.500": "09:15:60",
        "09:16:00.100": "09:16:0",
        "09:15:04,000": None,
        "09:15": None,
        "09:15:4": "09:15:4",
        "09:15:04.4999999999999999999": "09:15:4",
        "09:15:04.": None,
        "a:b:07.5": "a:b:8",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict(df.select("t", time_bucket(F.col("t")).alias("b")).collect())
    assert got == cases


def test_message_length_counts_code_points(spark):
    df = lines_df(spark, ["09:15:04.000 [w] INFO  - a\U0001f600"])
    row = P.with_message_length(P.accepted_lines(df)).first()
    assert row.last_token == "a\U0001f600"
    assert row.message_length == 2


def test_core_log_reports(spark):
    lines = lines_df(spark, CORE_LOG)
    assert dict(R.level_counts(lines).collect()) == {"DEBUG": 1, "ERROR": 7, "INFO": 1, "WARN": 1}
    errors = dict(R.error_intervals(lines).collect())
    assert errors == {"09:15:4": 1, "09:15:5": 2, "09:15:10": 1, "09:15:60": 1, "09:16:0": 1}
    dist = {(r.level, r.bucket): r.n for r in R.level_distribution(lines).collect()}
    expected = {("ERROR", b): n for b, n in errors.items()}
    expected.update({("INFO", "09:15:4"): 1, ("WARN", "09:15:4"): 1})
    assert dist == expected
    keys = {r.key for r in R.level_distribution(lines).collect()}
    assert "ERROR_09:15:4" in keys
    assert dict(R.max_message_length(lines).collect()) == {"ERROR": 25, "INFO": 4, "WARN": 5}


def test_core_log_orders(spark):
    intervals = R.error_intervals(lines_df(spark, CORE_LOG))

    def order(keys):
        return [r.bucket for r in global_rank(intervals, keys).orderBy("rank").collect()]

    assert order(by_key_keys()) == ["09:15:10", "09:15:4", "09:15:5", "09:15:60", "09:16:0"]
    assert order(latest_first_keys()) == ["09:16:0", "09:15:60", "09:15:10", "09:15:5", "09:15:4"]
    assert order(by_count_keys()) == ["09:15:5", "09:15:4", "09:15:10", "09:15:60", "09:16:0"]
    top = R.top_error_intervals(intervals, 2).orderBy("rank").collect()
    assert [(r.bucket, r.n, r.rank) for r in top] == [("09:15:5", 2, 1), ("09:15:4", 1, 2)]


def test_global_rank_spans_many_partitions(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("bucket"), (F.col("id") % 7).alias("n"))
    ranked = global_rank(df.repartition(13), by_count_keys())
    rows = ranked.orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 5001))
    expected = sorted(((-r.n, float(r.bucket), r.bucket) for r in rows))
    assert [r.bucket for r in rows] == [e[2] for e in expected]


def test_irregular_lines(spark):
    values = [
        "",
        "\tat app.Db.open(Db.java:7)",
        "Caused by: java.io.IOException: closed",
        f"09:15:04,000 [w] ERROR app.Db - {HIT}",
        f"09:15:04.000 [pool 1] ERROR app.Db - {HIT}",
        f"09:15:04.000 [w] error app.Db - {HIT}",
        f"09:15:04.000 [w] INFO  app.Db - {HIT}  ",
        f"09:15:04.000 [w] INFO  app.Db - {HIT}\r",
    ]
    parsed = P.with_time_bucket(P.parse_logs(lines_df(spark, values))).orderBy("line_no").collect()
    got = [(r.level, r.bucket) for r in parsed]
    assert got == [
        (None, None),
        (None, None),
        ("java.io.IOException:", None),
        ("ERROR", None),
        ("1]", "09:15:4"),
        ("error", "09:15:4"),
        ("INFO", "09:15:4"),
        ("INFO", "09:15:4"),
    ]
    lengths = P.with_message_length(P.accepted_lines(lines_df(spark, values[-2:]))).collect()
    assert [r.message_length for r in lengths] == [15, 15]


def test_layout_fields(spark):
    values = [
        "12:00:00.000 [main] INFO  app.Web - hello world",
        "12:00:00.000 [pool 1] ERROR - boom",
        "12:00:00.000 [t] WARN  app.Db - ",
        "12:00:00.000 [a] b] DEBUG x - y",
        "Caused by: java.io.IOException: closed",
    ]
    rows = P.parse_logs(lines_df(spark, values)).orderBy("line_no").collect()
    got = [(r.thread, r.logger, r.message) for r in rows]
    assert got == [
        ("main", "app.Web", "hello world"),
        ("pool 1", None, "boom"),
        ("t", "app.Db", ""),
        ("a] b", "x", "y"),
        (None, None, None),
    ]


def test_malformed_modes(spark):
    import pytest

    df = lines_df(spark, ["x", "12:00:00.000 [t] INFO - m"])
    assert P.parse_logs(df, on_malformed="drop").count() == 1
    with pytest.raises(Exception):
        P.parse_logs(df, on_malformed="fail").collect()
    with pytest.raises(ValueError):
        P.parse_logs(df, on_malformed="other")


def test_run_summary_equals_separate_reports(spark):
    lines = lines_df(spark, CORE_LOG + ["junk", f"09:15:04,000 [w] ERROR app.Db - {HIT}"])
    rolled = R.reports_from_summary(R.line_summary(lines))
    assert sorted(rolled["level_counts"].collect()) == sorted(R.level_counts(lines).collect())
    assert sorted(rolled["level_distribution"].collect()) == sorted(R.level_distribution(lines).collect())
    assert sorted(rolled["error_intervals"].collect()) == sorted(R.error_intervals(lines).collect())
    assert sorted(rolled["max_message_length"].collect()) == sorted(R.max_message_length(lines).collect())


def test_buckets_of_any_length(spark):
    cases = {
        "9" * 38 + ".5": "1" + "0" * 38,
        "1" * 39: "1" * 39,
        "7" * 59 + "9.9": "7" * 58 + "80",
        "000000000012.4": "12",
        "0" * 12: "0",
        "0" * 12 + ".5": "1",
    }
    rows = spark.createDataFrame([(f"01:02:{s}", f"01:02:{b}") for s, b in cases.items()], "t string, b string")
    assert [r.x for r in rows.select(time_bucket("t").alias("x")).collect()] == [f"01:02:{b}" for b in cases.values()]


def test_long_seconds_are_compared_as_numbers(spark):
    seconds = ["5", "99999999999999998", "99999999999999999", "100000000000000000", "007", "x"]
    rows = [(f"10:00:{s}", 1) for s in seconds]
    intervals = spark.createDataFrame(rows, "bucket string, n bigint")
    ranked = {r.rank: r.bucket[6:] for r in R.rank_error_intervals(intervals).collect()}
    assert [ranked[i + 1] for i in range(6)] == ["5", "007", *seconds[1:4], "x"]
    latest = {r.rank: r.bucket[6:] for r in R.rank_error_intervals_latest_first(intervals).collect()}
    assert [latest[i + 1] for i in range(6)] == [*seconds[3:0:-1], "007", "5", "x"]
