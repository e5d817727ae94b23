"""One chronological timeline of the log files of all hosts, and the incidents in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.constants import PATTERN
from loglens.functions.paths import host_of
from loglens.operators.bursts import bursts
from loglens.operators.multiline import HEADER_REGEX, assemble_events, event_heads
from loglens.operators.parse import with_log_date
from loglens.operators.ranking import global_rank

# Events that a file opens with and that come before its first one timed earlier than this are of the day before.
_LATE = 23 * 3600 + 59 * 60


def header_seconds(text: Column) -> Column:
    """Seconds since midnight at the start of a header line; null without a header or a real time of day."""
    header = F.when(text.rlike(HEADER_REGEX), text)
    hour, minute = (F.substring(header, at, 2).try_cast("int") for at in (1, 4))
    second = F.translate(F.substring(header, 7, 6), ",", ".").try_cast("decimal(8,3)")
    return F.when((hour < 24) & (minute < 60) & (second < 60), hour * 3600 + minute * 60 + second)


def _is_early() -> Column:
    """Whether a line is timed early enough to be of the day in the file's name; the first such line begins that day."""
    return header_seconds(F.col("value")) < _LATE


def _with_time(events: DataFrame, header: str) -> DataFrame:
    """Add ``ts``, from the date in the file's name and the clock time that the column ``header`` begins with.

    Events before the line ``day_from`` are of the day before.
    """
    events = with_log_date(events).withColumn("seconds", header_seconds(F.col(header)))
    day_before = F.coalesce((F.col("first_line_no") < F.col("day_from")).cast("int"), F.lit(0))
    date = F.date_sub("log_date", day_before).cast("timestamp_ntz")
    time = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("seconds").cast("decimal(18,6)"))
    return events.withColumn("ts", date + time)


def timed_events(lines: DataFrame) -> DataFrame:
    """All events with their date and time: ``ts, source, first_line_no, n_lines, level, text``.

    The date comes from the file's name; ts is null for events without a time.
    """
    events = _with_time(assemble_events(lines, day_from=_is_early()), "text")
    return events.select("ts", "source", "first_line_no", "n_lines", "level", "text")


def timed_heads(lines: DataFrame, pattern: str = PATTERN) -> DataFrame:
    """The same events without their text, which is never shuffled: ``ts, source, level, matching``.

    ``matching`` tells whether ``pattern`` occurs in one of the event's lines.
    """
    events = _with_time(event_heads(lines, pattern, day_from=_is_early()), "header")
    return events.select("ts", "source", "level", "matching")


def merged_timeline(lines: DataFrame) -> DataFrame:
    """All events, numbered by time: ``position, ts, source, first_line_no, n_lines, level, text``.

    Events without a time come last; those of equal time are in the order of source and line.
    """
    order = [F.col("ts").asc_nulls_last(), F.col("source"), F.col("first_line_no")]
    ranked = global_rank(timed_events(lines), order, "position", "bigint")
    return ranked.select("position", "ts", "source", "first_line_no", "n_lines", "level", "text")


def error_incidents(lines: DataFrame, gap_seconds: int = 60, pattern: str = PATTERN) -> DataFrame:
    """ERROR events of a host that follow one another within ``gap_seconds``, joined into incidents.

    Returns ``host, started_at, ended_at, n_errors, n_matching``; an event matches if ``pattern`` occurs in one of its
    lines. Events without a time are left out.
    """
    errors = timed_heads(lines, pattern).where((F.col("level") == "ERROR") & F.col("ts").isNotNull())
    counts = {"n_errors": F.lit(1), "n_matching": F.col("matching").cast("int")}
    return bursts(errors.withColumn("host", host_of()), "host", gap_seconds, counts)
