"""Rendering structured rows as log lines in the logger layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.render import clock_time, render_line

# Marker spliced into rendered event messages, chosen by event_id mod 3:
# a full pattern hit, a four-unit near miss, or nothing.
EVENT_MARKERS = ("ae0bf1cg2A5fZ9w", "ae0bf1cg2A5f", "")

# Level written for each event type; any other type is INFO.
EVENT_LEVELS = {"error": "ERROR", "signup": "WARN", "view": "DEBUG"}


def events_as_lines(events: DataFrame) -> DataFrame:
    """Render the shared ``events`` table as log lines: ``event_id, value``.

    The time keeps seconds and milliseconds but folds every event into the
    minutes 12:00 and 12:01, which fills the one-second buckets densely.
    """
    ts, uid, eid, etype = F.col("ts"), F.col("user_id"), F.col("event_id"), F.col("event_type")
    time = F.concat(
        F.lit("12:0"), (F.minute(ts) % 2).cast("string"), F.substring(clock_time(ts), 6, 7)
    )
    level = F.lit("INFO")
    for name, lv in reversed(list(EVENT_LEVELS.items())):
        level = F.when(etype == name, F.lit(lv)).otherwise(level)
    marker = F.element_at(F.array(*[F.lit(m) for m in EVENT_MARKERS]), (eid % 3 + 1).cast("int"))
    message = F.concat(
        F.repeat(F.lit("#"), (uid % 40).cast("int")),
        marker,
        F.repeat(F.lit("~"), (eid % 97).cast("int")),
        etype,
    )
    thread = F.concat(F.lit("w-"), (uid % 8).cast("string"))
    return events.select(
        eid.alias("event_id"),
        render_line(time, thread, level, F.lit("app.Events"), message, null_message_as_empty=False).alias(
            "value"
        ),
    )


def render_records(records: DataFrame) -> DataFrame:
    """One rendered line per distinct ``record_id``: ``record_id, log_date, value``.

    Re-delivered copies of a record are identical, so any one of them is kept.
    The message is copied unchanged, embedded newlines included.
    """
    distinct = records.dropDuplicates(["record_id"])
    return distinct.select(
        "record_id",
        F.to_date("ts").alias("log_date"),
        render_line(clock_time("ts"), "thread", "level", "logger", "message").alias("value"),
    )


def split_into_lines(rendered: DataFrame) -> DataFrame:
    """Split rendered values at newlines into separate lines, as a text reader would."""
    return rendered.select(F.explode(F.split(F.col("value"), "\n")).alias("value"))
