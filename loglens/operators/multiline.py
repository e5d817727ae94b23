"""Joining stack traces and other continuation lines to the line they follow.

Each continuation line belongs to the nearest header line above it in the
same file. Finding that header is an as-of lookup along ``line_no``. A window
over a whole file would put a busy file into one task, so files are cut into
fixed ranges of line numbers ("chunks"):

1. Within a chunk, a running maximum gives the last header so far.
2. One row per chunk keeps the chunk's last header; a running maximum over
   those rows (``line_no / chunk_lines`` times fewer than the lines) carries
   the last header of earlier chunks into chunks that start mid-event.
3. Lines are grouped by the header they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.constants import PATTERN
from loglens.functions import lines as L
from loglens.operators.parse import dedupe_lines

# A header starts with a clock time (dot or comma before the milliseconds) and a space.
HEADER_REGEX = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}[.,][0-9]{3} "

DEFAULT_CHUNK_LINES = 65536


def _with_event_start(lines: DataFrame, chunk_lines: int, first: dict[str, Column], **columns: Column) -> DataFrame:
    """Each line once, with ``event_start``, the number of the header it belongs to, and ``columns`` of the line.

    For each name in ``first``, the number of the file's first line that meets the condition is added; null if none does.
    Only these columns are shuffled, not the whole line.
    """
    if chunk_lines < 1:
        raise ValueError("chunk_lines must be positive")
    marks = {
        "chunk": F.floor(F.col("line_no") / F.lit(chunk_lines)),
        "header_no": F.when(F.col("value").rlike(HEADER_REGEX), F.col("line_no")),
    }
    narrow = lines.withColumns(marks).select("source", "line_no", *marks, *(c.alias(name) for name, c in columns.items()))
    # Dealt out by chunk once: copies are removed and headers looked up where the lines then lie.
    d = dedupe_lines(narrow.repartition("source", "chunk"), ["source", "chunk", "line_no"])
    within = Window.partitionBy("source", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("header_here", F.max("header_no").over(within))

    file = Window.partitionBy("source").orderBy("chunk")
    earlier = file.rowsBetween(Window.unboundedPreceding, -1)
    whole = file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Copies do not change a maximum or minimum, so this reads the lines as they are and shuffles no text.
    carried = (
        lines.withColumns(marks)
        .groupBy("source", "chunk")
        .agg(
            F.max("header_no").alias("chunk_last_header"),
            *(F.min(F.when(condition, F.col("line_no"))).alias(name) for name, condition in first.items()),
        )
        .select(
            "source",
            "chunk",
            F.max("chunk_last_header").over(earlier).alias("carried_header"),
            *(F.min(name).over(whole).alias(name) for name in first),
        )
    )
    return d.join(carried, ["source", "chunk"]).withColumn(
        "event_start", F.coalesce(F.col("header_here"), F.col("carried_header"))
    )


def event_heads(
    lines: DataFrame, pattern: str = PATTERN, chunk_lines: int = DEFAULT_CHUNK_LINES, **first: Column
) -> DataFrame:
    """The events of ``assemble_events`` without their text: ``source, first_line_no, level, header, matching``.

    ``header`` is the clock time that the event begins with, up to the space after it, and null without a header. ``matching`` tells
    whether ``pattern`` occurs in one of the event's lines. ``first`` is as in ``assemble_events``.
    """
    is_header = F.col("value").rlike(HEADER_REGEX)
    placed = _with_event_start(
        lines,
        chunk_lines,
        first,
        header=F.when(is_header, F.substring("value", 1, 13)),
        level=F.when(is_header, L.level_of(L.head_tokens(L.clean_line(F.col("value"))))),
        matching=L.matches(F.col("value"), pattern),
    )
    return placed.groupBy("source", "event_start").agg(
        F.min("line_no").alias("first_line_no"),
        *(F.max(name).alias(name) for name in ("level", "header", "matching", *first)),
    ).drop("event_start")


def assemble_events(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, **first: Column) -> DataFrame:
    """One row per logging call: ``source, first_line_no, last_line_no, n_lines, level, text``.

    Re-delivered copies are dropped first. Lines before a file's first header
    form one event without a header (null level). ``text`` joins the lines,
    each without one final carriage return, with newlines in line order.

    For each name in ``first``, a column with the number of the file's first line that meets the condition is added.
    """
    placed = _with_event_start(lines, chunk_lines, first, value=F.col("value"))
    line = L.clean_line(F.col("value"))
    tok = L.head_tokens(line)
    text_line = L.without_final_cr(F.col("value"))
    is_header = F.col("line_no") == F.col("event_start")
    return (
        placed.groupBy("source", "event_start")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count(F.lit(1)).alias("n_lines"),
            F.max(F.when(is_header, L.level_of(tok))).alias("level"),
            F.array_sort(F.collect_list(F.struct(F.col("line_no"), text_line.alias("t")))).alias("parts"),
            *(F.max(name).alias(name) for name in first),
        )
        .select(
            "source",
            "first_line_no",
            "last_line_no",
            "n_lines",
            "level",
            F.array_join(F.transform("parts", lambda p: p["t"]), "\n").alias("text"),
            *first,
        )
    )
