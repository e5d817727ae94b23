"""Parsing, filtering and de-duplicating tables of log lines.

Every function takes and returns a DataFrame and adds only built-in
expressions, so Catalyst can prune unused fields and push filters down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import PATTERN
from loglens.functions import lines as L
from loglens.functions.paths import host_of, log_date_of

_MALFORMED_MODES = ("keep", "drop", "fail")


def _with_tokens(df: DataFrame, value: str) -> DataFrame:
    # Two projection steps so the cleaned line and its split are each computed
    # once per row and shared by the fields derived from them.
    return df.withColumn("_line", L.clean_line(value)).withColumn("_tok", L.head_tokens(F.col("_line")))


def _handle_malformed(df: DataFrame, on_malformed: str, what: str, bad) -> DataFrame:
    if on_malformed not in _MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {_MALFORMED_MODES}, not {on_malformed!r}")
    if on_malformed == "drop":
        return df.where(~bad)
    if on_malformed == "fail":
        # The check sits in a filter so that it runs for every row, before any
        # later filter could remove the offending line.
        return df.where(F.when(bad, F.raise_error(F.concat(F.lit(what + ": "), F.col("value")))).otherwise(F.lit(True)))
    return df


def parse_logs(df: DataFrame, on_malformed: str = "keep", value: str = "value") -> DataFrame:
    """Add ``log_time, level, last_token, thread, logger, message`` to a table of lines.

    A line is accepted when it has at least three space-separated tokens.
    ``on_malformed``: ``"keep"`` leaves rejected lines with null fields,
    ``"drop"`` removes them and ``"fail"`` raises on the first one.
    """
    t = _with_tokens(df, value)
    line, tok = F.col("_line"), F.col("_tok")
    out = t.withColumns(
        {
            "log_time": L.log_time_of(tok),
            "level": L.level_of(tok),
            "last_token": L.last_token_of(line, tok),
            **L.layout_fields(line),
        }
    ).drop("_line", "_tok")
    return _handle_malformed(out, on_malformed, "line has fewer than three tokens", F.col("level").isNull())


def accepted_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Accepted lines with ``log_time, level, last_token``: the fields every report reads."""
    t = _with_tokens(df, value)
    tok = F.col("_tok")
    return (
        t.where(L.is_accepted(tok))
        .withColumns(
            {
                "log_time": F.get(tok, 0),
                "level": F.get(tok, 2),
                "last_token": F.substring_index(F.col("_line"), " ", -1),
            }
        )
        .drop("_line", "_tok")
    )


def with_time_bucket(df: DataFrame, on_malformed: str = "keep") -> DataFrame:
    """Add ``bucket``, the time of day rounded half up to the second without carrying."""
    out = df.withColumn("bucket", L.time_bucket(F.col("log_time")))
    return _handle_malformed(
        out, on_malformed, "unreadable time", F.col("log_time").isNotNull() & F.col("bucket").isNull()
    )


def with_message_length(df: DataFrame) -> DataFrame:
    """Add ``message_length``, the code-point length of the last token, as BIGINT."""
    return df.withColumn("message_length", L.message_length(F.col("last_token")))


def with_report_key(df: DataFrame) -> DataFrame:
    """Add ``key`` = level + '_' + bucket, the composite key of the distribution report."""
    return df.withColumn("key", F.concat(F.col("level"), F.lit("_"), F.col("bucket")))


def with_log_date(df: DataFrame) -> DataFrame:
    """Add ``log_date``, the date in the file name of ``source``."""
    return df.withColumn("log_date", log_date_of(F.col("source")))


def with_host(df: DataFrame) -> DataFrame:
    """Add ``host``, the folder that holds the file named by ``source``."""
    return df.withColumn("host", host_of(F.col("source")))


def filter_pattern(df: DataFrame, pattern: str = PATTERN, value: str = "value") -> DataFrame:
    """Keep lines in which ``pattern`` occurs anywhere in the raw text (case-sensitive)."""
    return df.where(L.matches(F.col(value), pattern))


def filter_level(df: DataFrame, level: str = "ERROR") -> DataFrame:
    """Keep lines whose level equals ``level`` exactly; not a severity threshold."""
    return df.where(F.col("level") == F.lit(level))


def dedupe_lines(df: DataFrame, keys: Sequence[str] = ("source", "line_no")) -> DataFrame:
    """One row per physical line: re-delivered copies (equal keys) collapse to one.

    The shuffle is hashed on the whole key, so one busy file still spreads
    over every task.
    """
    return df.dropDuplicates(list(keys))
