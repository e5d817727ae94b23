"""Column builders: parsing, path and rendering expressions and random draws."""

from loglens.functions.lines import (
    LAYOUT_REGEX,
    bucket_order_keys,
    clean_line,
    matches,
    message_length,
    time_bucket,
)
from loglens.functions.paths import host_of, log_date_of

__all__ = [
    "LAYOUT_REGEX",
    "bucket_order_keys",
    "clean_line",
    "host_of",
    "log_date_of",
    "matches",
    "message_length",
    "time_bucket",
]
