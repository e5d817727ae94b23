"""Column expressions over a raw log line.

A line is parsed by position, as the log reports define it: one final
carriage return and the trailing spaces are dropped, the rest is split on
single spaces, token 1 is the time of day, token 3 the level and the last
token the "message". Everything here is a built-in Spark expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.constants import PATTERN

# Full layout of a regular line: time, [thread], upper-case level, spaces,
# optional logger and a space, then '-', an optional space and the message.
# The thread is the shortest text that lets the rest fit; DOTALL lets a
# message hold any character, and \z anchors at the very end.
LAYOUT_REGEX = (
    r"(?s)^([0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) \[(.*?)\] ([A-Z]+) +(?:(\S+) )??- ?(.*)\z"
)

# A plain decimal number: ASCII digits, optionally a dot and more digits.
_SECONDS_REGEX = r"^[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_final_cr(value: Column | str = "value") -> Column:
    """The line without one final carriage return.

    Tested with ``endswith`` and cut with ``substr`` on Spark's own string
    type, which is several times cheaper than a regular expression.
    """
    v = _col(value)
    return F.when(v.endswith("\r"), F.substr(v, F.lit(1), F.char_length(v) - 1)).otherwise(v)


def clean_line(value: Column | str = "value") -> Column:
    """The line without one final carriage return and then without trailing spaces."""
    return F.rtrim(without_final_cr(value))


def head_tokens(line: Column) -> Column:
    """The first three space-separated tokens and the remainder (a bounded split)."""
    return F.split(line, " ", 4)


def is_accepted(tokens: Column) -> Column:
    """A line is accepted when it has at least three tokens."""
    return F.size(tokens) >= 3


def log_time_of(tokens: Column) -> Column:
    return F.when(is_accepted(tokens), F.get(tokens, 0))


def level_of(tokens: Column) -> Column:
    return F.when(is_accepted(tokens), F.get(tokens, 2))


def last_token_of(line: Column, tokens: Column) -> Column:
    return F.when(is_accepted(tokens), F.substring_index(line, " ", -1))


def _rounded_digits(digits: Column, round_up: Column) -> Column:
    """A number of any length without leading zeros, plus one if rounded up."""
    plain = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    # The last digit that is not 9 grows by one, and the nines behind it turn to zeros.
    kept = F.regexp_replace(plain, r"9+\z", "")
    last = F.when(kept == "", F.lit(1)).otherwise(F.right(kept, F.lit(1)).try_cast("int") + 1)
    head = F.substr(kept, F.lit(1), F.greatest(F.char_length(kept) - 1, F.lit(0)))
    zeros = F.repeat(F.lit("0"), F.char_length(plain) - F.char_length(kept))
    return F.when(round_up, F.concat(head, last.cast("string"), zeros)).otherwise(plain)


def time_bucket(log_time: Column | str) -> Column:
    """The one-second bucket of a time of day, or null when it has none.

    The seconds are rounded half up and written without padding; minutes and
    hours never carry, so ``09:15:59.500`` gives ``09:15:60``. The rounding is
    done on the digits themselves, so it is exact for any number of decimals.
    """
    parts = F.split(_col(log_time), ":", 4)
    seconds = F.get(parts, 2)
    whole = F.substring_index(seconds, ".", 1)
    fraction = F.when(seconds.contains("."), F.substring_index(seconds, ".", -1))
    round_up = F.coalesce(F.substring(fraction, 1, 1) >= F.lit("5"), F.lit(False))
    short = F.try_add(whole.try_cast("int"), F.when(round_up, F.lit(1)).otherwise(F.lit(0))).cast("string")
    rounded = F.when(F.char_length(whole) < 10, short).otherwise(_rounded_digits(whole, round_up))
    bucket = F.concat(F.get(parts, 0), F.lit(":"), F.get(parts, 1), F.lit(":"), rounded)
    return F.when(seconds.rlike(_SECONDS_REGEX), bucket)


def bucket_order_keys(bucket: Column | str = "bucket") -> list[Column]:
    """Hour, minute and second of a bucket as numbers, for ordering by time; null where a part is no number.

    Doubles do not tell long numbers apart, so equal ones are compared by their digits.
    """

    def number(part: Column) -> Column:
        value = part.try_cast("double")
        digits = F.when(part.rlike(r"^0*[1-9][0-9]{15,}\z"), F.regexp_replace(part, "^0+", ""))
        return F.when(value.isNotNull(), F.struct(value.alias("value"), F.char_length(digits).alias("n"), digits.alias("digits")))

    parts = F.split(_col(bucket), ":", 3)
    return [number(F.get(parts, i)) for i in range(3)]


def message_length(last_token: Column | str = "last_token") -> Column:
    """Length of the message token in Unicode code points, as a BIGINT."""
    return F.char_length(_col(last_token)).cast("long")


def matches(value: Column | str = "value", pattern: str = PATTERN) -> Column:
    """True when the pattern occurs anywhere in the raw line (case-sensitive)."""
    return _col(value).rlike(pattern)


def fits_layout(line: Column) -> Column:
    return line.rlike(LAYOUT_REGEX)


def layout_fields(line: Column) -> dict[str, Column]:
    """Thread, logger and message of a line that fits the regular layout, else nulls."""
    fits = fits_layout(line)
    return {
        "thread": F.when(fits, F.regexp_extract(line, LAYOUT_REGEX, 2)),
        "logger": F.when(fits, F.nullif(F.regexp_extract(line, LAYOUT_REGEX, 4), F.lit(""))),
        "message": F.when(fits, F.regexp_extract(line, LAYOUT_REGEX, 5)),
    }
