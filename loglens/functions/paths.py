"""Column expressions over a log file path such as ``/srv/logs/h1/svc.2024-03-04.0.log``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(source: Column | str = "source") -> Column:
    return F.substring_index(_col(source), "/", -1)


def log_date_of(source: Column | str = "source") -> Column:
    """The first yyyy-MM-dd in the file name, as a DATE; null if absent or not a real date."""
    found = F.regexp_extract(file_name(source), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.try_to_date(F.nullif(found, F.lit("")), "yyyy-MM-dd")


def host_of(source: Column | str = "source") -> Column:
    """The path segment just before the file name; null when the path has no '/'."""
    src = _col(source)
    return F.when(src.contains("/"), F.element_at(F.split(src, "/"), -2))
