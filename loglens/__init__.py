"""loglens: log analytics on Spark.

Reads application logs into DataFrames and computes the classic log reports
(lines per level, matching lines per level and second, the seconds with the
most matching errors, the longest matching message per level), plus parsing,
de-duplication, quality checks, streaming versions of the reports and a
synthetic log generator. All work is expressed with Spark's DataFrame API.
"""

from loglens.constants import PATTERN, STANDARD_LEVELS

__all__ = ["PATTERN", "STANDARD_LEVELS"]
