"""Reference SQL for the log-line queries, written independently of the Spark code.

Each constant states in plain SQL what one query returns, over tables
registered as views under their own names (``log_lines``, ``log_files``,
``log_records``, ``events``). The tests run them with DuckDB and compare the
rows with the Spark jobs. DuckDB's regex dialect is RE2; the patterns used
here mean the same in RE2 and Java.
"""

from __future__ import annotations

from loglens.constants import PATTERN

# Lines with their parsed fields: cleaned text r, tokens, level, last token, bucket.
_PARSED = r"""
c AS (
  SELECT source, line_no, value, rtrim(regexp_replace(value, '\r$', ''), ' ') AS r
  FROM log_lines
),
k AS (SELECT *, string_split(r, ' ') AS tok FROM c),
p AS (
  SELECT source, line_no, value, r,
    CASE WHEN len(tok) >= 3 THEN tok[1] END AS log_time,
    CASE WHEN len(tok) >= 3 THEN tok[3] END AS level,
    CASE WHEN len(tok) >= 3 THEN tok[-1] END AS last_token
  FROM k
),
b AS (
  SELECT *,
    CASE WHEN len(string_split(log_time, ':')) >= 3
          AND regexp_full_match(string_split(log_time, ':')[3], '[0-9]+(\.[0-9]+)?')
    THEN string_split(log_time, ':')[1] || ':' || string_split(log_time, ':')[2] || ':' ||
         CAST(CAST(round(TRY_CAST(string_split(log_time, ':')[3] AS DOUBLE)) AS BIGINT) AS VARCHAR)
    END AS bucket,
    regexp_matches(value, '__PATTERN__') AS matched,
    CAST(length(last_token) AS BIGINT) AS message_length,
    regexp_extract(
      filename_of_source, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS date_text
  FROM (SELECT *, string_split(source, '/')[-1] AS filename_of_source FROM p)
),
lines AS (
  SELECT *, TRY_CAST(nullif(date_text, '') AS DATE) AS log_date,
    CASE WHEN contains(source, '/') THEN string_split(source, '/')[-2] END AS host
  FROM b
)
""".replace("__PATTERN__", PATTERN)

LINE_TIME_BUCKETS_SQL = f"""
WITH {_PARSED}
SELECT source, line_no, log_time, bucket FROM lines
WHERE level IS NOT NULL AND bucket IS NOT NULL
"""

PATTERN_MATCHING_LINES_SQL = f"""
SELECT source, line_no, value FROM log_lines WHERE regexp_matches(value, '{PATTERN}')
"""

ERROR_LINES_SQL = f"""
WITH {_PARSED}
SELECT source, line_no, value FROM lines WHERE level = 'ERROR'
"""

LINE_MESSAGE_LENGTHS_SQL = f"""
WITH {_PARSED}
SELECT source, line_no, level, last_token, message_length FROM lines WHERE level IS NOT NULL
"""

MALFORMED_LINES_SQL = f"""
WITH {_PARSED},
flagged AS (
  SELECT DISTINCT source, line_no, value,
    CASE WHEN level IS NULL THEN 'too_few_tokens'
         WHEN bucket IS NULL THEN 'bad_time'
         WHEN level NOT IN ('ERROR', 'WARN', 'INFO', 'DEBUG') THEN 'unknown_level' END AS reason
  FROM lines
)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""

DEDUPE_LOG_LINES_SQL = """
SELECT DISTINCT source, line_no, value FROM log_lines
"""

LEVEL_COUNTS_SQL = f"""
WITH {_PARSED}
SELECT level, CAST(count(*) AS BIGINT) AS n FROM lines WHERE level IS NOT NULL GROUP BY level
"""

LEVEL_DISTRIBUTION_SQL = f"""
WITH {_PARSED}
SELECT level, bucket, level || '_' || bucket AS key, CAST(count(*) AS BIGINT) AS n
FROM lines WHERE level IS NOT NULL AND matched AND bucket IS NOT NULL
GROUP BY level, bucket
"""

_ERROR_COUNTS = f"""
WITH {_PARSED},
counts AS (
  SELECT bucket, CAST(count(*) AS BIGINT) AS n,
    TRY_CAST(string_split(bucket, ':')[1] AS DOUBLE) AS h,
    TRY_CAST(string_split(bucket, ':')[2] AS DOUBLE) AS m,
    TRY_CAST(string_split(bucket, ':')[3] AS DOUBLE) AS s
  FROM lines WHERE level = 'ERROR' AND bucket IS NOT NULL AND matched
  GROUP BY bucket
)
"""

ERROR_INTERVALS_SQL = (
    _ERROR_COUNTS
    + """
SELECT bucket, n, CAST(row_number() OVER (ORDER BY n DESC, h ASC NULLS LAST, m ASC NULLS LAST,
  s ASC NULLS LAST, bucket) AS INTEGER) AS rank FROM counts
"""
)

ERROR_INTERVALS_BY_KEY_SQL = (
    _ERROR_COUNTS
    + """
SELECT bucket, n, CAST(row_number() OVER (ORDER BY bucket) AS INTEGER) AS rank FROM counts
"""
)

ERROR_INTERVALS_LATEST_FIRST_SQL = (
    _ERROR_COUNTS
    + """
SELECT bucket, n, CAST(row_number() OVER (ORDER BY h DESC NULLS LAST, m DESC NULLS LAST,
  s DESC NULLS LAST, bucket) AS INTEGER) AS rank FROM counts
"""
)

TOP_ERROR_INTERVALS_SQL = f"""
SELECT * FROM ({ERROR_INTERVALS_SQL}) WHERE rank <= 10
"""

MAX_MESSAGE_LENGTH_SQL = f"""
WITH {_PARSED}
SELECT level, max(message_length) AS max_length FROM lines
WHERE level IS NOT NULL AND matched GROUP BY level
"""

RUN_ALL_REPORTS_SQL = f"""
SELECT 'level_counts' AS report, level, CAST(NULL AS VARCHAR) AS bucket, n, CAST(NULL AS BIGINT) AS max_length
FROM ({LEVEL_COUNTS_SQL})
UNION ALL
SELECT 'level_distribution', level, bucket, n, NULL FROM ({LEVEL_DISTRIBUTION_SQL})
UNION ALL
SELECT 'error_intervals', NULL, bucket, n, NULL FROM ({ERROR_INTERVALS_SQL})
UNION ALL
SELECT 'max_message_length', level, NULL, NULL, max_length FROM ({MAX_MESSAGE_LENGTH_SQL})
"""

LEVEL_COUNTS_BY_DAY_SQL = f"""
WITH {_PARSED}
SELECT log_date, level, CAST(count(*) AS BIGINT) AS n FROM lines WHERE level IS NOT NULL
GROUP BY log_date, level
"""

ERROR_INTERVALS_BY_DAY_SQL = f"""
WITH {_PARSED},
counts AS (
  SELECT log_date, bucket, CAST(count(*) AS BIGINT) AS n,
    TRY_CAST(string_split(bucket, ':')[1] AS DOUBLE) AS h,
    TRY_CAST(string_split(bucket, ':')[2] AS DOUBLE) AS m,
    TRY_CAST(string_split(bucket, ':')[3] AS DOUBLE) AS s
  FROM lines WHERE level = 'ERROR' AND bucket IS NOT NULL AND matched
  GROUP BY log_date, bucket
)
SELECT log_date, bucket, n, CAST(row_number() OVER (PARTITION BY log_date ORDER BY n DESC,
  h ASC NULLS LAST, m ASC NULLS LAST, s ASC NULLS LAST, bucket) AS INTEGER) AS rank FROM counts
"""

LEVEL_COUNTS_BY_HOST_SQL = f"""
WITH {_PARSED}
SELECT host, level, CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(matched AS INTEGER)) AS BIGINT) AS n_matching
FROM lines WHERE level IS NOT NULL GROUP BY host, level
"""

PATTERN_HIT_RATE_BY_LEVEL_SQL = f"""
WITH {_PARSED}
SELECT level, CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(matched AS INTEGER)) AS BIGINT) AS n_matching,
  sum(CAST(matched AS INTEGER)) / count(*) AS hit_rate
FROM lines WHERE level IS NOT NULL GROUP BY level
"""

LONGEST_MATCHING_MESSAGES_SQL = f"""
WITH {_PARSED},
m AS (SELECT * FROM lines WHERE level IS NOT NULL AND matched),
best AS (SELECT level, max(message_length) AS max_length FROM m GROUP BY level)
SELECT DISTINCT m.level, source, line_no, value, last_token, message_length
FROM m JOIN best ON m.level = best.level AND m.message_length = best.max_length
"""

LOG_FILE_REGISTRY_GAPS_SQL = """
WITH l AS (SELECT source, CAST(count(DISTINCT line_no) AS BIGINT) AS n_lines FROM log_lines GROUP BY source),
r AS (SELECT source, CAST(count(*) AS BIGINT) AS n_registrations FROM log_files GROUP BY source),
j AS (
  SELECT coalesce(l.source, r.source) AS source, coalesce(n_lines, 0) AS n_lines,
         coalesce(n_registrations, 0) AS n_registrations
  FROM l FULL OUTER JOIN r ON l.source = r.source
)
SELECT source, 'unregistered' AS issue, n_lines, n_registrations FROM j WHERE n_lines > 0 AND n_registrations = 0
UNION ALL
SELECT source, 'empty', n_lines, n_registrations FROM j WHERE n_registrations > 0 AND n_lines = 0
UNION ALL
SELECT source, 'registered_twice', n_lines, n_registrations FROM j WHERE n_registrations > 1
"""

EVENTS_LOG_LINES_SQL = """
SELECT event_id,
  '12:0' || CAST(minute(ts) % 2 AS VARCHAR) || strftime(ts, ':%S.%g') || ' [w-' || CAST(user_id % 8 AS VARCHAR) || '] ' ||
  CASE event_type WHEN 'error' THEN 'ERROR' WHEN 'signup' THEN 'WARN ' WHEN 'view' THEN 'DEBUG' ELSE 'INFO ' END ||
  ' app.Events - ' || repeat('#', CAST(user_id % 40 AS INTEGER)) ||
  CASE event_id % 3 WHEN 0 THEN 'ae0bf1cg2A5fZ9w' WHEN 1 THEN 'ae0bf1cg2A5f' ELSE '' END ||
  repeat('~', CAST(event_id % 97 AS INTEGER)) || event_type AS value
FROM events
"""


def over_events(sql: str) -> str:
    """The same query with the rendered events log in place of ``log_lines``."""
    return (
        f"WITH log_lines AS (SELECT 'events' AS source, event_id AS line_no, value FROM ({EVENTS_LOG_LINES_SQL})) "
        + ("SELECT * FROM (" + sql + ")")
    )


EVENTS_TOP_ERROR_INTERVALS_SQL = over_events(ERROR_INTERVALS_SQL)
EVENTS_ALL_REPORTS_SQL = over_events(RUN_ALL_REPORTS_SQL)
