"""DuckDB SQL equivalents of the reports in ``logs``."""

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

PARSED_LOG_CTES = r"""
split_files AS (
    SELECT *, string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS texts
    FROM (SELECT DISTINCT * FROM log_files WHERE content <> '')
), lines AS (
    SELECT file_id, app_name, modified_at, unnest(texts) AS line, unnest(range(1, len(texts) + 1)) AS line_no
    FROM split_files
), headed AS (
    SELECT *, regexp_extract(line, '^\[([^\]]*)\] \[([^\]]*)\] \{([^:]*)\.py:([^:]*):([0-9]{1,9})\} - (.*)$',
                             ['time', 'level', 'module', 'func', 'lineno', 'message']) AS parts,
           if(parts['lineno'] <> '', parts, NULL) AS head
    FROM lines
), grouped AS (
    SELECT file_id, app_name, modified_at, min(line_no) AS line_no, first(head ORDER BY line_no) AS first_head,
           string_agg(coalesce(head.message, line), chr(10) ORDER BY line_no) AS message
    FROM (SELECT *, count(head) OVER (PARTITION BY file_id ORDER BY line_no) AS record_no FROM headed)
    GROUP BY file_id, app_name, modified_at, record_no
), records AS (
    SELECT file_id, line_no, app_name,
           if(regexp_full_match(first_head.time,
                  '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]((0\d|1[0-7])[0-5]\d|1800)'),
              try_strptime(first_head.time, '%Y-%m-%dT%H:%M:%S%z'), NULL) AS ts,
           first_head.level AS level, first_head.module AS module, first_head.func AS func,
           first_head.lineno::INT AS lineno, message,
           CASE level WHEN 'DEBUG' THEN 10 WHEN 'WARNING' THEN 30 WHEN 'ERROR' THEN 40 WHEN 'CRITICAL' THEN 50
               ELSE 20 END AS severity,
           severity >= if(module = 'py4j', 40, 20) AS is_kept,
           coalesce(ts, modified_at) AS moment, to_timestamp(floor(epoch(moment) / 3600) * 3600) AS period
    FROM grouped
)"""

STRIPPED_LINES = f"""
WITH {PARSED_LOG_CTES}
SELECT file_id, line_no, app_name, regexp_replace(line, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') AS line FROM lines
"""

RECORDS = f"WITH {PARSED_LOG_CTES} SELECT file_id, line_no, app_name, ts, level, module, func, lineno, message FROM records"

RECORDS_ABOVE_THRESHOLD = f"""
WITH {PARSED_LOG_CTES} SELECT file_id, line_no, level, severity, module, message FROM records WHERE is_kept
"""

LIVE_RECORDS = f"""
WITH {PARSED_LOG_CTES}
SELECT file_id, line_no, app_name, period, message FROM records
QUALIFY dense_rank() OVER (PARTITION BY app_name ORDER BY period DESC) <= 4
"""

ERROR_HOTSPOTS = f"""
WITH {PARSED_LOG_CTES}
SELECT app_name, row_number() OVER (PARTITION BY app_name ORDER BY count(*) DESC, module, func, lineno)::INT AS rank,
       module, func, lineno, count(*) AS n_errors, max(ts) AS last_ts,
       first(message ORDER BY ts DESC NULLS LAST, file_id DESC, line_no DESC) AS last_message
FROM records WHERE level IN ('ERROR', 'CRITICAL')
GROUP BY app_name, module, func, lineno QUALIFY rank <= 5
"""

ARCHIVE_SUMMARY = f"""
WITH {PARSED_LOG_CTES}
SELECT app_name, period, count(*) AS n_records, count(DISTINCT file_id) AS n_files,
       count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS n_errors,
       min(moment) AS first_time, max(moment) AS last_time,
       rank() OVER (PARTITION BY app_name ORDER BY period DESC) <= 4 AS is_live
FROM records WHERE is_kept GROUP BY app_name, period
"""

PIPE_FORMAT_RECORDS = rf"""
WITH {PARSED_LOG_CTES}, written AS (
    SELECT app_name, to_timestamp(floor((epoch(ts) - 23400) / 86400) * 86400 + 23400) AS rotated_at,
           string_split(string_agg(
               concat(level, '|', strftime(ts AT TIME ZONE 'UTC', '%d.%m.%Y %H:%M:%S'), '|', module, ':', lineno, '|',
                      message), chr(10) ORDER BY ts, file_id, line_no), chr(10)) AS texts
    FROM records WHERE is_kept AND ts IS NOT NULL GROUP BY ALL
), reread AS (
    SELECT *, regexp_extract(text, '^(.*?)\|(\d\d\.\d\d\.\d{{4}} \d\d:\d\d:\d\d)\|(.*?):(\d{{1,9}})\|(.*)$',
                             ['level', 'time', 'module', 'lineno', 'message']) AS parts,
           if(parts['lineno'] <> '', parts, NULL) AS head
    FROM (SELECT app_name, rotated_at, unnest(texts) AS text, unnest(range(len(texts))) AS n FROM written)
), regrouped AS (
    SELECT app_name, rotated_at AS period, record_no, string_agg(text, chr(10) ORDER BY n) AS record,
           first(head ORDER BY n) AS fields, string_agg(coalesce(head.message, text), chr(10) ORDER BY n) AS message
    FROM (SELECT *, count(head) OVER (PARTITION BY app_name, rotated_at ORDER BY n) AS record_no FROM reread)
    GROUP BY ALL
)
SELECT app_name, period, record_no, record, try_strptime(fields.time, '%d.%m.%Y %H:%M:%S') AT TIME ZONE 'UTC' AS ts,
       fields.level AS level, fields.module AS module, fields.lineno::INT AS lineno, message,
       dense_rank() OVER (PARTITION BY app_name ORDER BY period DESC) <= 4 AS is_live
FROM regrouped
"""
