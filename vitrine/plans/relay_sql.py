"""DuckDB SQL equivalents of the reports in ``relay``."""

from vitrine.plans.launches_sql import APP_NAME_CTES
from vitrine.plans.logs_sql import WHITESPACE_CHARS

CLASSIFIED_LINE_CTES = rf"""
{APP_NAME_CTES}, stripped AS (
    SELECT DISTINCT run_id, seq, logged_at, regexp_replace(line, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') AS raw
    FROM relay_lines
), judged AS (
    SELECT run_id, seq, logged_at,
           CASE
               WHEN mode IS DISTINCT FROM 'ssh' THEN regexp_replace(raw, '\[[^\[]*\.go:[0-9]+\]', '[client]', 'g')
               WHEN raw LIKE 'RemoteAddress%' THEN 'RemoteAddress: ' || coalesce(url, 'unknown')
               ELSE raw
           END AS line,
           regexp_matches(line, 'start proxy success|start visitor success|RemoteAddress') AS is_started,
           CASE
               WHEN line LIKE '%start error: proxy%already exists%' THEN 'name_conflict'
               WHEN line LIKE '%start new visitor connection error%' THEN 'visitor_error'
           END AS failure
    FROM stripped LEFT JOIN named USING (run_id)
    WHERE mode IS DISTINCT FROM 'ssh' OR (raw <> '' AND NOT contains(raw, 'frp (via SSH)'))
), kept AS (
    SELECT * FROM judged
    QUALIFY count(failure) OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), followed AS (
    SELECT run_id, count(*) AS n_lines, min(seq) FILTER (is_started) AS started_seq,
           min(seq) FILTER (failure IS NOT NULL) AS fatal_seq, min(failure) AS failure
    FROM kept GROUP BY run_id
), screened AS (
    SELECT *, CASE WHEN error IS NOT NULL THEN 'rejected'
                   WHEN is_secret AND mode = 'ssh' THEN 'unsupported' END AS refusal
    FROM named
), outcomes AS (
    SELECT s.run_id, started_at, mode, url, coalesce(n_lines, 0) AS n_lines, started_seq, fatal_seq,
           coalesce(refusal, failure, if(started_seq IS NULL, 'pending', 'started')) AS outcome
    FROM screened s LEFT JOIN followed f ON f.run_id = s.run_id AND refusal IS NULL
)"""

CLEAN_LINES = f"WITH {CLASSIFIED_LINE_CTES} SELECT run_id, seq, line FROM judged"

LINE_FLAGS = (
    f"WITH {CLASSIFIED_LINE_CTES} SELECT run_id, seq, is_started, failure FROM judged"
)

LINES_UNTIL_FATAL = f"WITH {CLASSIFIED_LINE_CTES} SELECT run_id, seq, line, failure IS NOT NULL AS is_fatal FROM kept"

RUN_OUTCOMES = f"WITH {CLASSIFIED_LINE_CTES} SELECT run_id, outcome, url, n_lines, started_seq, fatal_seq FROM outcomes"

ROTATED_RECORDS = f"""
WITH {CLASSIFIED_LINE_CTES}
SELECT run_id, seq, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS period,
       strftime(make_timestamp(epoch_us(logged_at)), '[%Y-%m-%dT%H:%M:%S+0000]')
           || ' [INFO] {{relay.py:follow:1}} - ' || line AS record,
       dense_rank() OVER (PARTITION BY run_id ORDER BY period DESC) <= 4 AS is_live
FROM kept WHERE logged_at IS NOT NULL
"""

DAILY_OUTCOMES = f"""
WITH {CLASSIFIED_LINE_CTES}
SELECT make_timestamp(epoch_us(started_at))::DATE AS day, mode, count(*) AS n_launches,
       count(*) FILTER (outcome IN ('rejected', 'unsupported')) AS n_refused,
       count(*) FILTER (outcome = 'name_conflict') AS n_conflicts,
       count(*) FILTER (outcome = 'visitor_error') AS n_visitor_errors,
       count(*) FILTER (outcome = 'started') AS n_started,
       count(*) FILTER (outcome = 'pending') AS n_pending,
       median((epoch_us(logged_at) - epoch_us(started_at)) / 1e6) AS median_start_seconds
FROM outcomes o LEFT JOIN kept k ON k.run_id = o.run_id AND k.seq = o.started_seq
GROUP BY ALL
"""
