"""DuckDB SQL equivalents of the reports in ``uploads``."""

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n][^,\n]*|)'

PARSED_UPLOAD_CTES = rf"""
files AS (
    SELECT upload_id, regexp_replace(content, '^\x{{FEFF}}', '') AS body,
           regexp_full_match(body, '{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*') AS is_well_formed
    FROM csv_files
), file_lines AS (
    SELECT upload_id, list_filter(
        list_transform(
            regexp_extract_all(body || chr(13) || chr(10), '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\r?\n'),
            lambda line: regexp_replace(line, '\r?\n$', '')),
        lambda line: line <> '') AS lines
    FROM files WHERE is_well_formed
), file_rows AS (
    SELECT upload_id, record_no, list_transform(
        regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1),
        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM (SELECT upload_id, unnest(lines) AS line, unnest(range(len(lines))) AS record_no FROM file_lines)
), headers AS (
    SELECT upload_id, fields AS header FROM file_rows WHERE record_no = 0
), file_columns AS (
    SELECT upload_id, unnest(range(1, len(header) + 1))::INT AS col_no, unnest(header) AS column_name FROM headers
), records AS (
    SELECT *, len(fields) <= len(header) AS is_kept FROM file_rows JOIN headers USING (upload_id) WHERE record_no > 0
), cells AS (
    SELECT upload_id, record_no, col_no, column_name,
           if(fields[col_no] IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, fields[col_no]) AS value,
           if(regexp_full_match(value, '[+-]?\d+'), try_cast(value AS BIGINT), NULL) AS whole,
           regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_decimal,
           if(is_decimal AND isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS number
    FROM records JOIN file_columns USING (upload_id) WHERE is_kept
)"""

CELLS = f"WITH {PARSED_UPLOAD_CTES} SELECT upload_id, record_no, col_no, column_name, value FROM cells"

COLUMN_TYPES = f"""
WITH {PARSED_UPLOAD_CTES}
SELECT upload_id, col_no, column_name,
       CASE count(value)
           WHEN 0 THEN 'string'
           WHEN count(whole) THEN 'bigint'
           WHEN count(*) FILTER (is_decimal) THEN 'double'
           WHEN count(*) FILTER (lower(value) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string'
       END AS data_type,
       count(value) AS n_values, count(record_no) - count(value) AS n_nulls
FROM file_columns LEFT JOIN cells USING (upload_id, col_no, column_name)
GROUP BY upload_id, col_no, column_name
"""

RENAMED_COLUMNS = f"""
WITH {PARSED_UPLOAD_CTES}, renamed AS (
    SELECT upload_id, col_no, column_name AS old_name, lower(column_name) AS new_name,
           count(*) OVER (PARTITION BY upload_id, lower(column_name)) > 1 AS clashes
    FROM file_columns
)
SELECT *, NOT bool_or(clashes) OVER (PARTITION BY upload_id) AS file_accepted FROM renamed
"""

ALL_COUNTRIES = f"""
WITH {PARSED_UPLOAD_CTES}, country_files AS (
    SELECT upload_id FROM file_columns WHERE lower(column_name) IN ('country', 'year', 'pop')
    GROUP BY upload_id HAVING count(*) = 3 AND count(DISTINCT lower(column_name)) = 3
)
SELECT upload_id, record_no,
       first(value) FILTER (lower(column_name) = 'country') AS country,
       first(value ORDER BY col_no) FILTER (lower(column_name) = 'continent') AS continent,
       first(whole) FILTER (lower(column_name) = 'year') AS year,
       first(whole) FILTER (lower(column_name) = 'pop') AS pop,
       first(number ORDER BY col_no) FILTER (lower(column_name) = 'lifeexp') AS life_exp,
       first(number ORDER BY col_no) FILTER (lower(column_name) = 'gdppercap') AS gdp_percap
FROM cells SEMI JOIN country_files USING (upload_id)
GROUP BY upload_id, record_no
"""

CANADA_SERIES = f"""
SELECT upload_id, record_no, row_number() OVER (PARTITION BY upload_id ORDER BY record_no) AS point_no, year, pop
FROM ({ALL_COUNTRIES}) WHERE country = 'Canada'
"""

PLOTTED_RECORDS = f"""
WITH {PARSED_UPLOAD_CTES}, bound AS (
    SELECT upload_id, record_no, first(value) FILTER (col_no = 1) AS x, first(value) FILTER (col_no = 2) AS y,
           first(number) FILTER (col_no = 3) AS size, first(value) FILTER (col_no = 4) AS color
    FROM cells GROUP BY upload_id, record_no HAVING count(*) >= 4
)
SELECT * EXCLUDE (largest), CASE WHEN size >= 0 AND largest > 0 THEN 40 * sqrt(size / largest) END AS marker
FROM (SELECT *, max(size) OVER (PARTITION BY upload_id) AS largest FROM bound)
"""

SELECTED_RECORDS = f"""
WITH {PARSED_UPLOAD_CTES}, bound AS (
    SELECT upload_id, record_no, list(column_name ORDER BY col_no) AS header, list(value ORDER BY col_no) AS cells,
           first(number ORDER BY col_no) FILTER (column_name = 'gdpPercap') AS x,
           first(number ORDER BY col_no) FILTER (column_name = 'lifeExp') AS y,
           first(number ORDER BY col_no) FILTER (column_name = 'pop') AS size,
           first(value ORDER BY col_no) FILTER (column_name = 'continent') AS color
    FROM cells GROUP BY upload_id, record_no HAVING list_has_all(header, ['gdpPercap', 'lifeExp', 'pop', 'continent'])
)
SELECT upload_id, record_no, log10(x) AS plot_x, y AS plot_y,
       CASE WHEN size >= 0 AND largest > 0 THEN 40 * sqrt(size / largest) END AS marker,
       color, header, cells, count(*) OVER (PARTITION BY upload_id) AS n_selected
FROM (SELECT *, max(size) OVER (PARTITION BY upload_id) AS largest FROM bound)
WHERE x BETWEEN 1000 AND 10000 AND y BETWEEN 40 AND 70
"""
