"""DuckDB SQL equivalents of the reports in ``pickups``."""

PARSED_TIME_CTE = r"""
timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(bare, '%m/%d/%Y %H:%M:%S')
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(replace(bare, 'T', ' '), '%Y-%m-%d %H:%M:%S')
    END AS ts, isfinite(lat) AND isfinite(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS is_mappable
    FROM (SELECT *, trim(date_time, ' ') AS bare FROM pickups)
)"""

FIRST_PICKUPS = """
SELECT pickup_id, row_number() OVER (ORDER BY pickup_id) AS row_no, date_time, lat, lon, base
FROM pickups QUALIFY row_no <= 10000
"""

PICKUP_TIMES = (
    f"WITH {PARSED_TIME_CTE} SELECT pickup_id, ts, hour(ts)::INT AS hour FROM timed"
)

EVENING_PICKUPS = f"WITH {PARSED_TIME_CTE} SELECT pickup_id, ts, lat, lon, base FROM timed WHERE hour(ts) = 17"

MAP_CELLS = f"""
WITH {PARSED_TIME_CTE}
SELECT hour(ts)::INT AS hour, floor(lat * 100)::INT AS lat_cell, floor(lon * 100)::INT AS lon_cell,
       count(*) AS n, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM timed WHERE ts IS NOT NULL AND is_mappable
GROUP BY ALL
"""
