"""DuckDB SQL equivalents of the reports in ``plots``."""

from vitrine.plans.charts_sql import BINS_CTE, IN_BIN_PREDICATE

SELECTION_CTES = """
drawable AS (
    SELECT * FROM points WHERE isfinite(x) AND isfinite(y)
), in_box AS (
    SELECT selection_id, point_id FROM selections JOIN drawable USING (plot_id)
    WHERE kind = 'box' AND isfinite(box.x0) AND isfinite(box.x1) AND isfinite(box.y0) AND isfinite(box.y1)
      AND x BETWEEN least(box.x0, box.x1) AND greatest(box.x0, box.x1)
      AND y BETWEEN least(box.y0, box.y1) AND greatest(box.y0, box.y1)
), edges AS (
    SELECT selection_id, plot_id, polygon[i + 1] AS a, polygon[(i + 1) % len(polygon) + 1] AS b
    FROM selections, unnest(range(len(polygon))) t(i)
    WHERE kind = 'lasso' AND len(polygon) >= 3
      AND len(list_filter(polygon, lambda v: isfinite(v.x) AND isfinite(v.y))) = len(polygon)
), in_lasso AS (
    SELECT selection_id, point_id FROM edges JOIN drawable p USING (plot_id)
    WHERE (a.y > p.y) <> (b.y > p.y) AND p.x < (b.x - a.x) * (p.y - a.y) / (b.y - a.y) + a.x
    GROUP BY ALL HAVING count(*) % 2 = 1
), held AS (
    FROM in_box UNION ALL FROM in_lasso UNION ALL
    SELECT selection_id, point_id FROM selections JOIN points USING (plot_id)
    WHERE kind = 'pick' AND list_contains(indices, pos)
), latest AS (
    SELECT * FROM selections
    QUALIFY row_number() OVER (PARTITION BY plot_id, view_no ORDER BY made_at DESC, selection_id DESC) = 1
), coverage AS (
    SELECT selection_id, plot_id,
           (SELECT count(*) FROM held h WHERE h.selection_id = s.selection_id) AS n_selected,
           (SELECT count(*) FROM points p WHERE p.plot_id = s.plot_id) AS n_total
    FROM selections s
)"""

POINTS_IN_BOXES = f"WITH {SELECTION_CTES} FROM in_box"

POINTS_IN_LASSOS = f"WITH {SELECTION_CTES} FROM in_lasso"

CURRENTLY_SELECTED = f"""
WITH {SELECTION_CTES}
SELECT selection_id, point_id, x, y FROM held SEMI JOIN latest USING (selection_id) JOIN points USING (point_id)
"""

SELECTION_FLAGS = """
SELECT selection_id, point_id, coalesce(list_contains(indices, pos), false) AS is_selected
FROM selections JOIN points USING (plot_id) WHERE kind = 'pick'
"""

SELECTION_COVERAGE = f"""
WITH {SELECTION_CTES}
SELECT selection_id, n_selected, n_total,
       CASE n_selected WHEN 0 THEN 'none' WHEN n_total THEN 'all' ELSE 'some' END AS coverage
FROM coverage
"""

CROSS_FILTERED = f"""
WITH {SELECTION_CTES}, active AS (
    SELECT selection_id, plot_id, count(*) OVER (PARTITION BY plot_id) AS n_filters FROM latest WHERE kind <> 'clear'
)
SELECT point_id, plot_id, n_filters FROM held JOIN active USING (selection_id)
GROUP BY ALL HAVING count(*) = n_filters
"""

_EXPORT_COLUMNS = """
if(isnan(x), NULL, x) AS x, if(isnan(y), NULL, y) AS y, if(isnan(size), NULL, size) AS size, nullif(color, '') AS color
"""

EXPORTED_SELECTIONS = f"""
WITH {SELECTION_CTES}
SELECT selection_id, point_id, {_EXPORT_COLUMNS}, count(*) OVER (PARTITION BY selection_id) AS n_selected
FROM held JOIN points USING (point_id)
"""

EXPORTED_FILTERED_POINTS = f"""
SELECT point_id, plot_id, pos, {_EXPORT_COLUMNS} FROM points SEMI JOIN ({CROSS_FILTERED}) USING (point_id)
"""

SPLIT_HISTOGRAMS = f"""
WITH {SELECTION_CTES}, vals AS (
    SELECT point_id, {{'plot_id': plot_id, 'axis': axis}} AS part, value
    FROM points UNPIVOT (value FOR axis IN (x, y)) WHERE isfinite(value)
), spans AS (
    SELECT part, min(value) AS least, max(value) AS most, 20 AS n_bins FROM vals GROUP BY part
), {BINS_CTE}, binned AS (
    SELECT b.part.plot_id AS plot_id, b.part.axis AS axis, bin, lo, hi, point_id
    FROM bins b LEFT JOIN vals v ON v.part = b.part AND {IN_BIN_PREDICATE}
), counted AS (
    SELECT selection_id, axis, bin, lo, hi, n_selected NOT IN (0, n_total) AS divides,
           count(b.point_id) AS total, count(h.point_id) AS n_held
    FROM coverage JOIN binned b USING (plot_id) LEFT JOIN held h USING (selection_id, point_id)
    GROUP BY ALL
)
SELECT selection_id, axis, bin, lo, hi, total, if(divides, n_held, 0) AS selected,
       if(divides, n_held - total, 0) AS unselected,
       1.1::DOUBLE * max(total) OVER (PARTITION BY selection_id, axis) AS axis_limit
FROM counted
"""

PLOT_DENSITIES = f"""
WITH vals AS (
    SELECT plot_id AS part, x AS value FROM points WHERE isfinite(x)
), spans AS (
    SELECT part, min(value) AS least, max(value) AS most, 20 AS n_bins FROM vals GROUP BY part
), {BINS_CTE}
SELECT b.part AS plot_id, bin, lo, hi, count(value) AS n,
       n / nullif(sum(n) OVER (PARTITION BY b.part) * (hi - lo), 0) AS density
FROM bins b LEFT JOIN vals v ON v.part = b.part AND {IN_BIN_PREDICATE}
GROUP BY b.part, bin, lo, hi
"""

PLOT_COLORS = """
SELECT plot_id, row_number() OVER (PARTITION BY plot_id ORDER BY min(pos), color NULLS FIRST) AS option_no,
       color, min(pos) AS first_pos
FROM points GROUP BY plot_id, color
"""

PLOTTED_POINTS = """
SELECT point_id, plot_id, CASE WHEN isfinite(x) AND x > 0 THEN log10(x) END AS plot_x,
       CASE WHEN isfinite(y) THEN y END AS plot_y,
       CASE WHEN isfinite(size) AND size >= 0 AND largest > 0 THEN 40 * sqrt(size / largest) END AS marker, color
FROM (SELECT *, max(size) FILTER (isfinite(size)) OVER (PARTITION BY plot_id) AS largest FROM points)
"""
