"""DuckDB reference queries for the ``charts`` reports."""

EVENTS_BY_HOUR = """
SELECT h.hour, count(e.ts) AS n
FROM range(24) h(hour) LEFT JOIN events e ON hour(e.ts) = h.hour
GROUP BY h.hour
"""

# Expands ``spans(part, least, most, n_bins)`` into ``bins(part, bin, lo, hi, is_last)``.
BINS_CTE = """
widened AS (
    SELECT part, n_bins, if(least = most, least - 0.5, least) AS low, if(least = most, most + 0.5, most) AS high
    FROM spans
), bins AS (
    SELECT part, bin::INT AS bin, bin = n_bins - 1 AS is_last, low + bin * ((high - low) / n_bins) AS lo,
           if(is_last, high, low + (bin + 1) * ((high - low) / n_bins)) AS hi
    FROM widened, unnest(range(n_bins)) t(bin)
)"""
IN_BIN_PREDICATE = (
    "v.value >= b.lo AND v.value <= b.hi AND (v.value < b.hi OR b.is_last)"
)

MEASURE_HISTOGRAMS = f"""
WITH vals AS (
    SELECT part, if(isfinite(value), value, NULL) AS value
    FROM lineitem UNPIVOT INCLUDE NULLS (value FOR part IN (l_quantity, l_extendedprice, l_discount, l_tax))
), spans AS (
    SELECT part, coalesce(min(value), 0) AS least, coalesce(max(value), 1) AS most, 20 AS n_bins FROM vals GROUP BY part
), {BINS_CTE}
SELECT b.part AS measure, bin, lo, hi, count(value) AS n, 1.1::DOUBLE * max(n) OVER (PARTITION BY b.part) AS axis_limit
FROM bins b LEFT JOIN vals v ON v.part = b.part AND {IN_BIN_PREDICATE}
GROUP BY b.part, bin, lo, hi
"""

DENSITY_SWEEP = f"""
WITH vals AS (
    SELECT value FROM events WHERE isfinite(value)
), spans AS (
    SELECT n AS part, n AS n_bins, (SELECT coalesce(min(value), 0) FROM vals) AS least,
           (SELECT coalesce(max(value), 1) FROM vals) AS most
    FROM range(1, 101) t(n)
), {BINS_CTE}, counts AS (
    SELECT part, bin, count(*) AS n FROM bins b JOIN vals v ON {IN_BIN_PREDICATE} GROUP BY ALL
)
SELECT part::INT AS n_bins, bin, lo, hi, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / nullif((SELECT count(*) FROM vals) * (hi - lo), 0) AS density
FROM bins LEFT JOIN counts c USING (part, bin)
"""

URGENT_ORDER_SERIES = "SELECT o_orderkey, o_orderdate, o_totalprice FROM orders WHERE o_orderpriority = '1-URGENT'"
