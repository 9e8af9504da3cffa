"""Equal-width histograms that match NumPy's binning exactly.

Edge ``i`` is ``low + i * ((high - low) / n_bins)`` in double arithmetic and the last edge is ``high``.
Each bin includes its lower edge; the last also includes its upper edge. Unlike with ``width_bucket``,
values are compared directly against these edges. Null, NaN and infinite values are ignored.

An intermediate histogram is a single row with ``low``, ``high`` and a ``counts`` array, so
empty bins, totals and maximum counts need no join or window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.arrays import evaluate_once
from vitrine.functions.numbers import finite_or_null, is_finite
from vitrine.operators.columns import column
from vitrine.operators.skew import join_lookup, materialize_for_broadcast

DEFAULT_BINS = 20
HOURS_PER_DAY = 24
# Ratio of a chart's axis limit to its tallest bar.
AXIS_HEADROOM = 1.1


def value_range(value: Column) -> Column:
    """Aggregate to ``struct(low, high)``, padded by 0.5 if they are equal, or null if no value is finite."""
    low = F.min(finite_or_null(value)).cast("double")
    high = F.max(finite_or_null(value)).cast("double")
    margin = F.when(low == high, 0.5).otherwise(0.0)
    return F.when(
        low.isNotNull(),
        F.struct((low - margin).alias("low"), (high + margin).alias("high")),
    )


def with_bin(
    df: DataFrame, n_bins: int | Column, max_bins: int | None = None
) -> DataFrame:
    """Add the ``bin`` of ``value`` between ``low`` and ``high``; ``max_bins`` bounds a per-row ``n_bins``."""
    bin_limit = _validate_n_bins(n_bins if max_bins is None else max_bins)
    with_step = df.withColumn("_step", (F.col("high") - F.col("low")) / n_bins)
    return _with_bin_by_binary_search(
        with_step, lambda i: F.col("low") + i * F.col("_step"), n_bins, bin_limit
    ).drop("_step")


def collect_bin_counts(bin_no: Column, count: Column, n_bins: int | Column) -> Column:
    """Aggregate one row per non-empty bin into a dense array of ``n_bins`` counts."""
    sparse_counts = F.map_from_entries(
        F.collect_list(F.when(bin_no.isNotNull(), F.struct(bin_no, count)))
    )
    zero_counts = F.map_from_arrays(
        F.sequence(F.lit(0), F.lit(n_bins) - 1), F.array_repeat(F.lit(0), n_bins)
    )
    return F.map_values(
        F.map_zip_with(
            zero_counts, sparse_counts, lambda _, zero, n: F.coalesce(n, zero)
        )
    )


def explode_bins(histograms: DataFrame) -> DataFrame:
    """Return one row per bin, with its ``bin`` number, edges ``lo`` and ``hi``, and count ``n``.

    Also adds ``density``, normalized to a total area of 1, and the chart's ``axis_limit``.
    """
    low = F.col("low")
    high = F.col("high")
    n_bins = F.size("counts")
    bin_no = F.col("bin")
    step = (high - low) / n_bins
    with_totals = histograms.withColumns(
        {
            "_total": F.aggregate(
                "counts", F.lit(0).cast("bigint"), lambda acc, n: acc + n
            ),
            "axis_limit": F.array_max("counts") * AXIS_HEADROOM,
        }
    )
    upper_edge = F.when(bin_no + 1 < n_bins, low + (bin_no + 1) * step).otherwise(high)
    return (
        with_totals.select("*", F.posexplode_outer("counts").alias("bin", "n"))
        .withColumns({"lo": low + bin_no * step, "hi": upper_edge})
        .withColumn(
            "density", F.try_divide("n", F.col("_total") * (F.col("hi") - F.col("lo")))
        )
        .drop("low", "high", "counts", "_total")
    )


def grouped_histograms(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_id_col: str,
    n_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Return ``explode_bins`` rows for each group over its own range. Groups with no finite values are omitted."""
    _validate_n_bins(n_bins)
    values = df.select(*keys, row_id_col, column(value_col).alias("value")).filter(
        is_finite(F.col("value"))
    )
    ranges = (
        values.groupBy(*keys)
        .agg(value_range(F.col("value")).alias("range"))
        .select(*keys, "range.*")
    )
    with_ranges = join_lookup(
        values, materialize_for_broadcast(ranges), keys, salt_by=[row_id_col]
    )
    return explode_bins(
        count_bins(with_bin(with_ranges, n_bins), [*keys, "low", "high"], n_bins)
    )


def column_histograms(
    df: DataFrame, measures: Sequence[str], n_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return ``explode_bins`` rows for each ``measure`` column over its own range, or 0 to 1 if no value is finite.

    All columns are computed in two scans, and only counts are shuffled.
    """
    _validate_n_bins(n_bins)
    lows, highs = zip(*_compute_ranges(df, measures))
    measure_no = F.col("measure_no")
    range_cols = {
        "low": F.lit(list(lows))[measure_no],
        "high": F.lit(list(highs))[measure_no],
    }

    def unpivot(source: DataFrame, values: Column, weight: int) -> DataFrame:
        return source.select(
            F.posexplode(values).alias("measure_no", "value"),
            F.lit(weight).alias("weight"),
        )

    values = unpivot(
        df, F.array(*(column(name).cast("double") for name in measures)), 1
    )
    # Add a zero-weight placeholder per column so columns with no values still get an empty histogram.
    placeholders = unpivot(_single_row_df(df), F.lit(list(lows)), 0)
    binned = with_bin(
        values.filter(is_finite(F.col("value")))
        .unionByName(placeholders)
        .withColumns(range_cols),
        n_bins,
    )
    histograms = count_bins(binned, ["measure_no"], n_bins, F.col("weight"))
    return explode_bins(
        histograms.withColumns(
            {"measure": F.lit(list(measures))[measure_no], **range_cols}
        ).drop("measure_no")
    )


def histogram_sweep(df: DataFrame, value_col: str, max_bins: int = 100) -> DataFrame:
    """Return one column's ``explode_bins`` rows for every ``n_bins`` from 1 to ``max_bins``, using two scans.

    Values between adjacent edges in the union of all bin edges share a bin in every histogram. The
    scan therefore pre-aggregates counts per edge, and the histograms are built from that small result.
    """
    ((low, high),) = _compute_ranges(df, [value_col])
    n_bins_options = range(1, _validate_n_bins(max_bins) + 1)
    all_edges = sorted(
        {
            low + i * ((high - low) / n_bins)
            for n_bins in n_bins_options
            for i in range(n_bins)
        }
    )
    edges = F.col("edges")
    n_bins = F.col("n_bins")
    range_cols = {"low": F.lit(low), "high": F.lit(high)}

    values = df.select(column(value_col).cast("double").alias("value")).filter(
        is_finite(F.col("value"))
    )
    with_edges = values.withColumn(
        "edges",
        evaluate_once(F.from_json(F.lit(json.dumps(all_edges)), "array<double>")),
    )
    weighted = (
        _with_bin_by_binary_search(
            with_edges, lambda i: edges[i], len(all_edges), len(all_edges)
        )
        .groupBy(edges[F.col("bin")].alias("value"))
        .agg(F.count("*").alias("weight"))
        .unionByName(
            _single_row_df(df).select(
                F.lit(low).alias("value"), F.lit(0).alias("weight")
            )
        )
        .withColumn("n_bins", F.explode(F.sequence(F.lit(1), F.lit(max_bins))))
    )
    binned = with_bin(weighted.withColumns(range_cols), n_bins, max_bins)
    return explode_bins(
        count_bins(binned, ["n_bins"], n_bins, F.col("weight")).withColumns(range_cols)
    )


def count_bins(
    binned: DataFrame,
    keys: Sequence[str],
    n_bins: int | Column,
    weight: Column | None = None,
) -> DataFrame:
    """Aggregate the output of ``with_bin`` into a ``counts`` array per group."""
    per_bin = binned.groupBy(*keys, "bin").agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("n")
    )
    return per_bin.groupBy(*keys).agg(
        collect_bin_counts(F.col("bin"), F.col("n"), n_bins).alias("counts")
    )


def count_by_hour(df: DataFrame, time_col: str, **conditions: Column) -> DataFrame:
    """Return 24 rows with the row count ``n`` for each ``hour`` of the day. Null timestamps are ignored.

    Each keyword argument adds a column counting that hour's rows that satisfy its condition.
    """
    predicates = {"n": F.lit(True), **conditions}
    flags = df.filter(column(time_col).isNotNull()).select(
        F.hour(column(time_col)).alias("hour"),
        *(predicate.alias(name) for name, predicate in predicates.items()),
    )
    all_hours = df.sparkSession.range(HOURS_PER_DAY, numPartitions=1).select(
        F.col("id").cast("int").alias("hour")
    )
    return (
        flags.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("hour")
        .agg(*(F.count_if(name).alias(name) for name in predicates))
    )


def in_hour(timestamp: Column, hour: int) -> Column:
    """Return whether ``timestamp`` falls in the given hour of the day."""
    if hour not in range(HOURS_PER_DAY):
        raise ValueError(f"the hour must be from 0 to 23, not {hour}")
    return F.hour(timestamp) == hour


def _validate_n_bins(n_bins: int) -> int:
    if n_bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {n_bins}")
    return n_bins


def _compute_ranges(
    df: DataFrame, measures: Sequence[str]
) -> list[tuple[float, float]]:
    return [
        bounds or (0.0, 1.0)
        for bounds in df.agg(*(value_range(column(name)) for name in measures)).first()
    ]


def _single_row_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1)


def _with_bin_by_binary_search(
    df: DataFrame,
    get_edge: Callable[[Column], Column],
    n_edges: int | Column,
    max_edges: int,
) -> DataFrame:
    """Add ``bin``, the index of the last edge that is at most ``value``. Edges must be in ascending order.

    This is a binary search with one projection per step, all in generated code. Unlike dividing by
    the bin width, it is also exact for values on an edge and for duplicate edges.
    """
    current_bin = F.col("bin")
    df = df.withColumn("bin", F.lit(0))
    for bit in reversed(range((max_edges - 1).bit_length())):
        candidate_bin = current_bin + 2**bit
        can_advance = (candidate_bin < n_edges) & (
            get_edge(candidate_bin) <= F.col("value")
        )
        df = df.withColumn(
            "bin", F.when(can_advance, candidate_bin).otherwise(current_bin)
        )
    return df
