"""Marginal histograms for both axes of a scatter plot, split into selected and unselected counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numbers import is_finite
from vitrine.operators.histograms import (
    DEFAULT_BINS,
    count_bins,
    collect_bin_counts,
    explode_bins,
    value_range,
    with_bin,
)
from vitrine.operators.selections import held_points
from vitrine.operators.skew import join_lookup, materialize_for_broadcast

AXES = ("x", "y")
ENDS = ("low", "high")


def axis_histograms(points: DataFrame, n_bins: int = DEFAULT_BINS) -> DataFrame:
    """Return ``low``, ``high``, ``counts`` and the plot's ``n_points`` for each plot and ``axis`` with a finite value.

    The result does not depend on any selection, so it is worth persisting.
    """
    bounds = (
        value_range(F.col(axis))[bound].alias(f"{axis}_{bound}")
        for axis in AXES
        for bound in ENDS
    )
    ranges = points.groupBy("plot_id").agg(F.count("*").alias("n_points"), *bounds)
    values = _unpivot_axes(
        join_lookup(
            points, materialize_for_broadcast(ranges), ["plot_id"], salt_by=["point_id"]
        )
    )
    binned = with_bin(values.filter(is_finite(F.col("value"))), n_bins)
    return count_bins(binned, ["plot_id", "n_points", "axis", "low", "high"], n_bins)


def split_axis_histograms(
    selections: DataFrame,
    points: DataFrame,
    histograms: DataFrame,
    n_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Split each bin of the ``axis_histograms`` output into selected and unselected counts per selection.

    ``unselected`` is negative because its bars are drawn downwards. Both series are zero when a
    selection contains none or all of its plot's points.
    """
    bounds = (
        F.max(F.when(F.col("axis") == axis, F.col(bound))).alias(f"{axis}_{bound}")
        for axis in AXES
        for bound in ENDS
    )
    ranges = histograms.groupBy("plot_id").agg(*bounds)
    # Attach the ranges to the small selections table to avoid another join on the much larger set of selected points.
    with_ranges = materialize_for_broadcast(
        join_lookup(selections, ranges, ["plot_id"], salt_by=["selection_id"])
    )
    selected_counts = (
        with_bin(
            _unpivot_axes(
                held_points(with_ranges, points, carry=ranges.drop("plot_id").columns)
            ),
            n_bins,
        )
        .groupBy(
            "selection_id",
            "axis",
            F.when(is_finite(F.col("value")), F.col("bin")).alias("bin"),
        )
        .agg(F.count("*").alias("n"))
        .groupBy("selection_id", "axis")
        .agg(
            F.sum("n").alias("n_held"),
            collect_bin_counts(F.col("bin"), F.col("n"), n_bins).alias("held"),
        )
    )
    charts = join_lookup(
        selections.select("selection_id", "plot_id"),
        histograms,
        ["plot_id"],
        salt_by=["selection_id"],
    )
    is_partial_selection = F.col("n_held") < F.col("n_points")
    n_selected = F.col("held")[F.col("bin")]
    return explode_bins(
        charts.join(selected_counts, ["selection_id", "axis"], "left")
    ).select(
        "selection_id",
        "axis",
        "bin",
        "lo",
        "hi",
        F.col("n").alias("total"),
        F.when(is_partial_selection, n_selected).otherwise(0).alias("selected"),
        F.when(is_partial_selection, n_selected - F.col("n"))
        .otherwise(0)
        .alias("unselected"),
        "axis_limit",
    )


def _unpivot_axes(points: DataFrame) -> DataFrame:
    """Unpivot each point into one row per ``axis``, with its ``value`` and that axis's range."""
    return points.select("*", F.inline(F.array(*map(_axis_struct, AXES))))


def _axis_struct(axis: str) -> Column:
    bounds = (F.col(f"{axis}_{bound}").alias(bound) for bound in ENDS)
    return F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("value"), *bounds)
