"""Prepare, sample and generate scatter plot points."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numbers import finite_or_null, is_finite, standard_normal
from vitrine.operators.columns import column
from vitrine.operators.ordering import top_per_group
from vitrine.operators.skew import join_lookup, materialize_for_broadcast

DEFAULT_MARKER = 40.0


@dataclass(frozen=True)
class Population:
    """A Gaussian mixture component with a relative weight and ``(mean, stddev)`` for each axis."""

    weight: int
    x: tuple[float, float]
    y: tuple[float, float]


# Mixture components for the placeholder points shown before a plot has data.
DEMO_POPULATIONS = (
    Population(weight=2, x=(500, 100), y=(100, 10)),
    Population(weight=4, x=(250, 50), y=(50, 10)),
    Population(weight=1, x=(550, 10), y=(40, 10)),
)


def marker_size(
    size: Column, max_size: Column, max_marker: float = DEFAULT_MARKER
) -> Column:
    """Return the diameter of a marker with area proportional to ``size``, or null for invalid sizes."""
    if not 1 <= max_marker <= 100:
        raise ValueError(f"the largest marker must be from 1 to 100, not {max_marker}")
    return F.when(
        is_finite(size) & (size >= 0) & (max_size > 0),
        float(max_marker) * F.sqrt(size / max_size),
    )


def build_plot_points(
    points: DataFrame,
    x: str = "x",
    y: str = "y",
    size: str = "size",
    color: str = "color",
    log_x: bool = False,
    log_y: bool = False,
    max_marker: float = DEFAULT_MARKER,
) -> DataFrame:
    """Compute each point's coordinates, marker size and color. Markers are scaled within each plot.

    Coordinates that are non-finite, or non-positive on a log axis, become null.
    """

    def scale_coordinate(col_name: str, log_scale: bool) -> Column:
        value = finite_or_null(column(col_name).cast("double"))
        return F.log10(value) if log_scale else value

    marker = marker_size(column(size), F.col("_largest"), max_marker)
    max_sizes = points.groupBy("plot_id").agg(
        F.max(finite_or_null(column(size))).alias("_largest")
    )
    return join_lookup(
        points, materialize_for_broadcast(max_sizes), ["plot_id"], salt_by=["point_id"]
    ).select(
        "point_id",
        "plot_id",
        scale_coordinate(x, log_x).alias("plot_x"),
        scale_coordinate(y, log_y).alias("plot_y"),
        marker.alias("marker"),
        column(color).alias("color"),
    )


def sample_plots(points: DataFrame, per_plot: int = 200, seed: int = 0) -> DataFrame:
    """Uniformly sample each plot's drawable points and add their total count as ``n_drawable``.

    The points with the lowest id hashes are chosen, so the sample is independent of partitioning and row order.
    """
    drawable_points = points.filter(
        is_finite(F.col("x")) & is_finite(F.col("y"))
    ).select("point_id", "plot_id", "x", "y")
    counts = drawable_points.groupBy("plot_id").agg(F.count("*").alias("n_drawable"))
    sample = top_per_group(
        drawable_points,
        ["plot_id"],
        [F.xxhash64(F.lit(seed), "point_id"), "point_id"],
        per_plot,
    )
    return sample.join(counts, "plot_id").select(*drawable_points.columns, "n_drawable")


def select_series(
    df: DataFrame, category_col: str, category_value: object, columns: Sequence[str]
) -> DataFrame:
    """Filter to one category and select ``columns`` for a line chart, without aggregating."""
    return df.filter(column(category_col).eqNullSafe(category_value)).select(
        *map(column, columns)
    )


def sample_gaussian_mixture(
    spark: SparkSession,
    n_points: int,
    populations: Sequence[Population] = DEMO_POPULATIONS,
    seed: int = 0,
) -> DataFrame:
    """Draw ``n_points`` Gaussian samples in consecutive ranges per population. The last gets the remainder."""
    total_weight = sum(population.weight for population in populations)
    start_offsets = accumulate(
        (
            n_points * population.weight // total_weight
            for population in populations[:-1]
        ),
        initial=0,
    )

    def sample_normal(axis: str, mean: float, stddev: float) -> Column:
        return (mean + stddev * standard_normal(seed, F.lit(axis), F.col("id"))).alias(
            axis
        )

    population_dfs = [
        spark.range(start, end).select(
            F.col("id").alias("sample_no"),
            F.lit(population_id).alias("population"),
            sample_normal("x", *population.x),
            sample_normal("y", *population.y),
        )
        for population_id, (population, (start, end)) in enumerate(
            zip(populations, pairwise([*start_offsets, n_points])), 1
        )
    ]
    return reduce(DataFrame.unionByName, population_dfs)
