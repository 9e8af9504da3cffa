"""Match user selections to the plot points they contain.

Selections have ``selection_id``, ``plot_id`` and a ``kind``: a ``box``, a ``lasso`` with a ``polygon``,
or a ``pick`` of ``indices``. Any other kind matches no points. Points have ``point_id``, ``plot_id``,
``pos``, ``x`` and ``y``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.arrays import count_at_most, evaluate_once
from vitrine.functions.geometry import (
    box_bounds,
    build_edge_bands,
    get_candidate_edges,
    polygon_contains,
    polygon_bounds,
    is_within_bounds,
)
from vitrine.functions.sets import build_hash_tree, tree_contains
from vitrine.operators.skew import find_hot_keys, join_lookup, materialize_for_broadcast
from vitrine.storage import stage

SHAPE_COLUMNS = ("selection_id", "kind", "box", "polygon", "indices")
# Up to this many selections per plot, testing a point against all of them is faster than a grid lookup.
MAX_SHAPES_WITHOUT_GRID = 64
MAX_CELLS_PER_AXIS = 32


def held_points(
    selections: DataFrame,
    points: DataFrame,
    carry: Sequence[str] = (),
    max_without_grid: int = MAX_SHAPES_WITHOUT_GRID,
) -> DataFrame:
    """Return ``selection_id``, the selection's ``carry`` columns and the point's columns for each match.

    One join handles all selection kinds. Bounds and picked positions are checked in the join condition, so points
    that fail the check produce no rows. If any plot has more than ``max_without_grid`` selections, ``grid_candidates``
    is used instead. A point in a lasso's bounding box is then tested only against the edges in its y band. The
    selections' plot id range and overall bounds are pushed down to the scan to skip point files outside them.
    """
    kind = F.col("kind")
    bounds = F.col("_bounds")
    x = F.col("x")
    y = F.col("y")
    edge_bands = F.when(
        (kind == "lasso") & bounds.isNotNull(),
        build_edge_bands(F.col("polygon"), bounds),
    )
    pick_tree = F.when(
        (kind == "pick") & F.col("indices").isNotNull(),
        build_hash_tree(F.col("indices").cast("array<bigint>")),
    )
    shapes = (
        selections.filter(kind.isin("box", "lasso", "pick"))
        .withColumn("_bounds", evaluate_once(selection_bounds()))
        .select(
            "selection_id",
            "plot_id",
            *carry,
            bounds,
            edge_bands.alias("_bands"),
            pick_tree.alias("_picked"),
        )
    )
    max_shapes_per_plot, pushdown_filter = _summarize_shapes(shapes)
    points = points.filter(pushdown_filter)
    if max_shapes_per_plot <= max_without_grid:
        is_picked = tree_contains(F.col("_picked"), F.col("pos").cast("bigint"))
        candidates = join_lookup(
            points, shapes, ["plot_id"], salt_by=["point_id"]
        ).filter(is_within_bounds(bounds, x, y) | is_picked)
    else:
        pos = F.explode(F.array_distinct("indices")).alias("pos")
        pick_matches = points.join(
            selections.filter(kind == "pick").select("selection_id", "plot_id", pos),
            ["plot_id", "pos"],
        )
        bounds_matches = (
            grid_candidates(shapes, points)
            .filter(is_within_bounds(bounds, x, y))
            .drop("_bounds")
        )
        candidates = join_lookup(
            bounds_matches.unionByName(pick_matches),
            shapes.drop("plot_id"),
            ["selection_id"],
            salt_by=["point_id"],
        )
    return (
        candidates.withColumn(
            "_edges", evaluate_once(get_candidate_edges(F.col("_bands"), bounds, y))
        )
        .filter(F.col("_edges").isNull() | polygon_contains(F.col("_edges"), x, y))
        .select(*dict.fromkeys(["plot_id", *points.columns, "selection_id", *carry]))
    )


def selection_bounds() -> Column:
    """Return the bounding box of a box or lasso that can contain points, or null for any other selection."""
    kind = F.col("kind")
    lasso_bounds = polygon_bounds(F.col("polygon.x"), F.col("polygon.y"))
    return F.when(kind == "box", box_bounds(F.col("box"))).when(
        kind == "lasso", lasso_bounds
    )


def grid_candidates(shapes: DataFrame, points: DataFrame) -> DataFrame:
    """Join each point to the ``selection_id`` and ``_bounds`` of the ``shapes`` whose bounds overlap its grid cell.

    Each plot has a grid with about one cell per shape. Grid lines are quantiles of the shapes' bounds, so cells are
    small where selections are dense, regardless of outlying points or selections.
    """
    shapes = shapes.filter(F.col("_bounds").isNotNull()).select(
        "selection_id", "plot_id", "_bounds"
    )
    axis_sides = {"x": ("left", "right"), "y": ("bottom", "top")}
    corners = F.arrays_zip(
        *(
            F.array(*(f"_bounds.{side}" for side in axis_sides[axis])).alias(axis)
            for axis in axis_sides
        )
    )
    probabilities = [i / MAX_CELLS_PER_AXIS for i in range(1, MAX_CELLS_PER_AXIS)]
    stride = F.ceil(MAX_CELLS_PER_AXIS / F.sqrt(F.col("n_corners") / 2))
    quantiles = (
        shapes.select("plot_id", F.inline(corners))
        .groupBy("plot_id")
        .agg(
            F.count("*").alias("n_corners"),
            *(
                F.percentile_approx(axis, probabilities, 1000).alias(axis)
                for axis in axis_sides
            ),
        )
    )
    grid_lines = (
        F.filter(axis, lambda _, i: (i + 1) % stride == 0).alias(axis)
        for axis in axis_sides
    )
    grids = stage(
        quantiles.select("plot_id", F.struct(*grid_lines).alias("_grid")), "grids"
    )

    def get_cell_index(axis: str, value: Column) -> Column:
        return count_at_most(F.col("_grid")[axis], value, MAX_CELLS_PER_AXIS)

    shape_cells = join_lookup(shapes, grids, ["plot_id"], salt_by=["selection_id"])
    point_cells = join_lookup(points, grids, ["plot_id"], salt_by=["point_id"])
    for axis, sides in axis_sides.items():
        cell_range = F.sequence(
            *(get_cell_index(axis, F.col("_bounds")[side]) for side in sides)
        )
        shape_cells = shape_cells.withColumn(f"_{axis}", F.explode(cell_range))
        point_cells = point_cells.withColumn(
            f"_{axis}", evaluate_once(get_cell_index(axis, F.col(axis)))
        )
    join_keys = ["plot_id", "_x", "_y"]
    return join_lookup(
        point_cells.drop("_grid"),
        stage(shape_cells.drop("_grid"), "cells"),
        join_keys,
        ["point_id"],
    ).drop("_x", "_y")


def points_in_boxes(selections: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``held_points`` for box selections only."""
    return held_points(selections.filter(F.col("kind") == "box"), points)


def points_in_lassos(selections: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``held_points`` for lasso selections only."""
    return held_points(selections.filter(F.col("kind") == "lasso"), points)


def split_by_picks(selections: DataFrame, points: DataFrame) -> DataFrame:
    """Pair each pick selection with every point in its plot and add an ``is_selected`` flag."""
    picks = selections.filter(F.col("kind") == "pick")
    pos = F.explode(F.array_distinct("indices")).alias("pos")
    picked_positions = picks.select(
        "selection_id", pos, F.lit(True).alias("is_selected")
    )
    return (
        join_lookup(
            points,
            picks.select("selection_id", "plot_id"),
            ["plot_id"],
            salt_by=["point_id"],
        )
        .join(picked_positions, ["selection_id", "pos"], "left")
        .select(
            "selection_id",
            "point_id",
            F.col("is_selected").isNotNull().alias("is_selected"),
        )
    )


def with_selected_count(selections: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``n_selected``, the number of points in each selection."""
    counts = (
        held_points(selections, points)
        .groupBy("selection_id")
        .agg(F.count("*").alias("n_selected"))
    )
    return selections.join(counts, "selection_id", "left").fillna(0, ["n_selected"])


def selection_coverage(selections: DataFrame, points: DataFrame) -> DataFrame:
    """Compare each selection's point count to its plot's total and label it ``none``, ``some`` or ``all``."""
    plot_sizes = points.groupBy("plot_id").agg(F.count("*").alias("n_total"))
    n_selected = F.col("n_selected")
    coverage = (
        F.when(n_selected == 0, "none")
        .when(n_selected == F.col("n_total"), "all")
        .otherwise("some")
    )
    selection_counts = with_selected_count(selections, points)
    return (
        join_lookup(
            selection_counts,
            plot_sizes,
            ["plot_id"],
            ["selection_id"],
            "left",
            find_hot_keys(selections, ["plot_id"]),
        )
        .fillna(0, ["n_total"])
        .select("selection_id", "n_selected", "n_total", coverage.alias("coverage"))
    )


def get_latest_selections(selections: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each linked view's latest selection, plus ``aggregates`` over all its selections. Supports streaming."""
    latest = F.max_by(
        F.struct(*SHAPE_COLUMNS), F.struct("made_at", "selection_id")
    ).alias("latest")
    return (
        selections.groupBy("plot_id", "view_no")
        .agg(latest, *aggregates)
        .select("*", "latest.*")
        .drop("latest")
    )


def apply_cross_filters(selections: DataFrame, points: DataFrame) -> DataFrame:
    """Return the points that match the latest selection in all ``n_filters`` active views of their plot.

    Cleared views are ignored, and a plot with no active view has no selected points.
    """
    active_selections = get_latest_selections(selections).filter(
        F.col("kind") != "clear"
    )
    active_selections = materialize_for_broadcast(
        active_selections.withColumn(
            "n_required", F.count("*").over(Window.partitionBy("plot_id"))
        )
    )
    return (
        held_points(active_selections, points, carry=["n_required"])
        .groupBy("point_id", "plot_id", "n_required")
        .agg(F.count("*").alias("n_filters"))
        .filter(F.col("n_filters") == F.col("n_required"))
        .drop("n_required")
    )


def _summarize_shapes(shapes: DataFrame) -> tuple[int, Column]:
    """Return the maximum shape count per plot and a pushdown filter on literals that all selected points satisfy."""
    min_sides = ("left", "bottom")
    max_sides = ("right", "top")
    plot_stats = shapes.groupBy("plot_id").agg(
        F.count("*").alias("n_shapes"),
        F.bool_or(F.col("_bounds").isNull()).alias("may_pick"),
        *(F.min(f"_bounds.{side}").alias(side) for side in min_sides),
        *(F.max(f"_bounds.{side}").alias(side) for side in max_sides),
    )
    global_stats = plot_stats.agg(
        *map(F.min, ("plot_id", *min_sides)),
        *map(F.max, ("plot_id", *max_sides, "n_shapes", "may_pick")),
    )
    min_plot_id, left, bottom, max_plot_id, right, top, max_shapes, may_have_picks = (
        global_stats.first()
    )
    in_plot_range = F.col("plot_id").between(min_plot_id, max_plot_id)
    in_bounds = F.col("x").between(left, right) & F.col("y").between(bottom, top)
    return max_shapes or 0, (
        in_plot_range if may_have_picks else in_plot_range & in_bounds
    )
