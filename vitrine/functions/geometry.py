"""Bounding box and point-in-polygon expressions for plot selections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.arrays import let
from vitrine.functions.numbers import all_finite, is_finite

# Floating-point rounding can put a computed intersection a few ULPs outside its edge.
_CROSSING_TOLERANCE = 1e-12


def box_bounds(box: Column) -> Column:
    """Return the bounds of ``struct(x0, y0, x1, y1)`` in any corner order; null unless all coordinates are finite."""
    x0 = box["x0"]
    y0 = box["y0"]
    x1 = box["x1"]
    y1 = box["y1"]
    return F.when(
        is_finite(x0) & is_finite(y0) & is_finite(x1) & is_finite(y1),
        _bounds(
            F.least(x0, x1), F.greatest(x0, x1), F.least(y0, y1), F.greatest(y0, y1)
        ),
    )


def polygon_bounds(xs: Column, ys: Column) -> Column:
    """Return a polygon's bounding box; null unless it has at least three vertices, all finite."""
    left, right = F.array_min(xs), F.array_max(xs)
    margin = F.greatest(F.abs(left), F.abs(right)) * _CROSSING_TOLERANCE
    return F.when(
        (F.size(xs) >= 3) & all_finite(xs) & all_finite(ys),
        _bounds(left - margin, right + margin, F.array_min(ys), F.array_max(ys)),
    )


def is_within_bounds(bounds: Column, x: Column, y: Column) -> Column:
    """Check whether the point is within ``bounds`` (inclusive). Non-finite points never match."""
    return x.between(bounds["left"], bounds["right"]) & y.between(
        bounds["bottom"], bounds["top"]
    )


def bounds_overlap(bounds: Column, other: Column) -> Column:
    """Check whether two bounding boxes intersect, including at their boundaries."""
    overlaps_x = (bounds["left"] <= other["right"]) & (other["left"] <= bounds["right"])
    return (
        overlaps_x
        & (bounds["bottom"] <= other["top"])
        & (other["bottom"] <= bounds["top"])
    )


def build_edge_bands(polygon: Column, bounds: Column) -> Column:
    """Split the polygon's ``bounds`` into horizontal bands and return the edges that overlap each band."""
    n_bands = F.ceil(F.sqrt(F.size(polygon))).cast("int")

    def build_edge(a: Column, index: Column) -> Column:
        b = polygon[(index + 1) % F.size(polygon)]
        endpoints = F.struct(
            a["x"].alias("ax"),
            a["y"].alias("ay"),
            b["x"].alias("bx"),
            b["y"].alias("by"),
        )
        return F.struct(
            endpoints.alias("ends"),
            F.array(
                *(_band_index(vertex["y"], bounds, n_bands) for vertex in (a, b))
            ).alias("in"),
        )

    def get_band_edges(edges: Column, band_index: Column) -> Column:
        return F.filter(
            edges,
            lambda edge: (edge["in"][0] - band_index) * (edge["in"][1] - band_index)
            <= 0,
        )["ends"]

    band_indices = F.sequence(F.lit(0), n_bands - 1)
    return let(
        F.transform(polygon, build_edge),
        lambda edges: F.transform(band_indices, lambda i: get_band_edges(edges, i)),
    )


def get_candidate_edges(bands: Column, bounds: Column, y: Column) -> Column:
    """Return the edges from ``build_edge_bands`` that a horizontal ray at ``y`` (within ``bounds``) could cross."""
    return F.get(bands, _band_index(y, bounds, F.array_size(bands)))


def polygon_contains(edges: Column, x: Column, y: Column) -> Column:
    """Test point-in-polygon by ray casting: true if a rightward ray crosses an odd number of ``edges``."""

    def crosses(edge: Column) -> Column:
        ax, ay, bx, by = (edge[name] for name in ("ax", "ay", "bx", "by"))
        return ((ay > y) != (by > y)) & (
            x < F.try_divide((bx - ax) * (y - ay), by - ay) + ax
        )

    return F.size(F.filter(edges, crosses)) % 2 == 1


def _band_index(y: Column, bounds: Column, n_bands: Column) -> Column:
    # Halve before subtracting to avoid floating-point overflow.
    fraction = F.try_divide(
        y / 2 - bounds["bottom"] / 2, bounds["top"] / 2 - bounds["bottom"] / 2
    )
    return F.least((fraction * n_bands).cast("int"), n_bands - 1)


def _bounds(left: Column, right: Column, bottom: Column, top: Column) -> Column:
    return F.struct(
        left.alias("left"),
        right.alias("right"),
        bottom.alias("bottom"),
        top.alias("top"),
    )
