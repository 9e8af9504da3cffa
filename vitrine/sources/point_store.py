"""Z-ordered point storage, so a selection reads only the few nearby files instead of its whole plot.

Each plot's points are sorted along a locality-preserving curve (Morton, 1966), then range-partitioned into files of
roughly equal size. A large plot spans many files that each cover a small region, while small plots share a file.
The ``zones`` table holds the bounding box of each plot in each file, and is joined to the selections to prune files.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.geometry import bounds_overlap
from vitrine.functions.numbers import is_finite
from vitrine.operators.selections import held_points, selection_bounds
from vitrine.operators.skew import join_lookup
from vitrine.sources.tables import write_table
from vitrine.storage import exists, scratch_scope, stage, write_bytes

ROWS_PER_FILE = 2_000_000

_AXES = ("x", "y")
_AXIS_BITS = 31
# The shifts and masks that move bit i of a 32-bit number to bit 2i.
_BIT_INTERLEAVE_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


@dataclass(frozen=True)
class PointStore:
    """A Z-ordered ``points`` table and its zone map, ``zones``, stored in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls, points: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
    ) -> PointStore:
        """Create or replace the store with all rows and columns of ``points``. Coincident points may span files."""
        if rows_per_file < 1:
            raise ValueError(f"a file holds at least one row, not {rows_per_file}")
        spark = points.sparkSession
        sort_cols = ("plot_id", "_z", "point_id")
        n_files = max(
            math.ceil(points.count() / rows_per_file),
            spark.sparkContext.defaultParallelism,
        )
        with scratch_scope(spark):
            sorted_points = (
                with_z_value(points, "_z")
                .repartitionByRange(n_files, *sort_cols)
                .sortWithinPartitions(*sort_cols)
            )
            saved_points = write_table(
                sorted_points.select(points.columns), folder, "points"
            )

        x, y = (F.when(_is_plottable(), F.col(axis)) for axis in _AXES)
        bounds = {
            "left": F.min(x),
            "right": F.max(x),
            "bottom": F.min(y),
            "top": F.max(y),
        }
        zone = F.struct(*(bound.alias(name) for name, bound in bounds.items())).alias(
            "zone"
        )
        write_table(
            saved_points.groupBy(
                F.col("_metadata.file_name").alias("file"), "plot_id"
            ).agg(zone),
            folder,
            "zones",
        )
        # Overwriting the points deletes this marker, so a stale zone map is never applied to new files.
        write_bytes(spark, f"{folder}/points/_ZONED", b"")
        return cls(spark, folder)

    def points_near(self, selections: DataFrame) -> DataFrame:
        """Read the points from files whose bounds overlap a selection. A pick matches every file of its plot.

        Only the file names are collected to the driver, which would have to list them for the scan anyway.
        """
        path = f"{self.folder}/points"
        if not exists(self.spark, f"{path}/_ZONED"):
            raise FileNotFoundError(f"{self.folder} holds no finished store of points")
        bounds = selections.select(
            "plot_id", "kind", selection_bounds().alias("bounds")
        )
        candidates = join_lookup(
            self.spark.read.parquet(f"{self.folder}/zones"),
            bounds,
            ["plot_id"],
            salt_by=["file"],
        )
        matching_zones = candidates.filter(
            (F.col("kind") == "pick") | bounds_overlap(F.col("bounds"), F.col("zone"))
        )
        files = [
            f"{path}/{name}"
            for (name,) in matching_zones.select("file").distinct().collect()
        ]
        return (
            self.spark.read.parquet(*files)
            if files
            else self.spark.read.parquet(path).limit(0)
        )

    def held_points(self, selections: DataFrame) -> DataFrame:
        """Apply the ``held_points`` operator with file pruning. The result is the same as for a full scan."""
        return held_points(selections, self.points_near(selections))


def with_z_value(points: DataFrame, name: str) -> DataFrame:
    """Add each point's Z-value within its plot; null unless it has a plot and both coordinates are finite.

    Each axis is scaled by its plot's quartiles and mapped to a fixed range with an arctangent, so neither its units nor
    extreme outliers affect the shape of the regions.
    """
    quartiles = (
        F.percentile_approx(axis, [0.25, 0.5, 0.75], 100).alias(f"_{axis}")
        for axis in _AXES
    )
    scales = stage(
        points.filter(_is_plottable()).groupBy("plot_id").agg(*quartiles), "plot-scales"
    )

    def quantize_axis(axis: str) -> Column:
        # Halve the values so that subtracting finite numbers cannot overflow.
        value, q1, median, q3 = F.col(axis) / 2, *(
            F.col(f"_{axis}")[i] / 2 for i in range(3)
        )
        angle = F.atan2(value - median, F.when(q3 > q1, q3 - q1).otherwise(1.0))
        return F.when(
            _is_plottable(), F.floor((angle / math.pi + 0.5) * (2**_AXIS_BITS - 1))
        )

    encoded_points = join_lookup(
        points, scales, ["plot_id"], salt_by=["point_id"], how="left"
    )
    encoded_points = encoded_points.withColumns(
        {f"_{axis}": quantize_axis(axis) for axis in _AXES}
    )
    for shift, mask in _BIT_INTERLEAVE_MASKS.items():
        encoded_points = encoded_points.withColumns(
            {
                column: F.shiftleft(column, shift)
                .bitwiseOR(F.col(column))
                .bitwiseAND(mask)
                for column in ("_x", "_y")
            }
        )
    return encoded_points.withColumn(
        name, F.shiftleft("_y", 1).bitwiseOR(F.col("_x"))
    ).drop("_x", "_y")


def _is_plottable() -> Column:
    return is_finite(F.col("x")) & is_finite(F.col("y"))
