"""Timestamp parsing and spatial aggregation for ride pickups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.arrays import evaluate_once
from vitrine.functions.times import parse_timestamp_ntz

CELLS_PER_DEGREE = 100


def with_time(pickups: DataFrame) -> DataFrame:
    """Parse ``date_time`` into a timezone-naive ``ts`` column, null if parsing fails. Supports streaming."""
    return pickups.withColumn(
        "ts", evaluate_once(parse_timestamp_ntz(F.col("date_time")))
    )


def get_invalid_time_rows(parsed_pickups: DataFrame) -> DataFrame:
    """Return the raw rows whose timestamp failed to parse, with ``reason`` set to ``unparsed_time``."""
    return (
        parsed_pickups.filter(F.col("ts").isNull())
        .drop("ts")
        .withColumn("reason", F.lit("unparsed_time"))
    )


def has_valid_coordinates() -> Column:
    """Return whether ``lat`` and ``lon`` are within the valid latitude and longitude ranges."""
    return F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)


def aggregate_by_map_cell(
    parsed_pickups: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the pickup count and mean coordinates per hour of day and map cell."""

    def get_cell_index(coordinate: str) -> Column:
        return (
            F.floor(F.col(coordinate) * cells_per_degree)
            .cast("int")
            .alias(f"{coordinate}_cell")
        )

    return (
        parsed_pickups.filter(F.col("ts").isNotNull() & has_valid_coordinates())
        .groupBy(
            F.hour("ts").alias("hour"), get_cell_index("lat"), get_cell_index("lon")
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("lat").alias("mean_lat"),
            F.avg("lon").alias("mean_lon"),
        )
    )
