"""Ride pickup dashboard: an hourly pickup chart and a map for a selected hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.columns import estimate_distinct, lowercase_columns
from vitrine.operators.histograms import count_by_hour, in_hour
from vitrine.operators.ordering import first_rows_numbered
from vitrine.operators.pickups import (
    has_valid_coordinates,
    aggregate_by_map_cell,
    with_time,
    get_invalid_time_rows,
)
from vitrine.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv
from vitrine.sources.tables import read_table, write_tables
from vitrine.storage import stage

EXPORT_SCHEMA = (
    "Pickup_Id bigint, `Date/Time` string, Lat double, Lon double, Base string"
)
DEFAULT_HOUR = 17
PREVIEW_ROWS = 10_000

_TYPED_COLUMNS = ("pickup_id", "ts", "lat", "lon", "base")


def publish_dashboard(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    hour: int = DEFAULT_HOUR,
    multi_line: bool | None = None,
) -> DataFrame:
    """Load plain or gzipped pickup CSVs, write the dashboard tables and return the hourly counts.

    Overwrites ``pickups`` (typed rows), ``quarantine`` (rows without a parseable timestamp), ``map``
    (pickups in ``hour`` with valid coordinates) and ``by_hour`` (chart data). An unclosed quote fails the
    job unless ``multi_line`` is false, in which case each line is a record that is counted or quarantined.
    """
    is_in_hour = in_hour(F.col("ts"), hour)
    raw_df = lowercase_columns(
        read_csv(
            spark,
            input_folder,
            f"{EXPORT_SCHEMA}, {CORRUPT_RECORD_COLUMN} string",
            multi_line,
        )
    )
    parsed_df = stage(
        with_time(raw_df.withColumnRenamed("date/time", "date_time")), "pickups"
    )
    valid_df = parsed_df.filter(F.col("ts").isNotNull()).select(*_TYPED_COLUMNS)
    hourly_counts_df = count_by_hour(
        valid_df, "ts", n_mappable=has_valid_coordinates()
    ).withColumnRenamed("n", "n_pickups")
    tables = {
        "pickups": valid_df,
        "quarantine": get_invalid_time_rows(parsed_df),
        "map": valid_df.filter(is_in_hour & has_valid_coordinates()),
        "by_hour": hourly_counts_df.withColumn("is_shown", F.col("hour") == hour),
    }
    return write_tables(output_folder, tables)["by_hour"]


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the first 10,000 raw pickups in file order."""
    preview_df = first_rows_numbered(
        read_table(spark, data_dir, "pickups"), "pickup_id", PREVIEW_ROWS
    )
    return preview_df.select("pickup_id", "row_no", "date_time", "lat", "lon", "base")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each pickup's timestamp and hour of day, returning nulls for unparseable values."""
    return with_time(read_table(spark, data_dir, "pickups")).select(
        "pickup_id", "ts", F.hour("ts").alias("hour")
    )


def hour_filter(
    spark: SparkSession, data_dir: str, hour: int = DEFAULT_HOUR
) -> DataFrame:
    """Filter pickups to the given hour of day."""
    return (
        with_time(read_table(spark, data_dir, "pickups"))
        .filter(in_hour(F.col("ts"), hour))
        .select(*_TYPED_COLUMNS)
    )


def pickup_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups by hour and map grid cell, since there are too many to render individually."""
    return aggregate_by_map_cell(with_time(read_table(spark, data_dir, "pickups")))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each pickup column to identify those suitable for a dropdown."""
    return estimate_distinct(read_table(spark, data_dir, "pickups"))
