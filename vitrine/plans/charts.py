"""Histograms and line charts of large business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.histograms import (
    column_histograms,
    count_by_hour,
    histogram_sweep,
)
from vitrine.operators.scatter import select_series
from vitrine.sources.tables import read_table

MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour of day, including hours with no events."""
    return count_by_hour(read_table(spark, data_dir, "events"), "ts").withColumn(
        "hour", F.col("hour").cast("bigint")
    )


def auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram over the range of each line item measure, with a chart axis limit."""
    histograms = column_histograms(read_table(spark, data_dir, "lineitem"), MEASURES)
    return histograms.select("measure", "bin", "lo", "hi", "n", "axis_limit")


def density_histogram_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of event values for every bin count on the slider, 1 to 100."""
    histograms = histogram_sweep(read_table(spark, data_dir, "events"), "value")
    return histograms.select("n_bins", "bin", "lo", "hi", "n", "density")


def series_for_key(
    spark: SparkSession, data_dir: str, priority: str = "1-URGENT"
) -> DataFrame:
    """Return the date and price of every order with the priority selected in a dropdown."""
    orders = read_table(spark, data_dir, "orders")
    return select_series(
        orders,
        "o_orderpriority",
        priority,
        ["o_orderkey", "o_orderdate", "o_totalprice"],
    )
