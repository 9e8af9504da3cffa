"""Jobs and reports for scatter plots, user selections and linked views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import selections as selecting
from vitrine.operators.columns import distinct_in_order
from vitrine.operators.histograms import DEFAULT_BINS, grouped_histograms
from vitrine.operators.linked_axes import axis_histograms, split_axis_histograms
from vitrine.operators.scatter import (
    sample_gaussian_mixture,
    build_plot_points,
    sample_plots,
)
from vitrine.operators.skew import join_lookup
from vitrine.sources.csv_files import write_csv
from vitrine.sources.point_store import ROWS_PER_FILE, PointStore
from vitrine.sources.tables import read_table, write_table
from vitrine.storage import new_folder


def export_selections(
    points: DataFrame,
    selections: DataFrame,
    output_folder: str,
    folder_per_selection: bool = False,
) -> DataFrame:
    """Export each selection's points for download, then read them back and return them with ``n_selected``.

    Overwrites the ``selected`` CSV export and the ``counts`` table.
    """
    selected_df = selecting.held_points(selections, points).select(
        "selection_id", "point_id", "x", "y", "size", "color"
    )
    exported_df = write_csv(
        selected_df,
        output_folder,
        "selected",
        ["selection_id"] if folder_per_selection else [],
    )
    counts_df = exported_df.groupBy("selection_id").agg(
        F.count("*").alias("n_selected")
    )
    return join_lookup(
        exported_df,
        write_table(counts_df, output_folder, "counts"),
        ["selection_id"],
        salt_by=["point_id"],
    )


def link_histograms(
    points: DataFrame,
    selections: DataFrame,
    output_folder: str,
    n_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Return each plot's x and y histograms, split into selected and unselected counts per selection.

    Overwrites the ``histograms`` and ``axes`` tables. ``axes`` holds each plot's bin edges and totals;
    pass it to ``split_axis_histograms`` for later selections.
    """
    axes_df = write_table(axis_histograms(points, n_bins), output_folder, "axes")
    return write_table(
        split_axis_histograms(selections, points, axes_df, n_bins),
        output_folder,
        "histograms",
    )


def organize_points(
    points: DataFrame, store_folder: str, rows_per_file: int = ROWS_PER_FILE
) -> PointStore:
    """Write spatially clustered points so selections scan fewer files. Overwrites ``points`` and ``zones``."""
    return PointStore.write(points, store_folder, rows_per_file)


def select_organized(
    selections: DataFrame, store_folder: str, output_folder: str
) -> DataFrame:
    """Query a point store for each selection's points. Overwrites and returns the ``selected_points`` table."""
    selected_df = PointStore(selections.sparkSession, store_folder).held_points(
        selections
    )
    return write_table(selected_df, output_folder, "selected_points")


def box_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points inside each box selection."""
    return selecting.points_in_boxes(**_read_plot_tables(spark, data_dir)).select(
        "selection_id", "point_id"
    )


def lasso_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points inside each lasso polygon."""
    return selecting.points_in_lassos(**_read_plot_tables(spark, data_dir)).select(
        "selection_id", "point_id"
    )


def selection_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each plot's points as selected or unselected for each index-based selection."""
    return selecting.split_by_picks(**_read_plot_tables(spark, data_dir))


def selection_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's point count alongside the total for its plot."""
    return selecting.selection_coverage(**_read_plot_tables(spark, data_dir))


def cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that match the active selections in all linked views of their plot."""
    return selecting.apply_cross_filters(**_read_plot_tables(spark, data_dir))


def point_store_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point store in a new folder and return the points in each linked view's latest selection."""
    tables = _read_plot_tables(spark, data_dir)
    folder = new_folder(spark, "point-store")
    organize_points(tables["points"], folder)
    selected_df = select_organized(
        selecting.get_latest_selections(tables["selections"]), folder, folder
    )
    return selected_df.select("selection_id", "point_id", "x", "y")


def selection_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``export_selections`` with a new output folder."""
    return export_selections(
        **_read_plot_tables(spark, data_dir),
        output_folder=new_folder(spark, "downloads"),
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all columns of the cross-filtered points to CSV and read the result back."""
    tables = _read_plot_tables(spark, data_dir)
    filtered_df = tables["points"].join(
        selecting.apply_cross_filters(**tables), "point_id", "left_semi"
    )
    return write_csv(filtered_df, new_folder(spark, "downloads"), "filtered")


def linked_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``link_histograms`` with a new output folder."""
    return link_histograms(
        **_read_plot_tables(spark, data_dir),
        output_folder=new_folder(spark, "linked-histograms"),
    )


def density_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram of x for each plot, normalized to unit area."""
    histograms_df = grouped_histograms(
        read_table(spark, data_dir, "points"), ["plot_id"], "x", "point_id", n_bins
    )
    return histograms_df.select("plot_id", "bin", "lo", "hi", "n", "density")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plot's distinct colors in first-seen order, for a legend or dropdown."""
    return distinct_in_order(
        read_table(spark, data_dir, "points"), ["plot_id"], "color", "pos"
    )


def scatter_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's plot coordinates and marker size, using a logarithmic x axis."""
    return build_plot_points(read_table(spark, data_dir, "points"), log_x=True)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased sample of 200 points per plot, small enough to render in a browser."""
    return sample_plots(read_table(spark, data_dir, "points"))


def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a three-component Gaussian mixture with the same row count as the ``points`` table."""
    return sample_gaussian_mixture(spark, read_table(spark, data_dir, "points").count())


def _read_plot_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name) for name in ("selections", "points")
    }
