"""Dashboard jobs for uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.csv_text import null_if_missing
from vitrine.functions.numbers import parse_decimal, parse_integer
from vitrine.operators import uploads as ops
from vitrine.operators.scatter import DEFAULT_MARKER
from vitrine.operators.upload_plots import (
    Box,
    bind_columns,
    build_upload_points,
    export_selected_records,
)
from vitrine.sources.tables import (
    read_table,
    fingerprint_inputs,
    write_table,
    write_tables,
)
from vitrine.sources.text_files import read_text_files, write_text_files
from vitrine.storage import new_folder, stage

# A file is treated as a country series if it has each of these columns exactly once.
COUNTRY_COLUMNS = ("country", "year", "pop")


def collect_uploads(
    spark: SparkSession, upload_folder: str, output_folder: str
) -> DataFrame:
    """Ingest the CSV files under a folder for downstream jobs. Overwrites and returns the ``csv_files`` table."""
    files = read_text_files(spark, upload_folder, "%.csv").select(
        F.xxhash64("path", "modified_at").alias("upload_id"),
        "file_name",
        F.col("modified_at").alias("uploaded_at"),
        F.col("text").alias("content"),
    )
    return write_table(files, output_folder, "csv_files")


def load_cells(files: DataFrame, output_folder: str) -> DataFrame:
    """Parse CSV files of any schema and return one row per cell.

    Overwrites the ``cells`` and ``quarantine`` tables.
    """
    uploads = _stage_parsed_uploads(files)
    return write_tables(
        output_folder,
        {
            "cells": ops.explode_cells(uploads),
            "quarantine": ops.get_quarantine_records(uploads),
        },
    )["cells"]


def load_lowercased(files: DataFrame, output_folder: str) -> DataFrame:
    """Load cells like ``load_cells`` but with lowercase column names, and return the column rename report.

    Files whose column names collide after lowercasing are quarantined.
    """
    uploads = _stage_parsed_uploads(files)
    renamed = ops.lowercase_headers(uploads)
    write_tables(
        output_folder,
        {
            "cells": ops.explode_cells(renamed),
            "quarantine": ops.get_quarantine_records(renamed),
        },
    )
    return ops.renaming_report(uploads)


def combine_countries(files: DataFrame, output_folder: str) -> DataFrame:
    """Union all country series into one typed table, keeping duplicates, and return it.

    Overwrites the ``countries`` and ``quarantine`` tables.
    """
    uploads = ops.require_columns(_stage_parsed_uploads(files), COUNTRY_COLUMNS)
    countries = ops.named_records(
        uploads, [*COUNTRY_COLUMNS, "continent", "lifeExp", "gdpPercap"]
    ).select(
        "upload_id",
        "record_no",
        "country",
        "continent",
        parse_integer(F.col("year")).alias("year"),
        parse_integer(F.col("pop")).alias("pop"),
        parse_decimal(F.col("lifeExp")).alias("life_exp"),
        parse_decimal(F.col("gdpPercap")).alias("gdp_percap"),
    )
    return write_tables(
        output_folder,
        {"countries": countries, "quarantine": ops.get_quarantine_records(uploads)},
    )["countries"]


def publish_country_series(
    files: DataFrame, output_folder: str, country: str = "Canada"
) -> DataFrame:
    """Publish one country's population by year from every country file, and return that series.

    Overwrites the ``series``, ``quarantine`` and ``choices`` tables. ``choices`` lists the countries
    in order of first appearance.
    """
    uploads = ops.require_columns(_stage_parsed_uploads(files), COUNTRY_COLUMNS)
    choices = (
        ops.named_records(uploads, ["country"])
        .filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.min(F.struct("upload_id", "record_no")).alias("first"))
        .select("country", "first.*")
        .toDF("country", "first_upload_id", "first_record_no")
        .orderBy("first_upload_id", "first_record_no")
    )
    series = ops.named_records(
        uploads, COUNTRY_COLUMNS, where={"country": country}
    ).select(
        "upload_id",
        "record_no",
        F.col("row_no").alias("point_no"),
        parse_integer(F.col("year")).alias("year"),
        parse_integer(F.col("pop")).alias("pop"),
    )
    tables = {
        "series": series,
        "choices": choices,
        "quarantine": ops.get_quarantine_records(uploads),
    }
    return write_tables(output_folder, tables)["series"]


def publish_scatter_plots(
    files: DataFrame, output_folder: str, max_marker: float = DEFAULT_MARKER
) -> DataFrame:
    """Build a scatter plot from the first four columns of each file, and return the points.

    Overwrites the ``points``, ``bindings`` (the four column names) and ``quarantine`` tables.
    """
    uploads = ops.require_plot_columns(_stage_parsed_uploads(files))
    tables = {
        "points": ops.plot_rows(uploads, max_marker),
        "bindings": ops.plot_bindings(uploads),
        "quarantine": ops.get_quarantine_records(uploads),
    }
    return write_tables(output_folder, tables)["points"]


def export_upload_selections(
    files: DataFrame,
    output_folder: str,
    box: Box | None = None,
    x: str = "gdpPercap",
    y: str = "lifeExp",
    size: str = "pop",
    color: str = "continent",
    log_x: bool = True,
    log_y: bool = False,
    max_marker: float = DEFAULT_MARKER,
) -> DataFrame:
    """Plot the given columns of each file, and export the records inside ``box`` with the file's original header.

    Returns the selected points with the ``header`` and ``cells`` read back from the exports. Overwrites the
    ``points``, ``quarantine`` and ``downloads`` (the path of each export) tables. Each combination of box and
    axes gets its own folder under ``exports``. Nothing is exported if ``box`` is None.
    """
    bound_uploads = bind_columns(_stage_parsed_uploads(files), x, y, size, color)
    tables = {
        "points": build_upload_points(bound_uploads, box, log_x, log_y, max_marker),
        "quarantine": ops.get_quarantine_records(bound_uploads),
    }
    points = write_tables(output_folder, tables)["points"]

    export_folder = f"{output_folder}/exports/{fingerprint_inputs(repr(box), x, y)}"
    file_name = F.format_string("%d.csv", "upload_id")
    selected = stage(
        export_selected_records(bound_uploads, box).withColumn("file_name", file_name),
        "selected",
    )
    write_text_files(selected, export_folder)
    exported_files = stage(
        read_text_files(files.sparkSession, export_folder).join(
            selected.drop("text"), "file_name"
        ),
        "exports",
    )
    exported_files = exported_files.withColumn(
        "n_selected", F.size("record_nos").cast("bigint")
    )
    write_table(
        exported_files.select("upload_id", "path", "n_selected"),
        output_folder,
        "downloads",
    )

    parsed_exports = ops.parse_uploads(
        exported_files.withColumnRenamed("text", "content"),
        carry=["record_nos", "n_selected"],
    )
    exploded_records = F.inline(
        F.arrays_zip(
            F.col("record_nos").alias("record_no"),
            F.col("records.fields").alias("fields"),
        )
    )
    return (
        points.filter("is_selected")
        .join(
            parsed_exports.select(
                "upload_id", "header", "n_selected", exploded_records
            ),
            ["upload_id", "record_no"],
        )
        .withColumn(
            "cells", F.transform("fields", lambda field: null_if_missing(field))
        )
        .select(*points.drop("is_selected").columns, "header", "cells", "n_selected")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``load_cells`` with a new output folder."""
    return load_cells(
        read_table(spark, data_dir, "csv_files"), new_folder(spark, "cells")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each upload from all of its records."""
    return ops.infer_types(ops.parse_uploads(read_table(spark, data_dir, "csv_files")))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``load_lowercased`` with a new output folder."""
    return load_lowercased(
        read_table(spark, data_dir, "csv_files"), new_folder(spark, "lowercased")
    )


def union_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``combine_countries`` with a new output folder."""
    return combine_countries(
        read_table(spark, data_dir, "csv_files"), new_folder(spark, "countries")
    )


def country_series_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``publish_country_series`` with a new output folder."""
    return publish_country_series(
        read_table(spark, data_dir, "csv_files"), new_folder(spark, "country-series")
    )


def upload_scatter_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``publish_scatter_plots`` with a new output folder."""
    return publish_scatter_plots(
        read_table(spark, data_dir, "csv_files"), new_folder(spark, "scatter-plots")
    )


def upload_selection_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``export_upload_selections`` with a new output folder, selecting mid-range income and life expectancy."""
    files = read_table(spark, data_dir, "csv_files")
    return export_upload_selections(
        files, new_folder(spark, "upload-selections"), Box(1000, 40, 10_000, 70)
    )


def _stage_parsed_uploads(files: DataFrame) -> DataFrame:
    return stage(ops.parse_uploads(files), "uploads")
