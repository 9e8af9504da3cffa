"""Plot named columns of uploaded files and export the records within a box selection.

As in ``uploads``, all per-file computation happens within that file's row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import csv_text
from vitrine.functions.arrays import evaluate_once
from vitrine.functions.numbers import parse_decimal
from vitrine.operators.scatter import DEFAULT_MARKER, marker_size
from vitrine.operators.uploads import PLOT_ROLES, filter_accepted, reject_unless


@dataclass(frozen=True)
class Box:
    """A box defined by two opposite corners, in data units regardless of axis scale. Bounds are inclusive."""

    x0: float
    y0: float
    x1: float
    y1: float

    def holds(self, x: Column, y: Column) -> Column:
        """Return whether the box contains the point; false if either coordinate is null."""
        is_inside = x.between(*sorted((self.x0, self.x1))) & y.between(
            *sorted((self.y0, self.y1))
        )
        return F.coalesce(is_inside, F.lit(False))


def bind_columns(
    uploads: DataFrame, x: str, y: str, size: str, color: str
) -> DataFrame:
    """Add ``places``, the index of the first exact header match for each column name.

    Uploads that lack any of the columns are rejected as ``missing_column``.
    """
    column_indices = F.array(
        *(
            (F.array_position("header", col_name) - 1).cast("int")
            for col_name in (x, y, size, color)
        )
    )
    return reject_unless(
        uploads.withColumn("places", evaluate_once(column_indices)),
        F.array_min("places") >= 0,
        "missing_column",
    )


def build_upload_points(
    bound_uploads: DataFrame,
    box: Box | None,
    log_x: bool = False,
    log_y: bool = False,
    max_marker: float = DEFAULT_MARKER,
) -> DataFrame:
    """Compute each record's coordinates, marker size, color and ``is_selected`` flag. Markers are scaled per file.

    Coordinates that are non-numeric, or non-positive on a log axis, become null.
    """
    fields = F.col("fields")
    max_size = F.array_max(
        F.transform(
            "records", lambda record: _parse_numeric_cell(record["fields"], "size")
        )
    )
    return (
        filter_accepted(bound_uploads)
        .withColumn("largest", evaluate_once(max_size))
        .select("upload_id", "places", "largest", F.inline("records"))
        .withColumns(
            {role: _parse_numeric_cell(fields, role) for role in ("x", "y", "size")}
        )
        .select(
            "upload_id",
            "record_no",
            (F.log10("x") if log_x else F.col("x")).alias("plot_x"),
            (F.log10("y") if log_y else F.col("y")).alias("plot_y"),
            marker_size(F.col("size"), F.col("largest"), max_marker).alias("marker"),
            _get_cell_value(fields, "color").alias("color"),
            (box.holds(F.col("x"), F.col("y")) if box else F.lit(False)).alias(
                "is_selected"
            ),
        )
    )


def export_selected_records(bound_uploads: DataFrame, box: Box | None) -> DataFrame:
    """Return the ``record_nos`` and CSV ``text`` of the records in the box, for each upload that has any."""

    def is_selected(record: Column) -> Column:
        return (
            box.holds(
                _parse_numeric_cell(record["fields"], "x"),
                _parse_numeric_cell(record["fields"], "y"),
            )
            if box
            else F.lit(False)
        )

    def format_record(record: Column) -> Column:
        return csv_text.format_line(
            F.transform("header", lambda _, i: F.get(record["fields"], i))
        )

    text = F.concat(
        csv_text.format_line(F.col("header")),
        F.array_join(F.transform("selected", format_record), ""),
    )
    return (
        filter_accepted(bound_uploads)
        .withColumn("selected", evaluate_once(F.filter("records", is_selected)))
        .filter(F.size("selected") > 0)
        .select(
            "upload_id",
            F.col("selected.record_no").alias("record_nos"),
            text.alias("text"),
        )
    )


def _get_cell_value(fields: Column, role: str) -> Column:
    return csv_text.null_if_missing(
        F.get(fields, F.col("places")[PLOT_ROLES.index(role)])
    )


def _parse_numeric_cell(fields: Column, role: str) -> Column:
    return parse_decimal(_get_cell_value(fields, role))
