"""Operators for uploaded CSV files, stored one file per row, each with its own schema.

``parse_uploads`` parses each file into a single row of arrays. Per-file values are computed on
that row before its records are exploded, so these operators never shuffle individual cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import csv_text
from vitrine.functions.arrays import let, evaluate_once
from vitrine.functions.numbers import is_decimal, parse_decimal, parse_integer
from vitrine.functions.text import lower
from vitrine.operators.scatter import DEFAULT_MARKER, marker_size
from vitrine.operators.skew import repartition_if_small

# Plot roles assigned by position to a file's first columns.
PLOT_ROLES = ("x", "y", "size", "color")


def parse_uploads(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse ``content`` into ``header``, ``records`` and ``rejects``, passing through ``upload_id`` and ``carry``.

    Records and rejects are ``(record_no, fields)`` structs; a reject has more fields than the header.
    ``problem`` is ``malformed`` for invalid quoting, ``empty`` for a missing header, and null otherwise.
    """

    def parse_rows(content: Column) -> Column:
        def parse_record(record: Column, index: Column) -> Column:
            return F.struct(
                index.cast("bigint").alias("record_no"),
                csv_text.fields(record).alias("fields"),
            )

        return F.when(
            csv_text.is_well_formed(content),
            F.transform(csv_text.split_records(content), parse_record),
        )

    def classify_rows(rows: Column) -> Column:
        header = F.get(rows, 0)["fields"]
        body = F.when(header.isNotNull(), F.slice(rows, 2, F.size(rows)))
        return F.struct(
            F.when(rows.isNull(), "malformed")
            .when(header.isNull(), "empty")
            .alias("problem"),
            header.alias("header"),
            F.filter(body, lambda row: F.size(row["fields"]) <= F.size(header)).alias(
                "records"
            ),
            F.filter(body, lambda row: F.size(row["fields"]) > F.size(header)).alias(
                "rejects"
            ),
        )

    parsed = let(
        let(csv_text.strip_byte_order_mark(F.col("content")), parse_rows), classify_rows
    )
    return repartition_if_small(files).select(
        "upload_id", *carry, F.inline(F.array(parsed))
    )


def filter_accepted(uploads: DataFrame) -> DataFrame:
    """Return the uploads whose ``problem`` is null."""
    return uploads.filter(F.col("problem").isNull())


def reject_unless(uploads: DataFrame, condition: Column, problem: str) -> DataFrame:
    """Set ``problem`` on uploads that fail ``condition``, preserving any existing problem."""
    return uploads.withColumn(
        "problem", F.coalesce("problem", F.when(~condition, problem))
    )


def require_plot_columns(uploads: DataFrame) -> DataFrame:
    """Reject uploads as ``too_narrow`` if they have too few columns to plot."""
    return reject_unless(uploads, F.size("header") >= len(PLOT_ROLES), "too_narrow")


def require_columns(uploads: DataFrame, names: Sequence[str]) -> DataFrame:
    """Reject uploads as ``wrong_columns`` unless each name appears exactly once in the header, ignoring case."""
    has_required_columns = reduce(
        and_,
        (
            _count_occurrences(_lower_header(), F.lit(name.lower())) == 1
            for name in names
        ),
    )
    return reject_unless(uploads, has_required_columns, "wrong_columns")


def lowercase_headers(uploads: DataFrame) -> DataFrame:
    """Lowercase each header and reject the upload as ``clashing_names`` if the result has duplicate names."""
    renamed = uploads.withColumn("header", _lower_header())
    return reject_unless(renamed, _all_distinct(F.col("header")), "clashing_names")


def renaming_report(uploads: DataFrame) -> DataFrame:
    """Report how ``lowercase_headers`` renames each column and whether it accepts the file."""
    headers = filter_accepted(uploads).select(
        "upload_id", "header", evaluate_once(_lower_header()).alias("names")
    )
    columns = headers.withColumn("file_accepted", _all_distinct(F.col("names"))).select(
        "*", F.posexplode_outer("names").alias("at", "new_name")
    )
    return columns.select(
        "upload_id",
        (F.col("at") + 1).alias("col_no"),
        F.col("header")[F.col("at")].alias("old_name"),
        "new_name",
        (
            ~F.col("file_accepted")
            & (_count_occurrences(F.col("names"), F.col("new_name")) > 1)
        ).alias("clashes"),
        "file_accepted",
    )


def get_quarantine_records(uploads: DataFrame) -> DataFrame:
    """Return rejected files and the rejected records of accepted files, each with a ``reason``."""
    rejects = F.when(F.col("problem").isNull(), F.col("rejects"))
    return uploads.filter(
        F.col("problem").isNotNull() | (F.size("rejects") > 0)
    ).select(
        "upload_id",
        F.coalesce("problem", F.lit("too_many_fields")).alias("reason"),
        F.inline_outer(rejects),
    )


def register(uploads: DataFrame) -> DataFrame:
    """Return each upload's ``status`` (its problem or ``loaded``), plus column and record counts if it was parsed."""
    return uploads.select(
        "upload_id",
        F.coalesce("problem", F.lit("loaded")).alias("status"),
        F.array_size("header").alias("n_columns"),
        F.array_size("records").cast("bigint").alias("n_records"),
        F.array_size("rejects").cast("bigint").alias("n_rejected"),
    )


def explode_cells(uploads: DataFrame) -> DataFrame:
    """Return one row per record and header column. Short records are padded with nulls."""
    return _explode_record_cells(
        filter_accepted(uploads).select("upload_id", "header", F.inline("records"))
    )


def infer_types(uploads: DataFrame) -> DataFrame:
    """Infer each column's type: the first of ``bigint``, ``double``, ``boolean`` and ``string`` to fit all values."""
    value = F.col("value")
    type_checks = {
        "bigint": F.when(value.isNotNull(), parse_integer(value).isNotNull()),
        "double": is_decimal(value),
        "boolean": value.rlike(r"(?i)\A(?:true|false)\z"),
    }
    data_type = F.coalesce(
        *(F.when(F.every(check), name) for name, check in type_checks.items()),
        F.lit("string"),
    )
    # inline_outer preserves the columns of files with no records.
    return (
        _explode_record_cells(
            filter_accepted(uploads).select(
                "upload_id", "header", F.inline_outer("records")
            )
        )
        .groupBy("upload_id", "col_no", "column_name")
        .agg(
            data_type.alias("data_type"),
            F.count(value).alias("n_values"),
            (F.count("record_no") - F.count(value)).alias("n_nulls"),
        )
    )


def named_records(
    uploads: DataFrame, names: Sequence[str], where: Mapping[str, str] | None = None
) -> DataFrame:
    """Combine the records of all files into one table of string columns, matching names case-insensitively.

    Missing columns are null, and duplicate names resolve to the first occurrence. ``where`` filters
    records by exact column values; ``row_no`` numbers each file's returned records from 1.
    """

    def get_cell(fields: Column, name: str) -> Column:
        return csv_text.null_if_missing(
            F.get(fields, F.col("places")[names.index(name)])
        )

    def find_column_index(header: Column, name: str) -> Column:
        return (F.array_position(header, name.lower()) - 1).cast("int")

    def matches_filter(record: Column) -> Column:
        return reduce(
            and_,
            (
                get_cell(record["fields"], name) == value
                for name, value in where.items()
            ),
        )

    column_indices = let(
        _lower_header(),
        lambda header: F.array(*(find_column_index(header, name) for name in names)),
    )
    records = F.filter("records", matches_filter) if where else F.col("records")
    return (
        filter_accepted(uploads)
        .withColumn("places", evaluate_once(column_indices))
        .select("upload_id", "places", F.posexplode(records).alias("at", "record"))
        .select(
            "upload_id",
            "record.record_no",
            (F.col("at") + 1).cast("bigint").alias("row_no"),
            *(get_cell(F.col("record.fields"), name).alias(name) for name in names),
        )
    )


def plot_bindings(uploads: DataFrame) -> DataFrame:
    """Return the column name that ``plot_rows`` uses for each plot role in each file."""
    bindings = (
        F.get("header", index).alias(f"{role}_column")
        for index, role in enumerate(PLOT_ROLES)
    )
    return filter_accepted(uploads).select("upload_id", *bindings)


def plot_rows(uploads: DataFrame, max_marker_size: float = DEFAULT_MARKER) -> DataFrame:
    """Convert each record to a scatter plot point, with marker sizes scaled per file.

    Only the size must be numeric, since an axis may be categorical.
    """

    def get_cell(fields: Column, role: str) -> Column:
        text = csv_text.null_if_missing(F.get(fields, PLOT_ROLES.index(role)))
        return parse_decimal(text) if role == "size" else text

    max_size = F.array_max(
        F.transform("records", lambda record: get_cell(record["fields"], "size"))
    )
    return (
        filter_accepted(uploads)
        .withColumn("largest", evaluate_once(max_size))
        .select("upload_id", "largest", F.inline("records"))
        .withColumns({role: get_cell(F.col("fields"), role) for role in PLOT_ROLES})
        .withColumn(
            "marker", marker_size(F.col("size"), F.col("largest"), max_marker_size)
        )
        .drop("largest", "fields")
    )


def _explode_record_cells(records: DataFrame) -> DataFrame:
    return records.select(
        "*", F.posexplode_outer("header").alias("at", "column_name")
    ).select(
        "upload_id",
        "record_no",
        (F.col("at") + 1).alias("col_no"),
        "column_name",
        csv_text.null_if_missing(F.get("fields", F.col("at"))).alias("value"),
    )


def _lower_header() -> Column:
    return F.transform("header", lower)


def _count_occurrences(names: Column, name: Column) -> Column:
    return F.size(F.filter(names, lambda x: x == name))


def _all_distinct(names: Column) -> Column:
    return F.size(F.array_distinct(names)) == F.size(names)
