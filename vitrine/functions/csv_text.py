"""Parse and format RFC 4180 CSV in a string column, where each row may have a different schema.

``from_csv`` requires one schema for the whole column and silently repairs malformed quoting. All
regex repetitions here are possessive, so the patterns match in linear time and constant stack space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null", "NULL")

_QUOTED_PREFIX = r'"(?:[^"]++|"")*+'
_QUOTED = f'{_QUOTED_PREFIX}"'
_UNQUOTED = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD = f"(?>{_QUOTED}|{_UNQUOTED})"


def strip_byte_order_mark(content: Column) -> Column:
    """Remove one leading byte-order mark from ``content``, if present."""
    return F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )


def is_well_formed(content: Column) -> Column:
    """Check that every quoted field is closed and has no text after its closing quote."""
    return ~content.contains('"') | content.rlike(
        rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field. Only a leading quote opens such a field."""
    return text.contains('"') & text.rlike(
        rf'\A(?:(?>{_QUOTED}|(?!"))[^,]*+,)*+{_QUOTED_PREFIX}\z'
    )


def split_records(content: Column) -> Column:
    """Split well-formed CSV into raw records. Records end at LF or CRLF; empty lines are skipped."""
    return F.regexp_extract_all(
        content, F.lit(rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"), 0
    )


def fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def format_line(values: Column) -> Column:
    """Serialize ``values`` as a CSV record (the inverse of ``fields``) and append LF. Nulls become empty fields."""

    def quote_if_needed(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike('[",\r\n\ufeff]'), quoted).otherwise(value)

    text = F.array_join(F.transform(values, quote_if_needed), ",", "")
    return F.concat(F.coalesce(F.nullif(text, F.lit("")), F.lit('""')), F.lit("\n"))


def null_if_missing(
    field: Column, missing_markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Return ``field``, or null if it exactly matches one of ``missing_markers``."""
    return F.when(~field.isin(*missing_markers), field)
