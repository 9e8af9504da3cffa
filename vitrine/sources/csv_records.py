"""Parallel reader for arbitrarily large CSV files with line breaks in quoted fields.

Each line is a state transition: it starts inside or outside a quoted field, and ends inside or outside one. The
transitions are composed over the lines of each block for both start states, then over the blocks of each file to
resolve each block's actual start state without heuristics. A quote opens a quoted field only at the start of a
field; elsewhere in an unquoted field it is literal text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

from vitrine.functions import csv_text
from vitrine.functions.arrays import evaluate_once
from vitrine.functions.text import lower
from vitrine.operators.skew import join_lookup, materialize_for_broadcast
from vitrine.sources.large_files import (
    BLOCK_KEY,
    cumulative_blocks_window,
    preceding_blocks_window,
    cumulative_lines_window,
    read_blocks,
)
from vitrine.storage import stage

MAX_RECORD_BYTES = 64 * 2**20

_QUOTE_STATES = {"outside": False, "inside": True}
_RECORD_KEY = ["file", "record_no"]


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the files at ``path`` as ``(file, record_no, line_no, record, reason)``. Each file's header is record 0.

    Records end at an unquoted LF or CRLF, and empty lines are skipped. ``reason`` is null, or ``stray_quote`` if text
    follows a closing quote. A record that is unterminated or exceeds ``max_record_bytes`` is not reassembled:
    each of its lines is returned as a row with the reason ``unclosed_quote`` or ``too_long``.
    """
    lines = _assign_record_numbers(read_blocks(spark, path))
    fragments = lines.filter("starts_inside OR ends_inside")
    is_too_long = F.sum(F.octet_length("text") + 1) > max_record_bytes
    rejection_reason = F.when(F.bool_and("ends_inside"), "unclosed_quote").when(
        is_too_long, "too_long"
    )
    rejected_records = (
        fragments.groupBy(*_RECORD_KEY).agg(rejection_reason.alias("reason")).dropna()
    )
    fragments = join_lookup(
        fragments,
        materialize_for_broadcast(rejected_records),
        _RECORD_KEY,
        salt_by=["line_no"],
        how="left",
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    multi_line_records = (
        fragments.filter(F.col("reason").isNull())
        .groupBy(*_RECORD_KEY)
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
        )
    )
    text = F.col("text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    complete_records = (
        lines.filter("NOT (starts_inside OR ends_inside)")
        .select(multi_line_records.columns)
        .union(multi_line_records)
    )
    return (
        complete_records.select(*_RECORD_KEY, "line_no", record.alias("record"))
        .withColumn(
            "reason", F.when(~csv_text.is_well_formed(F.col("record")), "stray_quote")
        )
        .union(
            fragments.filter(F.col("reason").isNotNull()).select(
                *multi_line_records.columns, "reason"
            )
        )
    )


def validate_and_drop_headers(
    records: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Drop header records, raising if any is malformed or does not match ``expected_columns`` (case-insensitive)."""
    record = F.col("record")
    header_matches = F.transform(csv_text.fields(record), lower) == F.lit(
        [name.lower() for name in expected_columns]
    )
    invalid_file = F.when(F.col("reason").isNotNull() | ~header_matches, F.col("file"))
    if file := records.filter("record_no = 0").agg(F.min(invalid_file)).first()[0]:
        raise ValueError(
            f"the header of {file} does not name the columns {', '.join(expected_columns)}"
        )
    return records.filter("record_no > 0")


def with_values(
    records: DataFrame,
    schema: StructType,
    missing_markers: Sequence[str] = csv_text.MISSING_MARKERS,
) -> DataFrame:
    """Parse each record into a typed ``values`` struct, converting cells in ``missing_markers`` to null.

    Timestamps without a time zone are treated as UTC. A record that does not match ``schema`` gets the ``reason``
    ``too_few_fields``, ``too_many_fields`` or ``bad_value:<column>``.
    """
    n_cells, values = F.size("cells"), F.col("values")
    cells = {field.name: F.get("cells", index) for index, field in enumerate(schema)}
    typed_values = F.struct(
        *(
            _cast_cell(cells[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )
    field_count_error = F.when(n_cells < len(schema), "too_few_fields").when(
        n_cells > len(schema), "too_many_fields"
    )
    cast_errors = (
        F.when(cell.isNotNull() & values[name].isNull(), f"bad_value:{name}")
        for name, cell in cells.items()
    )
    normalized_cells = F.transform(
        csv_text.fields(F.col("record")),
        lambda field: csv_text.null_if_missing(field, missing_markers),
    )
    return (
        records.withColumn(
            "cells", evaluate_once(F.when(F.col("reason").isNull(), normalized_cells))
        )
        .withColumn("values", evaluate_once(typed_values))
        .withColumn("reason", F.coalesce("reason", field_count_error, *cast_errors))
        .drop("cells")
    )


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, ``record_no`` and the quote state flags ``starts_inside`` and ``ends_inside`` to each line."""
    text = F.make_valid_utf8("text")
    lines_window = cumulative_lines_window()
    stays_inside = ~text.contains('"') | csv_text.ends_inside_quotes(
        F.concat(F.lit('"'), text)
    )
    transitions = lines.withColumns(
        {
            "text": text,
            "outside": csv_text.ends_inside_quotes(text),
            "inside": stays_inside,
        }
    )

    def build_line_state(block_start_state: str) -> Column:
        return F.struct(
            F.lag(block_start_state, 1, _QUOTE_STATES[block_start_state])
            .over(lines_window)
            .alias("starts_inside"),
            F.col(block_start_state).alias("ends_inside"),
            F.count_if(~F.col(block_start_state) & ~F.col("text").isin("", "\r"))
            .over(lines_window)
            .alias("n_ended"),
        ).alias(f"if_{block_start_state}")

    n_lines = F.row_number().over(lines_window).alias("n_lines")
    candidate_states = _accumulate_quote_states(transitions, lines_window).select(
        *BLOCK_KEY, "text", n_lines, *map(build_line_state, _QUOTE_STATES)
    )
    lines = stage(candidate_states, "csv-lines")

    resolved_state = F.when(F.col("opens_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    last_lines = lines.groupBy(*BLOCK_KEY).agg(
        F.max(F.struct("n_lines", "if_outside", "if_inside")).alias("last")
    )
    block_summaries = last_lines.select(*BLOCK_KEY, "last.*").withColumns(
        {state: F.col(f"if_{state}.ends_inside") for state in _QUOTE_STATES}
    )
    block_starts = (
        _accumulate_quote_states(block_summaries, cumulative_blocks_window())
        .withColumn(
            "opens_inside", F.lag("outside", 1, False).over(cumulative_blocks_window())
        )
        .select(
            *BLOCK_KEY,
            "opens_inside",
            F.sum("n_lines").over(preceding_blocks_window()).alias("lines_before"),
            F.sum(resolved_state["n_ended"])
            .over(preceding_blocks_window())
            .alias("records_before"),
        )
        .fillna(0)
    )
    ends_record = ~F.col("ends_inside")
    return (
        lines.join(materialize_for_broadcast(block_starts), BLOCK_KEY)
        .withColumns(
            {
                "case": resolved_state,
                "line_no": F.col("lines_before") + F.col("n_lines"),
            }
        )
        .select("file", "line_no", "text", "records_before", "case.*")
        .filter(~(ends_record & F.col("text").isin("", "\r")))
        .withColumn(
            "record_no",
            F.col("records_before") + F.col("n_ended") - ends_record.cast("int"),
        )
    )


def _accumulate_quote_states(
    transitions: DataFrame, cumulative_window: WindowSpec
) -> DataFrame:
    """Replace each row's end states, for the start states ``outside`` and ``inside``, with cumulative end states.

    Each row preserves, toggles or sets the state, so the result is the last state set with all later toggles applied.
    """
    outside = F.col("outside")
    inside = F.col("inside")
    is_flipped = F.col("is_flipped")
    return (
        transitions.withColumn(
            "is_flipped", F.count_if(outside & ~inside).over(cumulative_window) % 2 == 1
        )
        .withColumn(
            "unflipped",
            F.last(F.when(outside == inside, outside != is_flipped), True).over(
                cumulative_window
            ),
        )
        .withColumns(
            {
                state: F.coalesce("unflipped", F.lit(starts_inside)) != is_flipped
                for state, starts_inside in _QUOTE_STATES.items()
            }
        )
    )


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, TimestampType):
        return cell.try_cast(data_type)
    return F.coalesce(
        *(
            F.concat(F.trim(cell), F.lit(suffix)).try_cast(data_type)
            for suffix in ("Z", " 00:00:00Z", "")
        )
    )
