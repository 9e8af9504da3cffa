"""Read process output (one text file of any size per process) as numbered lines tagged with their log record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.arrays import evaluate_once
from vitrine.functions.log_records import has_header, parse_record_fields
from vitrine.functions.text import strip
from vitrine.operators.skew import materialize_for_broadcast
from vitrine.sources.large_files import (
    BLOCK_KEY,
    cumulative_blocks_window,
    preceding_blocks_window,
    cumulative_lines_window,
    read_blocks,
)
from vitrine.storage import stage

_BYTE_ORDER_MARK = "\ufeff"
_BOM_BYTES = len(_BYTE_ORDER_MARK.encode())


def read_output(
    spark: SparkSession, path: str, source: Column | str = "file"
) -> DataFrame:
    """Read the lines of the UTF-8 files at ``path``. Lines end at LF, CRLF or CR; a trailing terminator adds no line.

    ========================  =======================================================================================
    ``source``                the ``file`` path, or a column derived from it
    ``line``                  the line without leading or trailing whitespace
    ``line_no``               1-based line number within the file
    ``byte_offset``           offset of the unstripped line, so that a viewer can seek to it
    ``record_no``             1-based record number; a record starts at the first line and at every header
    ``ts``, ``level``         forward-filled from the record's header, at any distance; null before the first header
    ========================  =======================================================================================

    Only the text between two line feeds has to fit in a row.
    """
    lines = stage(_number_lines_in_blocks(read_blocks(spark, path)), "output-lines")
    line_no = F.col("lines_before") + F.col("n_lines")
    record_no = F.col("records_before") + F.col("n_headers")
    # A first line that starts with a byte-order mark (BOM) is not treated as a header.
    header = F.when(
        ~F.col("has_mark") | (record_no > 1), F.coalesce("header", "header_before")
    )
    bom = F.when(F.col("has_mark") & (line_no == 1), _BYTE_ORDER_MARK)
    bom_bytes = F.when(F.col("has_mark") & (line_no > 1), _BOM_BYTES).otherwise(0)
    blocks = _compute_block_offsets(lines).withColumn("source", F.struct(source))
    return lines.join(materialize_for_broadcast(blocks), BLOCK_KEY).select(
        "source.*",
        line_no.alias("line_no"),
        (F.col("bytes_before") + bom_bytes + F.col("n_bytes") - F.col("size")).alias(
            "byte_offset"
        ),
        strip(F.concat_ws("", bom, F.make_valid_utf8("line"))).alias("line"),
        record_no.alias("record_no"),
        *(header[name].alias(name) for name in ("ts", "level")),
    )


def _number_lines_in_blocks(texts: DataFrame) -> DataFrame:
    """Return each ``line`` and its ``size``, with per-block running line/byte/header counts and the last ``header``."""
    text, line = F.col("text"), F.col("line")
    parts = F.when(
        text.contains("\r"), F.split(F.regexp_replace(text, r"\r\z", ""), "\r")
    ).otherwise(F.array(text))
    crlf_after = F.when(
        text.endswith("\r"), F.regexp_count(text, F.lit("\r")) - 1
    ).otherwise(-1)
    fields = parse_record_fields(line)
    header = F.when(
        has_header(line),
        F.struct(*(fields[name].alias(name) for name in ("ts", "level"))),
    )
    size = F.octet_length(line) + 1 + (F.col("nth") == F.col("crlf_after")).cast("int")
    running_aggs = {
        "n_lines": F.count("*"),
        "n_bytes": F.sum("size"),
        "n_headers": F.count("own"),
        "header": F.last("own", True),
    }
    return (
        texts.select("*", crlf_after.alias("crlf_after"))
        .select(
            *BLOCK_KEY,
            "file_size",
            "at",
            "crlf_after",
            F.posexplode(parts).alias("nth", "line"),
        )
        .withColumns({"at": F.struct("at", "nth"), "size": size})
        .withColumn("own", evaluate_once(header))
        .withColumns(
            {
                name: agg.over(cumulative_lines_window())
                for name, agg in running_aggs.items()
            }
        )
        .select(*BLOCK_KEY, "file_size", "line", "size", *running_aggs)
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    block_totals = lines.groupBy(*BLOCK_KEY, "file_size").agg(
        *(F.max(name).alias(name) for name in ("n_lines", "n_bytes", "n_headers")),
        F.max_by("header", "n_lines").alias("header"),
        (F.min("n_headers") == 0).cast("int").alias("n_headless"),
    )
    offsets = {
        name: F.coalesce(F.sum(f"n_{name}").over(preceding_blocks_window()), F.lit(0))
        for name in ("lines", "bytes", "headers")
    }
    # The reader strips the BOM, so infer it from the file size. The last line may have no trailing line feed.
    unread_bytes = F.col("file_size") - F.sum("n_bytes").over(
        Window.partitionBy("file")
    )
    return block_totals.select(
        *BLOCK_KEY,
        offsets["lines"].alias("lines_before"),
        offsets["bytes"].alias("bytes_before"),
        (
            offsets["headers"] + F.first("n_headless").over(cumulative_blocks_window())
        ).alias("records_before"),
        F.last("header", True).over(preceding_blocks_window()).alias("header_before"),
        (
            unread_bytes.isin(_BOM_BYTES - 1, _BOM_BYTES)
            & ~F.col("file").endswith(".gz")
        ).alias("has_mark"),
    )
