"""Helpers for arbitrarily large text files in which parsing a line depends on the preceding lines.

Spark reads an uncompressed file in splits, and a task cannot see earlier splits. Cumulative state is therefore
computed in two steps: within each block of lines independently, then over one summary row per block, ordered by
the splits' byte offsets. No window partition holds more than one block of lines or one file's block summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_KEY = ["file", "block"]

_BLOCK_BITS = 16


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as one ``text`` row per LF-delimited line, with ``file`` and ``file_size``.

    Sorting by ``block`` and ``at`` gives the line order within a file. Carriage returns are preserved and the
    byte-order mark is stripped. Block boundaries depend on how the scan is split, so stage the result before reusing
    it. A compressed file is read by a single task but is still divided into blocks.
    """
    metadata = F.col("_metadata")
    lines = spark.read.text(path, lineSep="\n").select(
        metadata["file_path"].alias("file"),
        metadata["file_size"].alias("file_size"),
        metadata["file_block_start"].alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("text"),
    )
    return lines.withColumn(
        "block", F.struct("split", F.shiftright("at", _BLOCK_BITS).alias("part"))
    ).drop("split")


def cumulative_lines_window() -> WindowSpec:
    """Return an ordered window over a block's lines. Aggregates run up to and including the current line."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("at")


def cumulative_blocks_window() -> WindowSpec:
    """Return an ordered window over a file's blocks. Aggregates run up to and including the current block."""
    return Window.partitionBy("file").orderBy("block")


def preceding_blocks_window() -> WindowSpec:
    """Return a window over the blocks of a file that precede the current block."""
    return cumulative_blocks_window().rowsBetween(Window.unboundedPreceding, -1)
