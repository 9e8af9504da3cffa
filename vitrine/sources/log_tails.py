"""Incrementally read log files as they grow and rotate, fetching only the new bytes.

Each log has a cursor: the number of bytes and lines consumed, plus the last few bytes as a fingerprint. A poll joins
the directory listing to the cursors, divides the unread bytes into splits across all tasks, and assigns line numbers
with a prefix sum over one row per split. Its cost therefore scales with the data written since the previous poll, even
if a single app wrote all of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from vitrine import storage
from vitrine.functions import text
from vitrine.operators.skew import materialize_for_broadcast, get_shuffle_partitions
from vitrine.sources.tables import append_files, write_table
from vitrine.sources.text_files import list_files, open_location

SPLIT_BYTES = 8 * 2**20
CURSOR_SCHEMA = "file_id bigint, app_name string, path string, n_bytes bigint, n_lines bigint, seam binary, is_done boolean"

_LOG_PATH_PATTERN = r"(?s)\A(.*/([^/]*)\.log)(?:\.[^/]*(?<!\.gz))?\z"
# A CR only counts as a line terminator once the next byte is known not to be LF.
_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_SEAM_BYTES, _SEEK_BYTES = 256, 2**14
_PROBE_SCHEMA = pa.schema({"continues": pa.bool_(), "ending": pa.binary()})
_SPLIT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("file_id", "start", "end"), pa.int64()),
        "seam": pa.binary(),
        "content": pa.binary(),
    }
)


def poll_logs(
    spark: SparkSession, log_folder: str, folder: str, split_bytes: int = SPLIT_BYTES
) -> None:
    """Append new lines from the logs under ``log_folder`` to ``lines`` in ``folder``, and advance their ``cursors``.

    Cursors are checkpointed twice: after new logs are assigned ids, and after the lines are written. If a poll fails,
    its lines are replayed with the same ids and line numbers, even if the file has since been rotated.
    """
    if split_bytes < 1:
        raise ValueError(f"a split has at least one byte, not {split_bytes}")
    location = storage.qualify_path(spark, log_folder)
    cursor_dir = f"{folder}/cursors"
    version = storage.get_max_numeric_suffix(spark, f"{cursor_dir}/saved-*")

    def save_cursors(cursors: DataFrame, new_version: int) -> DataFrame:
        saved_cursors = write_table(cursors, cursor_dir, f"turn-{new_version % 2}")
        storage.write_bytes(spark, f"{cursor_dir}/saved-{new_version}", b"")
        return saved_cursors

    with storage.scratch_scope(spark):
        cursors = spark.read.schema(CURSOR_SCHEMA).parquet(
            *([f"{cursor_dir}/turn-{version % 2}"] if version else [])
        )
        logs = save_cursors(
            _list_logs_with_cursors(cursors, location, version), version + 1
        )
        lines, updated_cursors = _new_lines(logs, location, split_bytes)
        append_files(
            lines.withColumn("collected_at", F.current_timestamp()), f"{folder}/lines"
        )
        save_cursors(updated_cursors.select(cursors.columns), version + 2)


def read_complete_lines(
    source: pa.NativeFile, start: int, end: int, size: int, has_ended: bool
) -> tuple[int, bytes]:
    """Return the offset and content of the complete lines starting in ``[start, end)`` of a ``size``-byte file.

    An unterminated last line is treated as incomplete unless ``has_ended`` is true.
    """
    start_offset = start and _find_line_start(source, start, end)
    if start_offset is None or start_offset == end:
        return start, b""
    end_offset = _find_line_start(source, end, size)
    content = source.read_at((end_offset or size) - start_offset, start_offset)
    if end_offset is None and not has_ended:
        content = content[: max(content.rfind(b"\n"), content.rfind(b"\r", 0, -1)) + 1]
    return start_offset, content


def _list_logs_with_cursors(
    cursors: DataFrame, location: str, version: int
) -> DataFrame:
    """List each log file with its cursor, plus unfinished cursors whose files are missing (with a null ``path``).

    A file renamed during a listing can be missed under both names, and would then be re-read from the beginning.
    To avoid this, a log whose file appears to be missing is checked against a second listing.
    """
    spark = cursors.sparkSession
    active_cursors = cursors.where(~F.col("is_done"))
    logs = _with_cursors(list_files(spark, location), cursors, location, version)
    recheck_paths = active_cursors.join(logs, "file_id", "left_anti").select(
        _live_path().alias("doubted")
    )
    if recheck_paths.isEmpty():
        return logs
    path_matches = _live_path() == F.col("doubted")
    relisted = list_files(spark, location).join(
        recheck_paths, path_matches, "left_semi"
    )
    logs = logs.join(recheck_paths, path_matches, "left_anti").union(
        _with_cursors(relisted, cursors, location, version)
    )
    orphaned_cursors = active_cursors.join(logs, "file_id", "left_anti").drop("path")
    return logs.unionByName(
        orphaned_cursors.withColumn("has_ended", F.lit(True)), allowMissingColumns=True
    )


def _live_path() -> Column:
    return F.regexp_extract("path", _LOG_PATH_PATTERN, 1)


def _with_cursors(
    files: DataFrame, cursors: DataFrame, location: str, version: int
) -> DataFrame:
    """Filter ``files`` to log files and attach a cursor to each.

    Rotation renames or copies the live file, so the live cursor is reassigned to the log's oldest new file that matches
    the cursor's fingerprint at its offset, falling back to the live file. All other files get a new cursor.
    """
    path, live_path = F.col("path"), _live_path()
    log_columns = {
        "app_name": F.regexp_extract("path", _LOG_PATH_PATTERN, 2),
        "has_ended": path != live_path,
    }
    candidates = (
        files.where(live_path != "")
        .join(cursors.select("path", path.alias("known_as")), "path", "left")
        .withColumns({**log_columns, "known_as": F.coalesce("known_as", live_path)})
        .join(
            cursors.drop("app_name").withColumnRenamed("path", "known_as"),
            "known_as",
            "left",
        )
        .repartition(get_shuffle_partitions(files.sparkSession), "path", "known_as")
    )
    schema = StructType([*candidates.schema, *from_arrow_schema(_PROBE_SCHEMA)])
    rank_window = Window.partitionBy("known_as").orderBy(
        F.desc("continues"), F.desc("has_ended"), "modified_at", "path"
    )
    defaults = {
        "file_id": F.xxhash64("path", F.lit(version)),
        "n_bytes": 0,
        "n_lines": 0,
        "seam": b"",
        "is_done": False,
    }
    return storage.stage(
        candidates.mapInArrow(partial(_probe, location=location), schema)
        .withColumn(
            "inherits", F.col("continues") & (F.row_number().over(rank_window) == 1)
        )
        .withColumns(
            {
                name: F.when(F.col("inherits"), F.col(name)).otherwise(value)
                for name, value in defaults.items()
            }
        )
        .select(*cursors.columns, "size", "ending", "has_ended"),
        "log-cursors",
    )


def _new_lines(
    logs: DataFrame, location: str, split_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the unread lines, with a null line as EOF marker for each log that just ended, and the updated cursors."""
    split_starts = F.explode(
        F.sequence("n_bytes", F.col("size") - 1, F.lit(split_bytes))
    ).alias("start")
    pending_logs = logs.where(~F.col("is_done") & (F.col("size") > F.col("n_bytes")))
    splits = pending_logs.select(
        "file_id", "path", "size", "ending", "has_ended", split_starts
    )
    exploded_lines = F.posexplode_outer(
        text.split_lines(F.make_valid_utf8(F.col("content").cast("string")))
    ).alias("nth", "line")
    lines = storage.stage(
        splits.repartition(
            get_shuffle_partitions(logs.sparkSession), "file_id", "start"
        )
        .mapInArrow(
            partial(_read_splits, location=location, split_bytes=split_bytes),
            from_arrow_schema(_SPLIT_SCHEMA),
        )
        .select("file_id", "start", "end", "seam", exploded_lines),
        "new-lines",
    )

    file_window = Window.partitionBy("file_id")
    split_stats = storage.stage(
        lines.groupBy("file_id", "start", "end", "seam")
        .count()
        .withColumn("is_steady", F.bool_and(F.col("end").isNotNull()).over(file_window))
        .withColumn("n_so_far", F.sum("count").over(file_window.orderBy("start")))
        .where("is_steady")
        .join(pending_logs.select("file_id", "app_name", "n_lines"), "file_id")
        .withColumn("n_lines", F.col("n_lines") + F.col("n_so_far")),
        "log-pieces",
    )
    offset_cols = ("n_bytes", "n_lines", "seam")
    new_offsets = (
        split_stats.withColumnRenamed("end", "n_bytes")
        .groupBy("file_id")
        .agg(F.max(F.struct(*offset_cols)).alias("new"))
    )
    updated_cursors = (
        logs.join(materialize_for_broadcast(new_offsets), "file_id", "left")
        .withColumns({name: F.coalesce(f"new.{name}", name) for name in offset_cols})
        .withColumn(
            "is_read",
            F.col("has_ended")
            & (F.col("path").isNull() | (F.col("n_bytes") == F.col("size"))),
        )
    )
    line_offsets = split_stats.select(
        "file_id",
        "start",
        "app_name",
        (F.col("n_lines") - F.col("count")).alias("n_before"),
    )
    numbered_lines = lines.join(line_offsets, ["file_id", "start"]).select(
        "file_id",
        "app_name",
        (F.col("n_before") + F.col("nth") + 1).alias("line_no"),
        "line",
    )
    eof_markers = updated_cursors.where("is_read AND NOT is_done").select(
        "file_id", "app_name", F.col("n_lines") + 1, F.lit(None)
    )
    return numbered_lines.union(eof_markers), updated_cursors.withColumn(
        "is_done", F.col("is_done") | F.col("is_read")
    )


def _probe(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    """Add ``continues`` (whether the file matches its cursor) and ``ending`` (a fingerprint for readers to verify)."""
    file_system, _ = open_location(location)

    def probe_file(log: dict) -> tuple[bool, bytes | None]:
        has_cursor = log["file_id"] is not None
        if log["is_done"]:
            return True, None
        with _open_listed_file(file_system, log) as source:
            # A file rotated after the listing keeps its cursor; the next poll reconciles it.
            if source is None:
                return has_cursor, None
            matches_cursor = (
                has_cursor
                and log["n_bytes"] <= log["size"]
                and _read_tail_fingerprint(source, log["n_bytes"]) == log["seam"]
            )
            return matches_cursor, _read_tail_fingerprint(source, log["size"])

    for batch in batches:
        results = pa.array(map(probe_file, batch.to_pylist()), pa.struct(_PROBE_SCHEMA))
        yield pa.record_batch(
            [*batch.columns, *results.flatten()],
            [*batch.schema.names, *_PROBE_SCHEMA.names],
        )


def _read_splits(
    batches: Iterator[pa.RecordBatch], location: str, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each split's complete lines, if any. A split whose file no longer matches the listing has a null ``end``."""
    file_system, _ = open_location(location)
    for split in (row for batch in batches for row in batch.to_pylist()):
        start, size = split["start"], split["size"]
        with _open_listed_file(file_system, split) as source:
            if (
                source is None
                or _read_tail_fingerprint(source, size) != split["ending"]
            ):
                yield pa.RecordBatch.from_pylist([split], _SPLIT_SCHEMA)
                continue
            offset, content = read_complete_lines(
                source, start, min(start + split_bytes, size), size, split["has_ended"]
            )
            if content:
                end = offset + len(content)
                output_row = split | {
                    "end": end,
                    "seam": _read_tail_fingerprint(source, end),
                    "content": content,
                }
                yield pa.RecordBatch.from_pylist([output_row], _SPLIT_SCHEMA)


@contextmanager
def _open_listed_file(
    file_system: fs.FileSystem, listed: dict
) -> Iterator[pa.NativeFile | None]:
    """Open the ``listed`` file, or yield None if it is missing or has been truncated."""
    try:
        source = file_system.open_input_file(listed["path"])
    except FileNotFoundError:
        yield None
        return
    with source:
        yield source if source.size() >= listed["size"] else None


def _find_line_start(source: pa.NativeFile, at: int, limit: int) -> int | None:
    """Return the first offset >= ``at`` that follows a line terminator, reading only the bytes before ``limit``."""
    for offset in range(at - 1, limit, _SEEK_BYTES):
        if match := _LINE_END.search(
            source.read_at(min(_SEEK_BYTES + 1, limit - offset), offset)
        ):
            return offset + match.end()
    return None


def _read_tail_fingerprint(source: pa.NativeFile, end: int) -> bytes:
    return source.read_at(min(end, _SEAM_BYTES), max(end - _SEAM_BYTES, 0))
