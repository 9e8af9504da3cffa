"""Reduce skew by packing most lines of a high-volume log into chunks that bypass its stateful task.

In a contiguous run of lines, the records between the first and last header are complete regardless of what else
arrives. The task that reads a long run serializes them into a chunk (``parcel``), which is shuffled separately. The
stateful task receives only a metadata row with the chunk's line range, and returns the subranges it has not already
stored (``granted``). Any task can then join the chunk to those ranges.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

LOG_KEY = ("file_id", "app_name")
# Shorter runs are not worth the overhead of packing.
MIN_CHUNK_LINES = 256

_RANGE_FIELDS = {
    "file_id": pa.int64(),
    "app_name": pa.string(),
    "line_no": pa.int64(),
    "n_lines": pa.int64(),
}
_LINE_FIELDS = {"line": pa.string(), "opens": pa.bool_()}
_PACKED_SCHEMA = pa.schema(
    {**_RANGE_FIELDS, **_LINE_FIELDS, "heard_at": pa.int64(), "parcel": pa.binary()}
)
_RECORD_SCHEMA = pa.schema({**_RANGE_FIELDS, "text": pa.string()})
# Each row sets one of the last three fields: record text, a chunk, or the start and end of a chunk's granted ranges.
STATE_OUTPUT_SCHEMA = pa.schema(
    [*_RECORD_SCHEMA, ("parcel", pa.binary()), ("granted", pa.list_(pa.int64()))]
)

_BLOCK_BITS = 12
_COMPRESSION_OPTIONS = {"compression": "zstd", "use_threads": False}


def pack_chunks(lines: DataFrame, parcel_lines: int = MIN_CHUNK_LINES) -> DataFrame:
    """Replace each run of complete records with at least ``parcel_lines`` lines by a metadata row and a chunk row.

    ``lines`` must include ``opens`` (whether the line starts a record) and ``heard_at`` (its collection time).
    Unchunked lines get ``n_lines`` 1. There is no shuffle, so only lines close together in the input share a chunk.
    """
    if parcel_lines < 2:
        raise ValueError(f"a parcel has at least two lines, not {parcel_lines}")
    schema = from_arrow_schema(_PACKED_SCHEMA)
    unchunked_df = lines.withColumns({"n_lines": F.lit(1), "parcel": F.lit(None)})
    typed_df = unchunked_df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )
    return typed_df.mapInArrow(
        partial(map, partial(wrap_batch, parcel_lines=parcel_lines)), schema
    )


def unpack_chunks(cleared: DataFrame, n_buckets: int) -> DataFrame:
    """Return the assembled records in ``STATE_OUTPUT_SCHEMA`` rows, plus the records in each chunk's granted ranges.

    This is stateless. Assembled records need no join, so they pass through in ``n_buckets`` groups, not one per log.
    """
    is_chunked = F.col("text").isNull()
    bucket = F.pmod(F.xxhash64(*LOG_KEY, "line_no"), F.lit(n_buckets))
    group_keys = {f"_{name}": F.when(is_chunked, F.col(name)) for name in LOG_KEY}
    group_keys["_block"] = F.when(
        is_chunked, F.shiftright("line_no", _BLOCK_BITS)
    ).otherwise(-1 - bucket)
    blocks = cleared.withColumns(group_keys).groupBy(*group_keys)
    return blocks.applyInArrow(unwrap_block, from_arrow_schema(_RECORD_SCHEMA))


def wrap_batch(lines: pa.RecordBatch, parcel_lines: int) -> pa.RecordBatch:
    """Pack one Arrow batch for ``pack_chunks``, deduplicating lines by keeping the latest ``heard_at``."""
    lines = lines.sort_by(
        [
            *((name, "ascending") for name in (*LOG_KEY, "line_no")),
            ("heard_at", "descending"),
        ]
    )
    key_codes = [
        lines[name].dictionary_encode("encode").indices.to_numpy() for name in LOG_KEY
    ]
    starts_log = np.diff(key_codes, prepend=-1).any(axis=0)
    is_eof = lines["line"].is_null().to_numpy(zero_copy_only=False)
    line_no_diff = np.diff(lines["line_no"].to_numpy(), prepend=0)
    starts_run = starts_log | (line_no_diff > 1) | is_eof | np.roll(is_eof, 1)
    is_distinct = starts_run | (line_no_diff > 0)
    lines, run_ids = lines.filter(is_distinct), np.cumsum(starts_run)[is_distinct]

    headers = np.flatnonzero(lines["opens"].to_numpy(zero_copy_only=False))
    starts = headers[np.diff(run_ids[headers], prepend=-1) != 0]
    ends = headers[np.diff(run_ids[headers], append=-1) != 0]
    is_long = ends - starts >= parcel_lines
    is_unchunked = np.ones(len(lines), dtype=bool)
    chunk_rows = []
    for start, end in zip(starts[is_long], ends[is_long]):
        chunk, is_unchunked[start:end] = lines[start:end], False
        key = chunk.select(list(_RANGE_FIELDS))[:1].to_pylist()[0] | {
            "n_lines": len(chunk)
        }
        chunk_rows += [
            key | {"heard_at": pc.max(chunk["heard_at"]).as_py()},
            key | {"parcel": _serialize_chunk(chunk)},
        ]
    return pa.concat_batches(
        [
            lines.filter(is_unchunked),
            pa.RecordBatch.from_pylist(chunk_rows, lines.schema),
        ]
    )


def unwrap_block(cleared: pa.Table) -> pa.Table:
    """Unpack one block for ``unpack_chunks``, joining chunks to granted ranges on ``line_no`` and ``n_lines``."""

    def select_non_null(column: str) -> pa.Table:
        return cleared.select([*_RANGE_FIELDS, column]).filter(
            cleared[column].is_valid()
        )

    if not cleared["text"].null_count:
        return cleared.select(_RECORD_SCHEMA.names)
    chunks = {
        (row["line_no"], row["n_lines"]): row["parcel"]
        for row in select_non_null("parcel").to_pylist()
    }
    unpacked = (
        _extract_chunk_records(chunks[row["line_no"], row["n_lines"]], row)
        for row in select_non_null("granted").to_pylist()
    )
    return pa.concat_tables([select_non_null("text").cast(_RECORD_SCHEMA), *unpacked])


def _serialize_chunk(lines: pa.RecordBatch) -> bytes:
    payload = lines.select(list(_LINE_FIELDS))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, payload.schema, options=pa.ipc.IpcWriteOptions(**_COMPRESSION_OPTIONS)
    ) as writer:
        writer.write(payload)
    return sink.getvalue().to_pybytes()


def _extract_chunk_records(chunk: bytes, metadata: dict) -> pa.Table:
    line_nos = metadata["line_no"] + np.arange(metadata["n_lines"])
    is_granted = np.searchsorted(metadata["granted"], line_nos, side="right") % 2 == 1
    lines = pa.ipc.open_stream(chunk).read_next_batch().filter(is_granted)
    line_nos = line_nos[is_granted]
    follows_gap = np.diff(line_nos, prepend=line_nos[0]) != 1
    starts = np.flatnonzero(lines["opens"].to_numpy(zero_copy_only=False) | follows_gap)
    offsets = np.append(starts, len(lines))
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines["line"].cast(pa.string())), "\n"
    )
    key_columns = ([metadata[name]] * len(starts) for name in LOG_KEY)
    return pa.table(
        [*key_columns, line_nos[starts], np.diff(offsets), texts], schema=_RECORD_SCHEMA
    )
