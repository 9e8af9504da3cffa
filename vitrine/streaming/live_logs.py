"""Assemble multi-line records from a stream of lines from active logs.

A line does not indicate whether its record continues, so each log's incomplete records are buffered in keyed state
until the next header arrives, the log ends, or the log times out and its app is presumed dead. Most lines of a
high-volume log bypass that state in chunks (see ``parcels``), so its task sees a few rows for thousands of lines.

The per-key overhead of calling Python far exceeds the cost of a log's few new lines, so state is keyed by hash bucket.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitrine.functions.log_records import has_header
from vitrine.operators.logs import HOUR, parse_records
from vitrine.session import ship_package
from vitrine.sources.buckets import get_or_init_bucket_count
from vitrine.storage import make_folder
from vitrine.streaming import parcels
from vitrine.streaming.sinks import StreamJob, use_rocksdb_state_store

RECORD_SCHEMA = (
    "file_id bigint, line_no bigint, app_name string, ts timestamp, level string, module string, func string, "
    "lineno int, message string, n_lines bigint"
)
ALLOWED_LATENESS = timedelta(minutes=10)
STATE_BUCKETS = 1024

_STATE_SCHEMA = "logs string"
_UNBOUNDED_END = 2**63 - 1
_LINES_PER_FLUSH = 64
_ROWS_PER_FRAME = 10_000


class LiveLogRecords(StreamJob):
    """Appends each complete record of each active log to the ``records`` table exactly once."""

    def start(
        self,
        lines: DataFrame,
        idle_timeout: timedelta = HOUR,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
        parcel_lines: int = parcels.MIN_CHUNK_LINES,
        state_buckets: int = STATE_BUCKETS,
    ) -> list[StreamingQuery]:
        """Consume a stream of ``log_lines``, numbered from 1 per log. A trailing null ``line`` marks the end of a log.

        Lines may be duplicated or out of order. Timeouts use the watermark, the latest ``collected_at`` across all logs
        minus ``allowed_lateness``, so downtime and catching up do not count as idle time. A log that is idle for
        ``idle_timeout`` has its buffered lines flushed as is. If it resumes mid-record, the remainder becomes a record
        without a header: late lines are never dropped. If the log had already ended, the timeout evicts its state, and
        any redelivered lines are treated as new.

        ``state_buckets`` is fixed on first start. A task loads one bucket at a time, so raise it for millions of logs.
        """
        ship_package(self.spark)
        idle_timeout_ms, lateness_ms = (
            delta // timedelta(milliseconds=1)
            for delta in (idle_timeout, allowed_lateness)
        )
        if idle_timeout_ms < 1:
            raise ValueError(
                f"a log cannot count as dead after a silence of {idle_timeout}"
            )
        collected_at_ms = F.unix_millis("collected_at")
        starts_record = (F.col("line_no") == 1) | has_header(
            F.coalesce("line", F.lit(""))
        )
        n_buckets = get_or_init_bucket_count(
            self.spark, f"{self.folder}/state_buckets", state_buckets
        )
        bucket = F.pmod(F.xxhash64(*parcels.LOG_KEY), F.lit(n_buckets))
        # Lane 0 holds the bucket's state. Chunks get a nonzero salt so that they bypass that group.
        salt = F.when(F.col("parcel").isNull(), 0).otherwise(
            F.col("line_no") + F.col("n_lines")
        )
        state_output_df = (
            parcels.pack_chunks(
                lines.withColumns(
                    {"opens": starts_record, "heard_at": collected_at_ms}
                ),
                parcel_lines,
            )
            # Spark drops late rows, so one copy of a row advances the watermark and a null-timestamp copy is processed.
            .withColumn(
                "tick",
                F.explode(
                    F.array_distinct(
                        F.array(F.timestamp_millis("heard_at"), F.lit(None))
                    )
                ),
            )
            .withColumns({"lane": salt, "heard_at": F.coalesce("heard_at", F.lit(0))})
            # Group null IDs separately: pandas casts an integer column with nulls to float, losing precision.
            .withColumns({"bucket": bucket, "lacks_id": F.col("file_id").isNull()})
            .withWatermark("tick", f"{lateness_ms} milliseconds")
            .where(F.col("tick").isNull())
            .groupBy("bucket", "lacks_id", "lane")
            .applyInPandasWithState(
                partial(_update_log_state, silence_ms=idle_timeout_ms),
                from_arrow_schema(parcels.STATE_OUTPUT_SCHEMA),
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        make_folder(self.spark, f"{self.folder}/records")
        records_df = parse_records(
            parcels.unpack_chunks(state_output_df, n_buckets), has_header(F.col("text"))
        )
        with use_rocksdb_state_store(lines.sparkSession):
            return [self._append(records_df, "records")]

    def read(self) -> DataFrame:
        """Return all records known to be complete."""
        return self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.folder}/records")


class _Line(NamedTuple):
    text: str
    opens: bool


@dataclass
class LogBuffer:
    """Record assembly state for one log.

    ``held`` maps line numbers to buffered lines, and ``stored`` lists the start and exclusive end of each emitted
    range. ``heard_at`` is the time of the last activity. ``is_dead`` is set when the log is flushed on idle timeout.
    """

    stored: list[int] = field(default_factory=list)
    held: dict[int, _Line] = field(default_factory=dict)
    heard_at: int = 0
    is_dead: bool = False

    @property
    def has_ended(self) -> bool:
        return self.stored[-1:] == [_UNBOUNDED_END]

    def add(self, line_no: int, text: str | None, starts_record: bool) -> None:
        """Buffer a line unless already stored. A null ``text`` ends the log, marking ``line_no`` onward as stored."""
        if self._is_stored(line_no):
            return
        if text is None:
            self._mark(line_no, _UNBOUNDED_END)
        else:
            self.held[line_no] = _Line(text, starts_record)

    def claim(self, start: int, end: int) -> list[int]:
        """Mark a range of complete records as stored, and return the start and end of each newly stored subrange."""
        low = bisect_right(self.stored, start)
        high = bisect_left(self.stored, end)
        new_ranges = (
            [start] * (low % 2 == 0) + self.stored[low:high] + [end] * (high % 2 == 0)
        )
        self._mark(start, end)
        return new_ranges

    def release(self, give_up: bool = False) -> list[tuple[int, str, int]]:
        """Pop complete records as ``(line_no, text, n_lines)``. With ``give_up``, pop incomplete ones too."""
        self.held = {
            line_no: line
            for line_no, line in self.held.items()
            if not self._is_stored(line_no)
        }
        ranges: list[list[int]] = []
        for line_no in sorted(self.held):
            if self.held[line_no].opens or line_no - 1 not in self.held:
                ranges.append([line_no, line_no])
            ranges[-1][1] += 1
        boundaries = {
            *self.stored,
            *(start for start, _ in ranges if self.held[start].opens),
        }
        ready = [
            (start, end)
            for start, end in ranges
            if give_up or (start in boundaries and end in boundaries)
        ]
        for start, end in ready:
            self._mark(start, end)
        return [
            (
                start,
                "\n".join(self.held.pop(n).text for n in range(start, end)),
                end - start,
            )
            for start, end in ready
        ]

    def _is_stored(self, line_no: int) -> bool:
        return bisect_right(self.stored, line_no) % 2 == 1

    def _mark(self, start: int, end: int) -> None:
        low = bisect_left(self.stored, start)
        high = bisect_right(self.stored, end)
        self.stored[low:high] = [start] * (low % 2 == 0) + [end] * (high % 2 == 0)


def _update_log_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState, silence_ms: int
) -> Iterator[pd.DataFrame]:
    _, has_null_id, salt = key
    if has_null_id:
        arrivals = (pdf.assign(file_id=None) for pdf in arrivals)
    if salt:
        yield from (
            pdf.assign(text=None, granted=None)[parcels.STATE_OUTPUT_SCHEMA.names]
            for pdf in arrivals
        )
        return
    logs = _deserialize_logs(*state.get) if state.exists else {}
    watermark_ms = state.getCurrentWatermarkMs()
    output_rows: list[tuple] = []
    # For each log seen in this batch, the number of lines still buffered after its last release.
    buffered_counts: dict[tuple, int] = {}

    def emit_records(log_key: tuple) -> None:
        records = logs[log_key].release(give_up=logs[log_key].is_dead)
        output_rows.extend(
            (*log_key, start, n_lines, text, None, None)
            for start, text, n_lines in records
        )

    def flush_output(min_rows: int) -> Iterator[pd.DataFrame]:
        if len(output_rows) >= min_rows:
            yield pd.DataFrame(output_rows, columns=parcels.STATE_OUTPUT_SCHEMA.names)
            output_rows.clear()

    for pdf in arrivals:
        columns = (
            pdf[name].tolist()
            for name in ("line_no", "n_lines", "line", "opens", "heard_at")
        )
        log_keys = zip(*(pdf[name].tolist() for name in parcels.LOG_KEY))
        for log_key, line_no, n_lines, text, starts_record, collected_at_ms in zip(
            log_keys, *columns
        ):
            log = logs[log_key] = logs.get(log_key) or LogBuffer()
            log.heard_at, log.is_dead = (
                max(log.heard_at, collected_at_ms, watermark_ms),
                False,
            )
            # Emit high-volume logs incrementally. Scanning only once the buffer has doubled keeps the work linear.
            if (
                len(log.held)
                > 2 * buffered_counts.setdefault(log_key, 0) + _LINES_PER_FLUSH
            ):
                emit_records(log_key)
                buffered_counts[log_key] = len(log.held)
            if n_lines == 1:
                log.add(line_no, text, starts_record)
            elif new_ranges := log.claim(line_no, line_no + n_lines):
                output_rows.append((*log_key, line_no, n_lines, None, None, new_ranges))
        yield from flush_output(_ROWS_PER_FRAME)

    for log_key, log in list(logs.items()):
        if log_key in buffered_counts:
            emit_records(log_key)
        elif not log.is_dead and log.heard_at + silence_ms < watermark_ms:
            # If a log was seen before any event time was known, start its idle timer once there is a watermark.
            log.is_dead, log.heard_at = log.heard_at > 0, watermark_ms
            emit_records(log_key)
            if log.is_dead and log.has_ended:
                del logs[log_key]
        yield from flush_output(_ROWS_PER_FRAME)
    yield from flush_output(1)

    if not logs:
        state.remove()
        return
    state.update((_serialize_logs(logs),))
    if last_seen_times := [log.heard_at for log in logs.values() if not log.is_dead]:
        state.setTimeoutTimestamp(min(last_seen_times) + silence_ms)


def _serialize_logs(logs: dict[tuple, LogBuffer]) -> str:
    entries = [
        (key, log.stored, list(log.held.items()), log.heard_at, log.is_dead)
        for key, log in logs.items()
    ]
    return json.dumps(entries, ensure_ascii=False, separators=(",", ":"))


def _deserialize_logs(state_json: str) -> dict[tuple, LogBuffer]:
    return {
        tuple(key): LogBuffer(
            stored,
            {line_no: _Line(*line) for line_no, line in buffered},
            last_seen_ms,
            is_dead,
        )
        for key, stored, buffered, last_seen_ms, is_dead in json.loads(state_json)
    }
