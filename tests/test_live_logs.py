"""Tests for streaming logs that are still being written. All log lines are synthetic."""

from datetime import timedelta

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_df, collect_tuples, parse_utc
from tests.test_logs import make_log_file, make_log_record
from vitrine.operators.logs import parse_files
from vitrine.streaming import parcels
from vitrine.streaming.live_logs import LiveLogRecords, LogBuffer

NOON = parse_utc("2024-03-01 12:00")


def make_header_line(message):
    return make_log_record(message=message).removesuffix("\n")


def make_line_rows(file_id, first_line_no, texts, hours=0):
    collected_at = None if hours is None else NOON + timedelta(hours=hours)
    return [
        {
            "file_id": file_id,
            "app_name": "app",
            "line_no": line_no,
            "line": text,
            "collected_at": collected_at,
        }
        for line_no, text in enumerate(texts, first_line_no)
    ]


@settings(max_examples=300, derandomize=True, database=None)
@given(st.lists(st.integers(1, 4), max_size=8), st.randoms(use_true_random=False))
def test_emits_complete_records_once_despite_duplicate_and_out_of_order_lines(
    record_sizes, rng
):
    lines, expected = [], []
    for size in record_sizes:
        line_numbers = range(len(lines) + 1, len(lines) + 1 + size)
        expected.append((line_numbers[0], "\n".join(map(str, line_numbers)), size))
        lines += [
            (line_no, str(line_no), line_no == line_numbers[0])
            for line_no in line_numbers
        ]
    incoming_lines = [*lines, (len(lines) + 1, None, False)] * 2
    rng.shuffle(incoming_lines)
    buffer, emitted = LogBuffer(), []
    for line in incoming_lines:
        buffer.add(*line)
        emitted += buffer.release() if rng.random() < 0.5 else []
    assert sorted(emitted + buffer.release()) == expected
    assert buffer.has_ended and not buffer.held and len(buffer.stored) == 2


@settings(max_examples=300, derandomize=True, database=None, deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=14),
    st.randoms(use_true_random=False),
)
def test_deduplicates_records_across_overlapping_chunks_and_single_lines(
    record_sizes, rng
):
    lines, expected = [], []
    for size in record_sizes:
        line_numbers = range(len(lines) + 1, len(lines) + 1 + size)
        expected.append((line_numbers[0], "\n".join(map(str, line_numbers)), size))
        lines += [
            {
                "line_no": line_no,
                "line": str(line_no),
                "opens": line_no == line_numbers[0],
            }
            for line_no in line_numbers
        ]
    lines.append({"line_no": len(lines) + 1, "line": None, "opens": False})
    common_fields = {"file_id": 1, "app_name": "app", "n_lines": 1, "heard_at": 0}
    source = pa.RecordBatch.from_pylist([line | common_fields for line in lines])
    source = source.append_column("parcel", pa.nulls(len(source), pa.binary()))
    boundaries = [0, *sorted(rng.randint(0, len(lines)) for _ in range(3)), len(lines)]
    batches = [
        [*range(start, end), *range(rng.randint(0, end), end)]
        for start, end in zip(boundaries, boundaries[1:])
    ]

    buffer, emitted = LogBuffer(), []
    for batch in rng.sample(batches, len(batches)):
        state_output_rows = []
        for row in parcels.wrap_batch(
            source.take(pa.array(batch, pa.int64())), parcel_lines=2
        ).to_pylist():
            if row["n_lines"] == 1:
                buffer.add(row["line_no"], row["line"], row["opens"])
            elif row["parcel"]:
                state_output_rows.append(row)
            elif granted := buffer.claim(
                row["line_no"], row["line_no"] + row["n_lines"]
            ):
                state_output_rows.append(row | {"granted": granted})
        unpacked_records = parcels.unwrap_block(
            pa.Table.from_pylist(state_output_rows, parcels.STATE_OUTPUT_SCHEMA)
        ).to_pylist()
        emitted += buffer.release() + [
            (row["line_no"], row["text"], row["n_lines"]) for row in unpacked_records
        ]
    assert sorted(emitted) == expected and not buffer.held and len(buffer.stored) == 2


def test_chunking_limits_hot_key_rows_without_data_loss_or_duplicates(
    spark, deliver, folder
):
    large_log = [
        make_header_line(f"é {n}") if n % 7 < 4 else "" if n % 7 == 5 else f"  at {n}"
        for n in range(60_000)
    ]
    logs = {1: large_log, 2: large_log[:1000], 3: large_log[4:9]}
    job = LiveLogRecords(spark, folder, True)
    interleaved = sorted(
        make_line_rows(1, 1, large_log[:40_003]) + make_line_rows(2, 1, logs[2]),
        key=lambda line: line["line_no"],
    )
    (query,) = deliver(job, "log_lines", interleaved)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    overlapping_rows = make_line_rows(
        1, 30_000, [*large_log[29_999:], None]
    ) + make_line_rows(1, 55_000, large_log[54_999:], hours=None)
    deliver(
        job,
        "log_lines",
        overlapping_rows
        + make_line_rows(2, 1, [*logs[2], None])
        + make_line_rows(3, 1, [*logs[3], None]),
    )

    expected_df = parse_files(
        make_df(
            spark,
            "log_files",
            [make_log_file(n, "\n".join(texts), "\n") for n, texts in logs.items()],
        )
    )
    assert collect_tuples(job.read()) == collect_tuples(
        expected_df.drop("modified_at").withColumn(
            "n", F.size(F.split("message", "\n"))
        )
    )
    flagged_df = make_df(spark, "log_lines", interleaved).selectExpr(
        "*", "line LIKE '[%' AS opens", "0 AS heard_at"
    )
    assert (
        parcels.pack_chunks(flagged_df).filter("parcel IS NULL").count()
        < len(interleaved) / 400
    )


def test_records_spanning_micro_batches_and_restarts_match_batch_parsing(
    spark, deliver, folder
):
    logs = {
        1: [
            "no header",
            "",
            make_header_line("a"),
            "Traceback",
            "",
            "  é",
            make_header_line("a"),
            make_header_line("last"),
            "",
        ],
        2: [make_header_line("b"), "[not] a header", "[soon] [ODD] {x.py:f:1} - c"],
    }
    job = LiveLogRecords(spark, folder, True)
    deliver(
        job,
        "log_lines",
        make_line_rows(1, 1, logs[1][:4])
        + make_line_rows(2, 1, logs[2][:1], hours=None),
        crash=True,
    )
    assert collect_tuples(job.read(), "file_id", "message") == [(1, "no header\n")]
    deliver(
        job,
        "log_lines",
        make_line_rows(2, 3, logs[2][2:]) + make_line_rows(1, 2, logs[1][1:8]),
        crash=True,
    )
    assert collect_tuples(job.read(), "file_id", "line_no", "n_lines") == [
        (1, 1, 2),
        (1, 3, 4),
        (1, 7, 1),
    ]
    deliver(
        job,
        "log_lines",
        make_line_rows(1, 9, ["", None])
        + make_line_rows(2, 2, [*logs[2][1:], None])
        + make_line_rows(3, 1, [None]),
    )

    expected_df = parse_files(
        make_df(
            spark,
            "log_files",
            [make_log_file(n, "\n".join(texts), "\n") for n, texts in logs.items()],
        )
    )
    assert collect_tuples(job.read()) == collect_tuples(
        expected_df.drop("modified_at").withColumn(
            "n", F.size(F.split("message", "\n"))
        )
    )


def test_idle_timeout_flushes_last_record_without_dropping_late_lines(
    spark, deliver, folder
):
    job = LiveLogRecords(spark, folder, True)
    first_batch = (
        make_line_rows(1, 1, [make_header_line("dying"), "words"])
        + make_line_rows(2, 1, [make_header_line("slow")])
        + make_line_rows(3, 1, ["done", None])
    )
    deliver(job, "log_lines", first_batch)
    (query,) = deliver(job, "log_lines", make_line_rows(2, 2, ["but alive"], hours=2))
    assert collect_tuples(job.read(), "file_id", "message") == [
        (1, "dying\nwords"),
        (3, "done"),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2

    deliver(
        job,
        "log_lines",
        make_line_rows(1, 2, ["words", "after all", None], hours=-5)
        + make_line_rows(2, 3, [None], hours=2),
    )
    assert collect_tuples(
        job.read().filter("file_id < 3"), "file_id", "line_no", "level", "message"
    ) == [
        (1, 1, "INFO", "dying\nwords"),
        (1, 3, None, "after all"),
        (2, 1, "INFO", "slow\nbut alive"),
    ]


def test_state_row_count_is_bounded_for_many_logs(spark, deliver, folder):
    job = LiveLogRecords(spark, folder, True)
    file_ids = range(5000)
    (query,) = deliver(
        job,
        "log_lines",
        [
            line
            for n in file_ids
            for line in make_line_rows(n, 1, [make_header_line(f"log {n}"), None])
        ],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 1024
    assert collect_tuples(job.read(), "file_id", "message") == [
        (n, f"log {n}") for n in file_ids
    ]


def test_logs_in_same_state_bucket_keep_separate_ids_and_timeouts(
    spark, deliver, folder
):
    job = LiveLogRecords(spark, folder, True)
    large_id = 2**60 + 1
    single_bucket_args = (
        timedelta(hours=1),
        timedelta(minutes=10),
        parcels.MIN_CHUNK_LINES,
        1,
    )
    first_batch = (
        make_line_rows(None, 1, [make_header_line("no id")])
        + make_line_rows(large_id, 1, [make_header_line("dying")])
        + make_line_rows(2, 1, [make_header_line("a")])
    )
    deliver(job, "log_lines", first_batch, *single_bucket_args)
    deliver(job, "log_lines", make_line_rows(2, 2, ["b"], hours=2), *single_bucket_args)
    assert collect_tuples(job.read(), "file_id", "message") == [
        (None, "no id"),
        (large_id, "dying"),
    ]
    deliver(
        job,
        "log_lines",
        make_line_rows(2, 3, ["c", None], hours=2)
        + make_line_rows(large_id, 1, [make_header_line("dying"), None]),
    )
    assert collect_tuples(job.read(), "file_id", "message") == [
        (None, "no id"),
        (2, "a\nb\nc"),
        (large_id, "dying"),
    ]
