"""Tests for tailing growing and rotated log files. All log lines, including corrupted ones, are synthetic."""

import os
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import NO_BROADCAST, session_settings, collect_tuples
from tests.test_logs import make_log_record
from vitrine.plans.logs import tail_logs
from vitrine.sources import log_tails
from vitrine.sources.tables import read_table_stream
from vitrine.streaming.live_logs import LiveLogRecords
from vitrine.streaming.sinks import await_queries


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    return tmp_path / "logs"


def append(path, content):
    with path.open("ab") as f:
        f.write(content)


def group_lines_by_log(lines_df):
    """Return (app_name, lines) for each log file, asserting that line numbers are consecutive from 1."""
    lines_by_log = defaultdict(list)
    for file_id, app_name, line_no, line in collect_tuples(
        lines_df, "file_id", "app_name", "line_no", "line"
    ):
        lines_by_log[file_id, app_name].append(line)
        assert line_no == len(lines_by_log[file_id, app_name])
    return sorted(
        ((app_name, lines) for (_, app_name), lines in lines_by_log.items()), key=repr
    )


@settings(max_examples=500, derandomize=True, database=None)
@given(
    st.lists(st.text("a\r\n", max_size=12), min_size=1, max_size=4), st.integers(1, 7)
)
def test_splits_read_each_line_exactly_once_as_file_grows(writes, split_bytes):
    content, offset, lines = b"", 0, []
    for n_writes, text in enumerate(writes, 1):
        content += text.encode()
        source = pa.BufferReader(content)
        size = len(content)
        is_final = n_writes == len(writes)
        for start in range(offset, size, split_bytes):
            chunk_start, chunk = log_tails.read_complete_lines(
                source, start, min(start + split_bytes, size), size, is_final
            )
            assert chunk_start == offset or not chunk
            offset = offset + len(chunk)
            lines = lines + chunk.splitlines()
    assert lines == content.splitlines()


def test_tailing_handles_renames_copies_rewrites_and_deletions(spark, logs, folder):
    long_line = "x" * 40_000
    initial_contents = {
        "renamed": b"a\r\nb\r",
        "copied": b"c\n\xc3",
        "rewritten": b"old\n",
        "deleted": b"d\nhalf",
        "empty": b"",
    }
    for app_name, content in (
        initial_contents | {"growing": f"{long_line}\n\n".encode()}
    ).items():
        append(logs / f"{app_name}.log", content)
    for name in ("notes.txt", "old.log.1.gz", ".hidden.log"):
        append(logs / name, b"no log\n")
    assert group_lines_by_log(
        tail_logs(spark, str(logs), folder, split_bytes=3000)
    ) == [
        ("copied", ["c"]),
        ("deleted", ["d"]),
        ("growing", [long_line, ""]),
        ("renamed", ["a"]),
        ("rewritten", ["old"]),
    ]

    append(logs / "renamed.log", b"\nlast")
    (logs / "renamed.log").rename(logs / "renamed.log.01")
    append(logs / "renamed.log.02", b"a\r\nsame start\n")
    append(logs / "renamed.log", b"a\r\nlive\n")
    append(logs / "copied.log.01", b"c\n\xc3\xa9\n\xff\n")
    (logs / "copied.log").write_bytes(b"")
    (logs / "rewritten.log").write_bytes(b"new and longer\n")
    (logs / "deleted.log").unlink()
    append(logs / "growing.log", b"1\r2\r3\n4")
    with session_settings(spark, NO_BROADCAST):
        assert group_lines_by_log(
            tail_logs(spark, str(logs), folder, split_bytes=3)
        ) == [
            ("copied", ["c", "é", "�", None]),
            ("deleted", ["d", None]),
            ("growing", [long_line, "", "1", "2", "3"]),
            ("renamed", ["a", "b", "last", None]),
            ("renamed", ["a", "live"]),
            ("renamed", ["a", "same start", None]),
            ("rewritten", ["new and longer"]),
            ("rewritten", ["old", None]),
        ]


def test_ingested_bytes_are_not_reread(spark, logs, folder):
    assert group_lines_by_log(tail_logs(spark, str(logs), folder)) == []
    append(logs / "app.log", b"line\n" * 100)
    append(logs / "app.log.01", b"done\n")
    tail_logs(spark, str(logs), folder)
    (logs / "app.log").write_bytes(b"\n" * 100 + b"line\n" * 80 + b"more\n")
    (logs / "app.log.01").write_bytes(b"\n" * 5)
    assert group_lines_by_log(tail_logs(spark, str(logs), folder)) == [
        ("app", ["done", None]),
        ("app", ["line"] * 100 + ["more"]),
    ]


def test_log_rotated_during_poll_is_deferred_to_next_poll(
    spark, logs, folder, monkeypatch
):
    original_new_lines = log_tails._new_lines

    def rotate_then_read(*args):
        os.rename(logs / "app.log", logs / "app.log.01")
        append(logs / "app.log", b"of the next hour\n")
        return original_new_lines(*args)

    append(logs / "app.log", b"a\nb\n")
    with monkeypatch.context() as patch:
        patch.setattr(log_tails, "_new_lines", rotate_then_read)
        assert group_lines_by_log(tail_logs(spark, str(logs), folder)) == []
    assert group_lines_by_log(tail_logs(spark, str(logs), folder)) == [
        ("app", ["a", "b", None]),
        ("app", ["of the next hour"]),
    ]


def test_log_missing_from_listing_during_rotation_is_not_read_twice(
    spark, logs, folder, monkeypatch
):
    for app_name in ("app", "other"):
        append(logs / f"{app_name}.log", b"a\n")
    tail_logs(spark, str(logs), folder)
    for app_name in ("app", "other"):
        append(logs / f"{app_name}.log", b"b\n")
    os.rename(logs / "app.log", logs / "app.log.01")
    append(logs / "app.log", b"of the next hour\n")
    # A dangling symlink simulates a file that disappears between the directory listing and the stat call.
    (logs / "vanished.log").symlink_to(logs / "nothing")

    original_list_files = log_tails.list_files
    listing_filters = iter(["path NOT LIKE '%.01'"])
    monkeypatch.setattr(
        log_tails,
        "list_files",
        lambda *args: original_list_files(*args).filter(next(listing_filters, "true")),
    )
    assert group_lines_by_log(tail_logs(spark, str(logs), folder)) == [
        ("app", ["a", "b", None]),
        ("app", ["of the next hour"]),
        ("other", ["a", "b"]),
    ]


def test_records_are_complete_and_deduplicated_after_failed_poll_and_rotation(
    spark, logs, folder, monkeypatch
):
    original_append_files = log_tails.append_files

    def append_then_fail(*args):
        original_append_files(*args)
        raise InterruptedError

    append(
        logs / "app.log",
        (make_log_record(message="first") + make_log_record(message="failed")).encode()
        + b"Trace",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(log_tails, "append_files", append_then_fail)
        tail_logs(spark, str(logs), folder)
    append(logs / "app.log", b"back\n")
    os.rename(logs / "app.log", logs / "app.log.01")
    assert tail_logs(spark, str(logs), folder).count() == 6

    job = LiveLogRecords(spark, f"{folder}/live", until_caught_up=True)
    await_queries(job.start(read_table_stream(spark, f"{folder}/lines", "log_lines")))
    assert collect_tuples(job.read(), "line_no", "message") == [
        (1, "first"),
        (2, "failed\nTraceback"),
    ]
