"""Tests for application log processing. All records, including malformed ones, are synthetic."""

import os
import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import make_df, collect_tuples, parse_utc
from vitrine.operators import logs
from vitrine.plans.logs import archive_logs, collect_logs
from vitrine.sources.archive import read_periods

MODIFIED_AT = parse_utc("2024-03-05 09:30")


def make_log_record(hour=1, level="INFO", where="app.py:run:7", message="hello"):
    return f"[2024-03-01T{hour:02}:15:00+0000] [{level}] {{{where}}} - {message}\n"


def make_log_file(file_id, *lines, app="app"):
    return {
        "file_id": file_id,
        "app_name": app,
        "modified_at": MODIFIED_AT,
        "content": "".join(lines),
    }


def test_lines_are_numbered_and_stripped(spark):
    files = [
        make_log_file(1, "\xa0a b \r\n\ra\n"),
        make_log_file(1, "\xa0a b \r\n\ra\n"),
        make_log_file(2),
        make_log_file(3, "\n"),
    ]
    lines = collect_tuples(
        logs.explode_lines(make_df(spark, "log_files", files)),
        "file_id",
        "line_no",
        "line",
    )
    assert lines == [(1, 1, "a b"), (1, 2, ""), (1, 3, "a"), (3, 1, "")]


def test_records_include_continuation_lines(spark):
    content = [
        "\nstray \r",
        make_log_record(message="first] [x] {a.py:b:1} - $1\u2028é"),
        "  more\r\n\n",
        make_log_record(
            where="app.py:run:1234567890", message="too long a line number"
        ),
        "[bad: [time] [] {a.py.b] {.py:} - :007} - ",
    ]
    records_df = logs.parse_files(
        make_df(
            spark,
            "log_files",
            [make_log_file(1, *content), make_log_file(2), make_log_file(3, "\n")],
        )
    )
    multiline_message = (
        f"first] [x] {{a.py:b:1}} - $1\u2028é\n  more\n\n{content[3][:-1]}"
    )
    assert collect_tuples(records_df.drop("app_name", "modified_at")) == [
        (1, 1, None, None, None, None, None, "\nstray "),
        (
            1,
            3,
            parse_utc("2024-03-01 01:15"),
            "INFO",
            "app",
            "run",
            7,
            multiline_message,
        ),
        (1, 7, None, "", "a.py.b] {", "} - ", 7, ""),
        (3, 1, None, None, None, None, None, ""),
    ]


def test_level_threshold_can_be_overridden_per_module(spark):
    lines = [make_log_record(level=level) for level in ("DEBUG", "error", "WARNING")]
    lines += [
        make_log_record(level=level, where="py4j.py:f:1")
        for level in ("WARNING", "ERROR")
    ]
    records_df = logs.parse_files(
        make_df(spark, "log_files", [make_log_file(1, "no header\n", *lines)])
    )
    assert collect_tuples(logs.filter_by_level(records_df), "line_no", "severity") == [
        (1, 20),
        (3, 20),
        (4, 30),
        (6, 40),
    ]
    assert collect_tuples(
        logs.filter_by_level(records_df, "CRITICAL", {"app": "DEBUG"}), "line_no"
    ) == [(2,), (3,), (4,)]
    with pytest.raises(ValueError, match="LOUD"):
        logs.filter_by_level(records_df, "LOUD")


def test_hotspots_are_ranked_with_their_latest_message(spark):
    first_file = make_log_file(
        1,
        make_log_record(5, "ERROR", message="a"),
        make_log_record(99, "CRITICAL"),
        make_log_record(6, "WARNING"),
    )
    other_module_errors = [
        make_log_record(99, "ERROR", "b.py:f:1"),
        make_log_record(1, "ERROR", "Z.py:f:1"),
    ]
    second_file = make_log_file(
        2, make_log_record(5, "ERROR", message="b"), *other_module_errors
    )
    hotspots_df = logs.error_hotspots(
        make_df(spark, "log_files", [first_file, first_file, second_file]), per_app=2
    )
    assert collect_tuples(
        hotspots_df, "rank", "module", "n_errors", "last_ts", "last_message"
    ) == [
        (1, "app", 3, parse_utc("2024-03-01 05:15"), "b"),
        (2, "Z", 1, parse_utc("2024-03-01 01:15"), "hello"),
    ]


def test_archive_appends_without_duplicates_and_live_table_retains_latest_periods(
    spark, folder
):
    early_file = make_log_file(
        1,
        make_log_record(1),
        make_log_record(1),
        make_log_record(2, "ERROR"),
        make_log_record(3, "DEBUG"),
    )
    late_file = make_log_file(
        2, make_log_record(1, "CRITICAL"), make_log_record(7), make_log_record(99)
    )
    archive_logs(
        make_df(
            spark,
            "log_files",
            [early_file, make_log_file(3, make_log_record(0), app="other")],
        ),
        folder,
        backup_count=1,
    )
    for _ in range(2):
        summary_df = archive_logs(
            make_df(spark, "log_files", [late_file, late_file]), folder, backup_count=1
        )
        assert collect_tuples(
            summary_df,
            "app_name",
            "period",
            "n_records",
            "n_files",
            "n_errors",
            "is_live",
        ) == [
            ("app", parse_utc("2024-03-01 01:00"), 3, 2, 1, False),
            ("app", parse_utc("2024-03-01 02:00"), 1, 1, 1, False),
            ("app", parse_utc("2024-03-01 07:00"), 1, 1, 0, True),
            ("app", parse_utc("2024-03-05 09:00"), 1, 1, 0, True),
            ("other", parse_utc("2024-03-01 00:00"), 1, 1, 0, True),
        ]
    live_df = spark.read.parquet(f"{folder}/live")
    assert collect_tuples(live_df, "file_id", "line_no") == [(2, 2), (2, 3), (3, 1)]
    assert Path(folder, "archive/day=2024-03-01/start=070000").is_dir()
    latest_period_df = read_periods(
        spark, f"{folder}/archive", live_df.schema, live_df.filter("line_no = 3")
    )
    assert collect_tuples(latest_period_df, "time") == [(MODIFIED_AT,)]


def test_incremental_run_reads_only_affected_and_live_partitions(spark, folder):
    archive_logs(
        make_df(
            spark,
            "log_files",
            [
                make_log_file(
                    1, make_log_record(1), make_log_record(2), make_log_record(3)
                )
            ],
        ),
        folder,
        backup_count=1,
    )
    # Corrupt this hourly partition so that the job fails if it is read.
    for path in Path(folder, "archive/day=2024-03-01/start=010000").glob("*.parquet"):
        path.write_text("damaged")
    summary_df = archive_logs(
        make_df(
            spark,
            "log_files",
            [make_log_file(2, make_log_record(2), make_log_record(4))],
        ),
        folder,
        backup_count=1,
    )
    assert [row[1:] for row in collect_tuples(summary_df, "period", "n_records")] == [
        (1,),
        (2,),
        (1,),
        (1,),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{folder}/live"), "file_id", "line_no"
    ) == [(1, 3), (2, 2)]


def test_summary_is_rebuilt_from_full_archive_after_failed_run(spark, folder):
    archive_logs(
        make_df(spark, "log_files", [make_log_file(1, make_log_record(1))]), folder
    )
    with pytest.raises(ValueError, match="backups"):
        archive_logs(
            make_df(spark, "log_files", [make_log_file(2, make_log_record(2))]),
            folder,
            backup_count=-1,
        )
    assert (
        archive_logs(
            make_df(spark, "log_files", [make_log_file(3, make_log_record(3))]), folder
        ).count()
        == 3
    )


def test_period_length_is_configurable(spark, folder):
    files_df = make_df(
        spark,
        "log_files",
        [make_log_file(1, make_log_record(1), make_log_record(5), make_log_record(6))],
    )
    summary_df = archive_logs(files_df, folder, period=timedelta(hours=6))
    assert collect_tuples(summary_df, "period", "n_records") == [
        (parse_utc("2024-03-01 00:00"), 2),
        (parse_utc("2024-03-01 06:00"), 1),
    ]


def test_temporary_files_from_killed_write_do_not_create_duplicates(
    spark, folder, tmp_path
):
    files_df = make_df(spark, "log_files", [make_log_file(1, make_log_record(1))])
    archive_logs(files_df, str(tmp_path / "finished"))
    shutil.copytree(
        tmp_path / "finished/archive",
        Path(folder, "archive/_temporary/0/task_1_0001_m_000000"),
    )
    assert collect_tuples(archive_logs(files_df, folder), "n_records") == [(1,)]


def test_rotated_files_are_collected_with_stable_ids(spark, tmp_path, folder):
    for host in ("a", "b"):
        (tmp_path / "logs" / host).mkdir(parents=True)
        (tmp_path / "logs" / host / "my.app.log").write_text(make_log_record(2))
        rotated_path = tmp_path / "logs" / host / "my.app.log.2024-03-01_01"
        rotated_path.write_bytes(b"cut \xe2\x82")
        os.utime(rotated_path, (0, MODIFIED_AT.timestamp()))
    collected = collect_tuples(collect_logs(spark, str(tmp_path / "logs"), folder))
    assert [row[1:] for row in collected] == [
        ("my.app", rotated_path.name, MODIFIED_AT, "cut \ufffd")
    ] * 2
    assert collected[0][0] != collected[1][0]
    assert (
        collect_tuples(collect_logs(spark, str(tmp_path / "logs"), folder)) == collected
    )
