"""Tests for text logs with configurable layouts. All records are synthetic."""

import logging
import time
from datetime import time as time_of_day
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_dicts, collect_tuples, parse_utc
from tests.test_logs import make_log_file, make_log_record
from vitrine.functions.log_layouts import LogLayout
from vitrine.plans.logs import archive_as_text, parse_logs
from vitrine.sources.text_logs import read_logs, write_logs

RECORD_SCHEMA = "ts timestamp, level string, app_name string, module string, func string, lineno int, message string"


def read_log_texts(folder):
    return sorted(file.read_text() for file in Path(folder).rglob("*.log.*"))


@pytest.mark.parametrize(
    ("layout", "time_format"),
    [
        (
            "[%(asctime)s] [%(levelname)s] {%(module)s.py:%(funcName)s:%(lineno)d} - %(message)s",
            "%Y-%m-%dT%H:%M:%S%z",
        ),
        (
            "%(levelname)-8s%% %(asctime)s (%(module)9s) $%(lineno)04d %(funcName)s: %(message)s",
            "%d/%b/%y %H%M%S%%",
        ),
    ],
)
def test_formatted_records_match_python_logging_and_round_trip(
    spark, folder, layout, time_format
):
    ts = parse_utc("2024-03-10 02:30:05")
    record = logging.LogRecord(
        "app", logging.ERROR, "views.py", 42, "a: b\n\n  c", None, None, "show"
    )
    formatter = logging.Formatter(layout, time_format)
    record.created, formatter.converter = ts.timestamp(), time.gmtime
    df = spark.createDataFrame(
        [(ts, "ERROR", "app", "views", "show", 42, record.msg)], RECORD_SCHEMA
    )
    assert collect_tuples(df.select(LogLayout(layout, time_format).format())) == [
        (formatter.format(record),)
    ]

    files_df = make_df(
        spark,
        "log_files",
        [make_log_file(1, "stray\n", formatter.format(record), "\n")],
    )
    unmatched, parsed = collect_tuples(
        parse_logs(files_df, folder, layout, time_format), "line_no", *df.columns
    )
    assert unmatched == (
        1,
        None,
        None,
        "app",
        None,
        None,
        None,
        "stray",
    ) and parsed == (2, *collect_tuples(df)[0])


@pytest.mark.parametrize(
    ("layout", "time_format"),
    [("%(thread)d", "%Y"), ("%(message)s", "%Q"), ("50% off", "%Y")],
)
def test_layout_rejects_unsupported_placeholders(layout, time_format):
    with pytest.raises(ValueError, match="layout"):
        LogLayout(layout, time_format)


def test_logs_rotate_at_configured_time_and_append_without_duplicates(spark, folder):
    record_like_line = "x|y|31.02.2024 00:00:00|a:b:1|c|d"
    early = make_log_file(
        2,
        make_log_record(7, message="two\n"),
        make_log_record(6),
        make_log_record(99),
        make_log_record(1, "DEBUG"),
    )
    late = make_log_file(
        1, make_log_record(7, "ERROR", message=f"one\n{record_like_line}")
    )
    archive_as_text(make_df(spark, "log_files", [early]), folder)
    for _ in range(2):
        parsed_df = archive_as_text(
            make_df(spark, "log_files", [late, late]), folder, backup_count=0
        )
        assert collect_tuples(
            parsed_df,
            "period",
            "record_no",
            "ts",
            "level",
            "module",
            "message",
            "is_live",
        ) == [
            (
                parse_utc("2024-02-29 06:30"),
                1,
                parse_utc("2024-03-01 06:15"),
                "INFO",
                "app",
                "hello",
                False,
            ),
            (
                parse_utc("2024-03-01 06:30"),
                1,
                parse_utc("2024-03-01 07:15"),
                "ERROR",
                "app",
                "one",
                True,
            ),
            (parse_utc("2024-03-01 06:30"), 2, None, "x|y", "a:b", "c|d", True),
            (
                parse_utc("2024-03-01 06:30"),
                3,
                parse_utc("2024-03-01 07:15"),
                "INFO",
                "app",
                "two\n",
                True,
            ),
        ]
    assert read_log_texts(folder) == [
        f"ERROR|01.03.2024 07:15:00|app:7|one\n{record_like_line}\nINFO|01.03.2024 07:15:00|app:7|two\n\n",
        "INFO|01.03.2024 06:15:00|app:7|hello\n",
    ]


def test_archive_separates_arbitrary_app_names_and_quarantines_missing_timestamps(
    spark, folder
):
    names = ["", "../a.log.b", "App", "app", "é" * 300]
    files = [
        make_log_file(n, make_log_record(3), make_log_record(99), app=name)
        for n, name in enumerate(names)
    ]
    parsed_df = archive_as_text(
        make_df(spark, "log_files", files),
        folder,
        unit="hours",
        interval=2,
        at_time=time_of_day(1),
    )
    assert collect_tuples(parsed_df, "app_name", "period") == [
        (name, parse_utc("2024-03-01 03:00")) for name in names
    ]
    assert collect_tuples(
        spark.read.parquet(f"{folder}/quarantine"), "line_no", "reason"
    ) == [(2, "no_time")] * len(names)


def test_long_log_is_split_into_parts_with_consecutive_record_numbers(spark, folder):
    log_df = spark.range(250).select(
        F.lit("app").alias("app_name"),
        F.timestamp_seconds(F.lit(0)).alias("period"),
        F.timestamp_seconds(F.floor(F.col("id") / 2) * 7).alias("ts"),
        F.col("id").cast("string").alias("message"),
        "id",
    )
    layout = LogLayout("%(asctime)s %(message)s", "%H:%M:%S")
    write_logs(log_df.repartition(5), folder, layout, ["id"], records_per_part=20)
    assert len(read_log_texts(folder)) == 13
    parsed = collect_dicts(
        read_logs(log_df.select("app_name").distinct(), folder, layout)
    )
    assert sorted((row["record_no"], row["message"]) for row in parsed) == [
        (n + 1, str(n)) for n in range(250)
    ]
