"""Tests for reading files split across tasks. All content, including malformed data, is synthetic."""

import csv
import gzip
import io
import random
import re
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    NO_BROADCAST,
    sort_rows,
    make_df,
    random_texts,
    session_settings,
    collect_tuples,
    parse_utc,
)
from tests.test_logs import make_log_file, make_log_record
from vitrine.functions import csv_text
from vitrine.operators.logs import explode_lines
from vitrine.plans.feedback import import_csv
from vitrine.plans.logs import index_output
from vitrine.sources.csv_records import read_records
from vitrine.sources.large_files import read_blocks

TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "601",
    "spark.sql.files.openCostInBytes": "0",
}
LEVELS = {
    "[2024-03-01T01": (parse_utc("2024-03-01 01:15"), "INFO"),
    "[soon] [ERROR]": (None, "ERROR"),
}


def numbered(app_name, content):
    """Yield the expected indexed rows for one app's output by reading it sequentially."""
    offset, record_no, header = 0, 0, (None, None)
    for line_no, raw_line in enumerate(
        re.findall(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", content), 1
    ):
        record_no += raw_line[:14] in LEVELS or line_no == 1
        header = LEVELS.get(raw_line[:14], header)
        yield app_name, line_no, offset, raw_line.strip(), record_no, *header
        offset += len(raw_line.encode())


@pytest.mark.parametrize("settings", [TINY_SPLITS, NO_BROADCAST])
def test_index_output_matches_sequential_read(spark, tmp_path, folder, settings):
    rng = random.Random(0)
    header = make_log_record().rstrip()
    texts = [
        header,
        "[soon] [ERROR] {a.py:f:1} - é",
        f" {header}",
        "",
        "\xa0😀 ",
        "x" * 700,
    ]
    outputs = {
        "busy": "".join(
            rng.choice(texts) + rng.choice(["\n", "\n", "\r\n", "\r"])
            for _ in range(120)
        ),
        "one long record": f"before\n{header}\n" + "more\r\n" * 800 + "no ending",
        "a/b +%é.log": f"\ufeff{header}\n\n{header}\r",
        "": f"\ufeff\n{header}\n",
        "silent": "",
    }
    (tmp_path / "in").mkdir()
    for name, content in outputs.items():
        (tmp_path / "in" / f"app={quote(name, safe='+')}.log").write_bytes(
            content.encode()
        )
    (tmp_path / "in" / "packed.out.gz").write_bytes(
        gzip.compress(outputs["busy"].encode())
    )
    with session_settings(spark, settings):
        lines = index_output(spark, str(tmp_path / "in"), folder)
    expected = [
        row
        for app_output in [*outputs.items(), ("packed", outputs["busy"])]
        for row in numbered(*app_output)
    ]
    assert collect_tuples(lines) == sort_rows(expected)
    exploded_lines = explode_lines(
        make_df(spark, "log_files", [make_log_file(1, outputs["busy"])])
    )
    assert collect_tuples(
        lines.filter("app_name = 'busy'"), "line_no", "line"
    ) == collect_tuples(exploded_lines, "line_no", "line")


def test_large_file_is_read_in_parallel_and_rerun_overwrites_output(
    spark, tmp_path, folder
):
    (tmp_path / "in").mkdir()
    assert index_output(spark, str(tmp_path / "in"), folder).count() == 0
    (tmp_path / "in" / "app.log").write_text(make_log_record() + "ab\n" * 500_000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        blocks = (
            read_blocks(spark, str(tmp_path / "in"))
            .groupBy("block", F.spark_partition_id().alias("task"))
            .count()
        )
        block_sizes, partition_ids = zip(*collect_tuples(blocks, "count", "task"))
        lines = index_output(spark, str(tmp_path / "in"), folder)
    assert len(set(partition_ids)) > 4 and max(block_sizes) <= 2**16
    has_expected_offset = F.col("byte_offset") == len(make_log_record()) + 3 * (
        F.col("line_no") - 2
    )
    record_stats = lines.groupBy("record_no", "level").agg(
        F.count_distinct("line_no"), F.max("line_no"), F.count_if(has_expected_offset)
    )
    assert collect_tuples(record_stats) == [(1, "INFO", 500_001, 500_001, 500_000)]


@pytest.mark.parametrize("settings", [TINY_SPLITS, NO_BROADCAST])
def test_csv_record_boundaries_match_sequential_reader(spark, tmp_path, settings):
    contents = random_texts(
        ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "a", "é "], 6, 3000
    )
    contents = [*contents, 'h\n"' + "a,b\n" * 900 + '"\n']
    expected = []
    for file_no, content in enumerate(contents):
        # This suffix closes any unterminated quoted field and is harmless otherwise.
        content += '\nx"\nend'
        (tmp_path / str(file_no)).write_bytes(content.encode())
        reader = csv.reader(io.StringIO(content, newline=""))
        lines = content.split("\n")
        start_line = 0
        record_no = 0
        for row in reader:
            text = "\n".join(lines[start_line : reader.line_num]).removesuffix("\r")
            if row:
                is_valid = brute_force.parse_csv_rows(text) is not None
                expected.append(
                    (
                        str(file_no),
                        record_no,
                        start_line + 1,
                        text,
                        row if is_valid else None,
                    )
                )
            start_line = reader.line_num
            record_no = record_no + bool(row)
    with session_settings(spark, settings):
        fields = F.when(F.col("reason").isNull(), csv_text.fields(F.col("record")))
        actual = collect_tuples(
            read_records(spark, str(tmp_path)),
            F.right("file", F.lit(1)),
            "record_no",
            "line_no",
            "record",
            fields,
        )
    assert actual == sort_rows(expected)


def test_import_csv_preserves_values_and_quarantines_malformed_records(
    spark, tmp_path, folder
):
    lines = [
        "\ufeffID,Note,At\r",
        '1, B5"x\\ ,2024-03-10 02:30:00.000001\r',
        '2,"""a"",\r\n\nb\r",2024-03-10',
        "",
        "NULL,N/A,2024-03-10T03:30:00+01:00",
        "4,short",
        "5,long,,",
        "six,,",
        '7,"stray"x,',
        '8,"' + "huge\n" * 2 + "huge" * 20 + '",',
        "9,#,",
        '10,"open,',
        "11,swallowed,",
    ]
    (tmp_path / "export.csv").write_bytes("\n".join(lines).encode())
    imported = import_csv(
        spark,
        str(tmp_path / "export.csv"),
        folder,
        "id int, note string, at timestamp",
        80,
    )
    assert collect_tuples(imported) == [
        (1, 1, ' B5"x\\ ', parse_utc("2024-03-10 02:30:00.000001")),
        (2, 2, '"a",\r\n\nb\r', parse_utc("2024-03-10")),
        (3, None, None, parse_utc("2024-03-10 02:30")),
        (9, 9, "#", None),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{folder}/quarantine"), "record_no", "line_no", "reason"
    ) == [
        *[
            (4, 8, "too_few_fields"),
            (5, 9, "too_many_fields"),
            (6, 10, "bad_value:id"),
            (7, 11, "stray_quote"),
        ],
        *[(8, line_no, "too_long") for line_no in (12, 13, 14)],
        *[(10, line_no, "unclosed_quote") for line_no in (16, 17)],
    ]
    with pytest.raises(ValueError, match="does not name the columns id, at, note"):
        import_csv(
            spark,
            str(tmp_path / "export.csv"),
            folder,
            "id int, at timestamp, note string",
        )
