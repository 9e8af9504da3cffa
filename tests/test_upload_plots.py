"""Tests for plot selections over uploaded files. All files, including the malformed ones, are synthetic."""

from pathlib import Path

import pytest

from tests.support import make_df, collect_tuples
from vitrine import cli
from vitrine.operators.upload_plots import Box
from vitrine.plans.uploads import export_upload_selections

HEADER = ["kind", "", "height", "weight", "n", "weight", 'a "b", c']
HEADER_LINE = 'kind,,height,weight,n,weight,"a ""b"", c"\n'
CONTENTS = [
    HEADER_LINE + '"two\nlines", x ,5,100,25,1,NA\n'
    "far,,5,1001,100\n"
    "too,long,5,100,1,1,1,1\n"
    "NA,,1e1,10,-1\n"
    "flat,,5,0,text\n",
    "kind,Height,weight,n\na,5,100,1\n",
    'kind,height,weight,n\n"open',
    "n,weight,height,kind\r\n4,1000,0,b\r\n4,1000,0,b\r\n",
]
AXES = {"x": "weight", "y": "height", "size": "n", "color": "kind", "max_marker": 10}


@pytest.fixture
def files(spark):
    return make_df(
        spark,
        "csv_files",
        [{"upload_id": n, "content": content} for n, content in enumerate(CONTENTS)],
    )


def test_selected_records_are_exported_with_original_header(spark, files, folder):
    export_upload_selections(files, folder, Box(0, 0, 9999, 99), **AXES)
    selected_df = export_upload_selections(files, folder, Box(1000, 10, 10, 0), **AXES)
    assert collect_tuples(selected_df) == [
        (
            0,
            1,
            2.0,
            5.0,
            5.0,
            "two\nlines",
            HEADER,
            ["two\nlines", " x ", "5", "100", "25", "1", None],
            2,
        ),
        (
            0,
            4,
            1.0,
            10.0,
            None,
            None,
            HEADER,
            [None, None, "1e1", "10", "-1", None, None],
            2,
        ),
        *[
            (
                3,
                n,
                3.0,
                0.0,
                10.0,
                "b",
                ["n", "weight", "height", "kind"],
                ["4", "1000", "0", "b"],
                2,
            )
            for n in (1, 2)
        ],
    ]
    (_, path), _ = collect_tuples(
        spark.read.parquet(f"{folder}/downloads"), "upload_id", "path"
    )
    assert (
        Path(path).read_text()
        == HEADER_LINE + '"two\nlines", x ,5,100,25,1,NA\nNA,,1e1,10,-1,,\n'
    )

    reasons = collect_tuples(
        spark.read.parquet(f"{folder}/quarantine"), "upload_id", "reason"
    )
    assert reasons == [(0, "too_many_fields"), (1, "missing_column"), (2, "malformed")]
    unselected_df = spark.read.parquet(f"{folder}/points").filter("NOT is_selected")
    assert collect_tuples(unselected_df, "record_no", "plot_x", "marker") == [
        (2, pytest.approx(3, 0.01), 10.0),
        (5, None, None),
    ]


def test_exports_nothing_without_selection(spark, files, folder):
    assert (
        collect_tuples(
            export_upload_selections(files, folder, log_x=False, log_y=True, **AXES)
        )
        == []
    )
    assert not list(Path(folder).rglob("*.csv"))
    points_df = spark.read.parquet(f"{folder}/points")
    assert (0, 4, 10.0, 1.0) in collect_tuples(
        points_df, "upload_id", "record_no", "plot_x", "plot_y"
    )


def test_cli_accepts_box_option(spark, files, folder):
    files.write.parquet(f"{folder}-in")
    options = {
        "files": f"{folder}-in",
        "output_folder": folder,
        "box": "1000,0,1000,0",
        **AXES,
    }
    cli.main(
        [
            "export-upload-selections",
            *(f"--{k.replace('_', '-')}={v}" for k, v in options.items()),
        ],
        spark,
    )
    assert collect_tuples(
        spark.read.parquet(f"{folder}/downloads"), "upload_id", "n_selected"
    ) == [(3, 2)]
