import gzip
from contextlib import suppress
from datetime import datetime
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Catalog, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, get_executed_plan, session_settings, collect_tuples
from vitrine import storage
from vitrine.plans import feedback, pickups
from vitrine.sources import catalog
from vitrine.sources.csv_files import read_csv
from vitrine.sources.large_files import read_blocks
from vitrine.sources.tables import write_table

HEADER = "Pickup_Id,Date/Time,Lat,Lon,Base\n"


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    plain_rows = (
        '1,3/10/2024 2:30:00,0,-180,"Dock ""7"",\neast"\n2,2/30/2024 2:00:00,1,1,D\n'
    )
    gzip_rows = "3, 2024-03-01T02:00:00,NaN,1,\n4,3/1/2024 17:00:00,1,1,D\n"
    (folder / "a.csv").write_text(HEADER + plain_rows)
    (folder / "b.csv.gz").write_bytes(gzip.compress((HEADER + gzip_rows).encode()))
    return folder


def test_dashboard_loads_plain_and_gzip_exports(spark, exports, folder):
    pickups.publish_dashboard(spark, str(exports), folder)
    chart = collect_tuples(
        pickups.publish_dashboard(spark, str(exports), folder, hour=2)
    )
    assert len(chart) == 24
    assert [row for row in chart if any(row[1:])] == [
        (2, 2, 1, True),
        (17, 1, 1, False),
    ]
    expected_map_row = (1, datetime(2024, 3, 10, 2, 30), 0.0, -180.0, 'Dock "7",\neast')
    assert collect_tuples(spark.read.parquet(f"{folder}/map")) == [expected_map_row]
    assert collect_tuples(spark.read.parquet(f"{folder}/pickups"), "pickup_id") == [
        (1,),
        (3,),
        (4,),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{folder}/quarantine"), "pickup_id", "reason"
    ) == [(2, "unparsed_time")]


def test_dashboard_rejects_out_of_range_hour(spark, exports, folder):
    with pytest.raises(ValueError, match="0 to 23"):
        pickups.publish_dashboard(spark, str(exports), folder, hour=-1)
    assert not Path(folder).exists()


@pytest.mark.parametrize("broken_at", [[10], [10, 500]])
@pytest.mark.parametrize(
    "broken", ['{},3/1/2024 5:00:00,1,1,"open', '{},"3/1/2024 5:00:00,1,1,D']
)
def test_unclosed_quote_does_not_drop_rows(spark, tmp_path, folder, broken, broken_at):
    # These records are intentionally malformed.
    lines = [
        (broken if n in broken_at else "{},3/1/2024 5:00:00,1,1,D").format(n)
        for n in range(1000)
    ]
    (tmp_path / "export.csv").write_text(HEADER + "\n".join(lines))
    with pytest.raises(Exception, match="export.csv"):
        pickups.publish_dashboard(spark, str(tmp_path / "export.csv"), folder)

    chart_df = pickups.publish_dashboard(
        spark, str(tmp_path / "export.csv"), folder, multi_line=False
    )
    quarantined = collect_tuples(
        spark.read.parquet(f"{folder}/quarantine"), "broken_record"
    )
    assert (
        sum(n for (n,) in collect_tuples(chart_df, "n_pickups")) + len(quarantined)
        == 1000
    )
    assert {line for (line,) in quarantined} <= {lines[n] for n in broken_at}


def test_uncompressed_single_line_csv_is_read_in_parallel(spark, tmp_path):
    (tmp_path / "export.csv").write_text(HEADER + '1,,1,1,"a, ""b"""\n' * 5000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        df = read_csv(spark, str(tmp_path), pickups.EXPORT_SCHEMA)
        rows = collect_tuples(df, "Base", F.spark_partition_id())
    assert (
        len(rows) == 5000
        and {base for base, _ in rows} == {'a, "b"'}
        and len(set(rows)) > 4
    )


def test_uncompressed_multiline_csv_is_read_in_parallel(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        HEADER
        + "".join(f'{n},,1,1,"a\n{n},""b""\n"\n{-n},,1,1,B5"x\n' for n in range(3000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert read_blocks(spark, str(tmp_path)).select("block").distinct().count() > 4
        df = read_csv(spark, str(tmp_path), pickups.EXPORT_SCHEMA)
    assert "FileScan csv" not in get_executed_plan(df)
    assert collect_tuples(df, "Pickup_Id", "Base") == sorted(
        row for n in range(3000) for row in [(n, f'a\n{n},"b"\n'), (-n, 'B5"x')]
    )


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, folder):
    (tmp_path / "export.csv").write_text(
        HEADER + '1,3/1/2024 17:00:00,1,1,B5"x\n2,3/1/2024 17:00:00,1,1,D\n'
    )
    pickups.publish_dashboard(spark, str(tmp_path / "export.csv"), folder)
    assert collect_tuples(spark.read.parquet(f"{folder}/map"), "base") == [
        ('B5"x',),
        ("D",),
    ]


def test_read_csv_infers_schema_and_validates_headers(spark, exports):
    assert [dtype for _, dtype in read_csv(spark, str(exports)).dtypes] == [
        "int",
        "string",
        "double",
        "int",
        "string",
    ]
    (exports / "swapped.csv").write_text("Pickup_Id,Date/Time,Lon,Lat,Base\n5,,1,2,D\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_csv(spark, str(exports), pickups.EXPORT_SCHEMA).collect()


def test_snapshot_replaces_rows_and_schema(spark):
    table = f"{catalog.new_database(spark)}.example"
    spark.createDataFrame([("old",)], "other string").write.saveAsTable(table)
    assert collect_tuples(catalog.ensure_table(spark, table, "id bigint")) == [("old",)]
    assert collect_tuples(
        catalog.snapshot_table(spark.range(9, 0, -1), table, "id", 2)
    ) == [(1,), (2,)]


def test_table_survives_failed_replace_and_supports_self_overwrite(spark):
    table = f"{catalog.new_database(spark)}.example"
    catalog.replace_table(spark.range(5), table)
    with pytest.raises(Exception, match="made-up failure"):
        catalog.replace_table(
            spark.range(3).filter(F.raise_error("made-up failure").isNull()), table
        )
    assert spark.table(table).count() == 5
    assert collect_tuples(
        catalog.snapshot_table(spark.table(table), table, "id", 2)
    ) == [(0,), (1,)]


@pytest.mark.parametrize("column", ["id", "renamed"])
def test_table_stays_readable_when_any_replace_step_fails(spark, monkeypatch, column):
    def inject_failure(func):
        def wrapper(*args, **kwargs):
            if next(step_counter) == failing_step:
                raise OSError("made-up failure")
            return func(*args, **kwargs)

        return wrapper

    table = f"{catalog.new_database(spark)}.example"
    catalog.replace_table(spark.range(1, numPartitions=1), table)
    for failing_step in count():
        step_counter = count()
        with monkeypatch.context() as patch:
            for target, name in [
                (DataFrameWriter, "parquet"),
                (storage, "write_bytes"),
                (SparkSession, "sql"),
                (Catalog, "createTable"),
            ]:
                patch.setattr(target, name, inject_failure(getattr(target, name)))
            with suppress(OSError):
                catalog.replace_table(
                    spark.range(5, 7, numPartitions=1).toDF(column), table
                )
                break
        assert collect_tuples(spark.table(table)) in ([(0,)], [(5,), (6,)])
    assert failing_step >= 4 and collect_tuples(spark.table(table), column) == [
        (5,),
        (6,),
    ]


def test_ensure_table_recovers_last_committed_version(spark):
    table = f"{catalog.new_database(spark)}.example"
    for n_rows in (1, 2, 3):
        catalog.replace_table(spark.range(n_rows, numPartitions=1), table)
        with pytest.raises(Exception, match="made-up failure"):
            catalog.replace_table(
                spark.range(9).filter(
                    F.assert_true(F.col("id") < 8, "made-up failure").isNull()
                ),
                table,
            )
        spark.sql(f"DROP TABLE {table}")
        assert catalog.ensure_table(spark, table, "id bigint").count() == n_rows


def test_replace_table_rejects_unowned_location(spark):
    database = catalog.new_database(spark)
    location = f"{spark.catalog.getDatabase(database).locationUri}/theirs"
    spark.range(5).write.parquet(location)
    catalog.register_table(spark, f"{database}.theirs", location)
    with pytest.raises(FileExistsError):
        catalog.replace_table(spark.range(1), f"{database}.theirs")
    assert spark.table(f"{database}.theirs").count() == 5


def test_table_scan_returns_all_rows_and_columns(spark, tmp_path):
    rows = [{"pickup_id": 1, "date_time": " soon", "lat": 1.5, "base": ""}] * 2 + [
        {"pickup_id": 2**40}
    ]
    make_df(spark, "pickups", rows).write.parquet(f"{tmp_path}/pickups.parquet")
    expected = [(1, " soon", 1.5, None, "")] * 2 + [(2**40, None, None, None, None)]
    assert collect_tuples(feedback.table_scan(spark, str(tmp_path))) == expected


def test_rows_are_appended_by_column_name(spark):
    table = f"{catalog.new_database(spark)}.pairs"
    catalog.ensure_table(spark, table, "a string, b string")
    assert collect_tuples(
        catalog.append_rows(
            spark.createDataFrame([("B", "A")], "b string, a string"), table
        )
    ) == [("A", "B")]


def test_write_table_overwrites_only_job_output(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    (tmp_path / "precious" / "data.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="precious"):
        write_table(spark.range(1), str(tmp_path), "precious")
    assert (tmp_path / "precious" / "data.txt").read_text() == "keep"
    write_table(spark.range(5), str(tmp_path), "own")
    assert write_table(spark.range(2), str(tmp_path), "own").count() == 2


def test_scratch_scope_removes_only_its_own_tables(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = storage.stage(spark.range(3), "outside")
    with storage.scratch_scope(spark):
        assert storage.stage(spark.range(2), "inside").count() == 2
        assert len(list(root.glob("inside-*"))) == 1
    assert not list(root.glob("inside-*"))
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
