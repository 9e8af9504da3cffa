import pytest

from tests.support import make_df, collect_tuples
from tests.test_logs import make_log_file, make_log_record
from vitrine import cli


@pytest.mark.parametrize("job", [*cli.BATCH_JOBS, *cli.STREAM_JOBS])
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: vitrine {job}" in capsys.readouterr().out


def test_report_output_directory_matches_report_name(spark, small_data_dir, folder):
    path_args = ["--data-dir", small_data_dir, "--output-folder", folder]
    cli.main(["report", "--name", "charts.hourly_histogram", *path_args], spark)
    assert spark.read.parquet(f"{folder}/hourly_histogram").count() == 24


def test_parses_table_model_and_json_arguments(spark, small_data_dir, folder):
    options = {
        "--turns": f"{small_data_dir}/chat_turns.parquet",
        "--output-folder": folder,
        "--load-model": "vitrine.models.quoting:load_quoting_model",
        "--options": '{"max_tokens": 1}',
    }
    cli.main(
        [
            "complete-instructions",
            *(f"{name}={value}" for name, value in options.items()),
        ],
        spark,
    )
    assert collect_tuples(
        spark.read.parquet(f"{folder}/replies").select("reply").dropna().distinct()
    ) == [("Received:",)]


def test_streaming_job_runs_until_caught_up(spark, tmp_path, folder):
    source_dir = str(tmp_path / "feed")
    make_df(
        spark, "log_files", [make_log_file(1, make_log_record(1), make_log_record(5))]
    ).write.parquet(source_dir)
    cli.main(
        [
            "stream-log-archive",
            "--feed",
            source_dir,
            "--folder",
            folder,
            "--period",
            "360",
            "--until-caught-up",
        ],
        spark,
    )
    assert collect_tuples(
        spark.read.parquet(f"{folder}/archive").groupBy("period").count(), "count"
    ) == [(2,)]
