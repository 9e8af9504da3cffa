import os
from pathlib import Path

import pytest

from tests.support import make_df
from vitrine.session import build_session
from vitrine.sources.tables import read_table_stream
from vitrine.streaming.sinks import await_queries


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with DST and a half-hour offset, to catch code that assumes UTC."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("vitrine-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return get_data_dir("sf0.1")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to a streaming source, runs a job until caught up, and returns its queries.

    With ``crash``, the last batch's commit is then deleted from the checkpoint, simulating a failure just
    after the output was written. The job replays that batch on restart.
    """

    def run_job(job, table, rows, *args, crash=False):
        source_dir = str(tmp_path / "feed")
        make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(source_dir)
        await_queries(
            queries := job.start(read_table_stream(spark, source_dir, table), *args)
        )
        for commits_dir in (
            Path(job.folder).glob("checkpoints/*/commits") if crash else ()
        ):
            last_batch_id = max(
                int(commit.name) for commit in commits_dir.glob("[0-9]*")
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        return queries

    return run_job
