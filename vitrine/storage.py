"""File system helpers for the storage shared by all executors.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)
_active_scratch_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = f"file:{tempfile.mkdtemp(prefix='vitrine-')}"
    _remove_at_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, fully qualified directory path under the shared root."""
    return qualify_path(spark, f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}")


def scratch_folder(
    spark: SparkSession, label: str, outlives_scope: bool = False
) -> str:
    """Create a shared directory that is deleted when the current ``scratch_scope`` ends, or else on application exit."""
    folder = new_folder(spark, label)
    make_folder(spark, folder)
    scope = _active_scratch_scope.get()
    if scope is None or outlives_scope:
        _remove_at_exit(spark, folder)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block, so they do not accumulate in a long-running stream."""
    scratch_dirs: list[str] = []
    token = _active_scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _active_scratch_scope.reset(token)
        for folder in scratch_dirs:
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


def stage(
    rows: DataFrame,
    label: str,
    folder_per: Sequence[str] = (),
    spark: SparkSession | None = None,
) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back with ``spark`` (default: the DataFrame's session).

    This truncates the lineage, gives Spark accurate size statistics, and enables column pruning and
    partition pruning on the ``folder_per`` columns for downstream reads.
    """
    spark = spark or rows.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    rows.write.partitionBy(*folder_per).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def claim_table(spark: SparkSession, folder: str, name: str) -> str:
    """Mark the table ``name`` in ``folder`` as safe for jobs to overwrite, and return its path.

    An existing path without the ownership marker is rejected, so a wrong output directory cannot cause data loss.
    """
    path = f"{folder}/{name}"
    marker_path = f"{folder}/_{name}.vitrine"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by a job, and will not be replaced"
            )
        write_bytes(spark, marker_path, b"")
    _log.info("writing %s", path)
    return path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def get_max_numeric_suffix(spark: SparkSession, pattern: str) -> int:
    """Return the highest ``-<number>`` suffix among the paths that match a glob pattern, or 0 if none match."""
    return max(
        (int(path.rpartition("-")[2]) for path in glob_paths(spark, pattern)), default=0
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Resolve ``location`` as Spark would, to an absolute path with its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, own_folder)
    file_system.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
