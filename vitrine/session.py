"""Spark session setup, and distribution of this package to the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from vitrine import storage

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows that are small in bytes, such as compressed log files, can still be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single micro-batch can generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike legacy INT96, this encoding has statistics that enable data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
BYTES_PER_BATCH = 2**21

_ship_package_lock = threading.Lock()


def build_session(
    app_name: str = "vitrine",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to queries started in this context, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default the Arrow batch limit to ``BYTES_PER_BATCH``, to avoid batching thousands of large rows."""
    return by_default(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BYTES_PER_BATCH)}
    )


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application.

    Called by operators that run Python in tasks, so nothing has to be installed on the cluster.
    """
    package_dir = Path(__file__).parent
    zip_name = f"{package_dir.name}.zip"
    with _ship_package_lock:
        # If the package is not a directory, it was imported from an archive submitted with the job.
        if not package_dir.is_dir() or any(
            file.endswith(f"/{zip_name}") for file in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = (
            f"{storage.scratch_folder(spark, 'code', outlives_scope=True)}/{zip_name}"
        )
        storage.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
