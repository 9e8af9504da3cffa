"""Archive app logs as they arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitrine.operators import logs
from vitrine.operators.skew import get_shuffle_partitions
from vitrine.sources.archive import (
    PARTITION_COLUMNS,
    read_archive,
    with_partition_columns,
)
from vitrine.storage import make_folder
from vitrine.streaming.sinks import StreamJob

RECORD_SCHEMA = "file_id bigint, line_no bigint, app_name string, period timestamp, ts timestamp, level string, message string"


class LogArchive(StreamJob):
    """Appends records of all log levels to the ``archive`` table, partitioned by period."""

    def start(
        self, files: DataFrame, period: timedelta = logs.HOUR
    ) -> list[StreamingQuery]:
        """Consume a stream of log files.

        Files are deduplicated by ID before parsing, so the archive is never read and the state is one ID per file.
        Each batch is range-partitioned by period, so a period gets write tasks in proportion to its share of the
        records: all of them if it fills the batch, and one if its volume is low.
        """
        records_df = logs.with_period(logs.parse_files(files), period).select(
            self._schema.names
        )
        # Range partitioning reads its input twice. Shuffle first so that parsing and state updates are not repeated.
        salted_df = records_df.repartition("file_id", "line_no").withColumn(
            "draw", F.xxhash64("file_id")
        )
        balanced_df = salted_df.repartitionByRange(
            get_shuffle_partitions(self.spark), "period", "draw"
        ).drop("draw")
        make_folder(self.spark, self._path)
        return [
            self._append(
                with_partition_columns(balanced_df), "archive", PARTITION_COLUMNS
            )
        ]

    def read(self) -> DataFrame:
        """Return all archived records."""
        return read_archive(self.spark, self._path, self._schema)

    @property
    def _path(self) -> str:
        return f"{self.folder}/archive"

    @property
    def _schema(self) -> StructType:
        return StructType.fromDDL(RECORD_SCHEMA)
