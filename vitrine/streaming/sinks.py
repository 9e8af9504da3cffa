"""Exactly-once sinks on plain Parquet.

Streams that append to a single table use Spark's file sink. Streams that write multiple tables or
update rows use ``foreachBatch`` with the table classes in this package's ``tables`` module.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitrine import storage
from vitrine.session import by_default
from vitrine.sources.buckets import get_or_init_bucket_count, estimate_bucket_count
from vitrine.streaming.tables import ROWS_PER_PARTITION, KeyedTable

POLL_SECONDS = 5
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoints under ``folder``.

    With ``until_caught_up``, the job stops after processing all available input. Static lookup inputs are split into
    ``n_buckets`` buckets, estimated from their size by default. Upserted tables are split into partitions of about
    ``rows_per_folder`` rows.
    """

    spark: SparkSession
    folder: str
    until_caught_up: bool = False
    n_buckets: int | None = None
    rows_per_folder: int = ROWS_PER_PARTITION

    def _keyed(
        self, name: str, schema: str, keys: Sequence[str], order: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            keys,
            order,
            self.rows_per_folder,
        )

    def _saved_once(
        self, name: str, df: DataFrame, save: Callable[[str, int], object]
    ) -> tuple[str, int]:
        """Return the path and bucket count for the static ``df``, calling ``save`` with them on first start only."""
        folder = f"{self.folder}/{name}"
        requested_buckets = (
            estimate_bucket_count(df) if self.n_buckets is None else self.n_buckets
        )
        n_buckets = get_or_init_bucket_count(
            self.spark, f"{folder}/buckets", requested_buckets
        )
        if not storage.exists(self.spark, f"{folder}/_READY"):
            save(folder, n_buckets)
            storage.write_bytes(self.spark, f"{folder}/_READY", b"")
        return folder, n_buckets

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        return writer.trigger(availableNow=True) if self.until_caught_up else writer

    def _append(
        self, df: DataFrame, name: str, partition_cols: Sequence[str] = ()
    ) -> StreamingQuery:
        return (
            self._writer(df, name)
            .partitionBy(*partition_cols)
            .start(f"{self.folder}/{name}", format="parquet")
        )

    def _each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler`` with the new or updated rows of each micro-batch.

        The batch is staged so it can be reread and joined with adaptive query execution while state is updated once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.scratch_scope(self.spark):
                handler(storage.stage(batch_df, "batch", spark=self.spark), batch_id)

        return (
            self._writer(df, name)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for queries started in this context, unless the session is configured otherwise.

    With RocksDB, state need not fit in memory, and each batch checkpoints only the keys it changes.
    """
    return by_default(spark, ROCKSDB_SETTINGS)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all ``queries`` terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
