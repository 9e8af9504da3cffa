"""Plain Parquet tables for ``foreachBatch`` sinks.

Batches are replayed after a failure, so writes are idempotent: a retry overwrites whole partitions with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine import storage
from vitrine.functions.arrays import count_at_most
from vitrine.sources.tables import write_table

ROWS_PER_PARTITION = 4096

_FIRST_COHORT = "k"
_HOUR_BITS = 21


def arrival_order(event_time: Column) -> Column:
    """Return a sort key that increases with the batch timestamp, then with the hour of ``event_time``.

    The minimum over a key's rows is therefore fixed in the key's first batch. The batch timestamp is checkpointed and
    survives restarts, but the system clock must not be set back past an earlier batch.
    """
    hour = F.least(
        F.greatest(F.floor(F.unix_seconds(event_time) / 3600), F.lit(0)),
        F.lit(2**_HOUR_BITS - 1),
    )
    return F.shiftleft(F.unix_millis(F.current_timestamp()), _HOUR_BITS) + hour


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by ``batch``."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch. Readers see none of them until all are written."""
        _overwrite_partitions(
            df.withColumn("batch", F.lit(batch_id)), self.path, "batch"
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return _read(self.spark, self.path, self.schema)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, range-partitioned by ``order`` into ``cohort`` partitions.

    ``order`` lists integer SQL expressions that never change for a key. If it starts with the key's earliest
    ``arrival_order``, active keys cluster in the last few partitions, and a batch reads and rewrites only those. About
    one key in ``rows_per_folder`` is sampled by hash as a partition's lower bound and name, which keeps sizes balanced.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str]
    rows_per_folder: int = ROWS_PER_PARTITION

    def upsert(
        self,
        updates_df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``updates_df``, which is read several times and must have one row per key.

        If given, ``merge`` instead computes the affected partitions from their existing rows and ``updates_df``.
        The result is staged next to the table before the table is modified, so a replayed batch is not merged twice.
        """
        staging_path = storage.claim_table(
            self.spark, *f"{self.path}.pending".rsplit("/", 1)
        )
        if not storage.exists(
            self.spark, marker_path := f"{staging_path}/_batch-{batch_id}"
        ):
            existing_df, partitions = self._touched_by(updates_df)
            merged_df = (merge or self._replace)(existing_df, updates_df).select(
                existing_df.columns
            )
            partitioned_df = merged_df.withColumn(
                "cohort", self._cohort_among(partitions)
            )
            partitioned_df.repartition("cohort").write.parquet(
                staging_path, "overwrite"
            )
            storage.write_bytes(self.spark, marker_path, b"")
        _overwrite_partitions(
            self.spark.read.schema(f"{self.schema}, cohort string").parquet(
                staging_path
            ),
            self.path,
            "cohort",
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return _read(self.spark, self.path, self.schema)

    def _touched_by(self, updates_df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Return the existing rows of the partitions that ``updates_df`` affects, and their names after any splits."""
        paths = {
            path.rpartition("=")[2]: path
            for path in storage.glob_paths(self.spark, f"{self.path}/cohort=*")
        }
        partition_expr = self._cohort_among({_FIRST_COHORT, *paths})
        affected = {
            name for (name,) in updates_df.select(partition_expr).distinct().collect()
        }
        existing_df = self.spark.read.schema(self.schema).parquet(
            *(paths[name] for name in affected & set(paths))
        )

        sort_keys_df = existing_df.select(self._place()).union(
            updates_df.select(self._place())
        )
        sampled_df = sort_keys_df.filter(
            F.xxhash64("place") % self.rows_per_folder == 0
        )
        split_points = sorted({sort_key for (sort_key,) in sampled_df.collect()})
        # Keep the lowest split point in the first partition: dynamic overwrite would not replace an emptied partition.
        return existing_df, affected.union(
            split_points[1:] if _FIRST_COHORT in affected else split_points
        )

    def _place(self) -> Column:
        """Encode a row's ``order`` values as an order-preserving string sort key."""
        unsigned = (
            F.coalesce(F.expr(part).cast("bigint"), F.lit(0)).bitwiseXOR(-(2**63))
            for part in self.order
        )
        return F.concat(
            F.lit(_FIRST_COHORT), *(F.lpad(F.hex(part), 16, "0") for part in unsigned)
        ).alias("place")

    def _cohort_among(self, partitions: set[str]) -> Column:
        lower_bounds = F.split(F.lit(",".join(sorted(partitions))), ",")
        return F.get(
            lower_bounds,
            count_at_most(lower_bounds, self._place(), len(partitions)) - 1,
        )

    def _replace(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, list(self.keys), "left_anti").unionByName(
            updates_df
        )


@dataclass(frozen=True)
class AggregateTable:
    """A table of running counts by key, where each batch may increment any keys.

    Directory ``level-k`` holds the sums of ``2 ** k`` batches and is active when bit ``k`` of the batch count is set
    (Bentley and Saxe, 1980). Over ``n`` batches, this bounds read and write amplification by ``log n``.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def add(self, counts_df: DataFrame, batch_id: int) -> None:
        """Add a batch's counts. Batch IDs must be consecutive from 0, and already committed batches are skipped."""
        n_batches = self._n_batches()
        if batch_id > n_batches:
            raise ValueError(
                f"{self.path} holds {n_batches} batches, so batch {batch_id} cannot be the next"
            )
        if batch_id == n_batches:
            target_level = (n_batches ^ (n_batches + 1)).bit_length() - 1
            compacted_df = self._summed(
                self._levels(range(target_level)).unionByName(counts_df)
            )
            write_table(compacted_df, self.path, f"level-{target_level}")
            storage.write_bytes(
                self.spark,
                f"{self.path}/level-{target_level}/_batches-{n_batches + 1}",
                b"",
            )

    def read(self) -> DataFrame:
        """Return the totals for each key."""
        n_batches = self._n_batches()
        return self._summed(
            self._levels(
                level
                for level in range(n_batches.bit_length())
                if n_batches >> level & 1
            )
        )

    def _n_batches(self) -> int:
        return storage.get_max_numeric_suffix(
            self.spark, f"{self.path}/level-*/_batches-*"
        )

    def _levels(self, levels: Iterable[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/level-{level}" for level in levels)
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in self.keys)
        )


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    storage.claim_table(df.sparkSession, *path.rsplit("/", 1))
    df.write.partitionBy(partition_col).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, "overwrite")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    paths = [path] if storage.exists(spark, path) else []
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .select(StructType.fromDDL(schema).names)
    )
