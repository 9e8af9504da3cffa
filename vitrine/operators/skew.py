"""Join and partitioning utilities for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.storage import stage

ROWS_PER_SHARD = 2_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for an explicit shuffle."""
    return max(
        _get_sql_conf(spark).numShufflePartitions(),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is derived from its input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def materialize_for_broadcast(summary: DataFrame) -> DataFrame:
    """Materialize ``summary`` if needed, so that Spark knows its size and can broadcast it when small.

    Spark estimates an aggregate to be about as large as its input. If that estimate exceeds the broadcast
    threshold, it is written out, which is far cheaper than shuffling the large table it is joined back to.
    """
    return summary if fits_broadcast(summary) else stage(summary, "summary")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is too small for the scan to use all of them.

    Use before expensive per-row processing. Large inputs are returned unchanged.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_size_bytes(df)
        > n_cores * _get_sql_conf(spark).filesMaxPartitionBytes()
    ):
        return df
    return df.repartition(n_cores) if 0 < len(df.inputFiles()) < n_cores else df


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Return the keys frequent enough to need salting, each with its shard count, ``n_shards``.

    The result has at most one row per shuffle partition. A key ranked below that limit cannot have
    more rows than an average partition.
    """
    return find_hot_keys_from_counts(
        df.groupBy(*keys).agg(F.count("*").alias("_n_rows")),
        keys,
        "_n_rows",
        rows_per_shard,
    )


def find_hot_keys_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Like ``find_hot_keys``, but use precomputed ``counts``: one row per key, with its row count in ``count_col``."""
    n_partitions = get_shuffle_partitions(counts.sparkSession)
    return (
        counts.select(
            *keys, F.ceil(F.col(count_col) / rows_per_shard).alias("n_shards")
        )
        .filter(F.col("n_shards") > 1)
        .orderBy(F.desc("n_shards"), *keys)
        .limit(n_partitions)
        .withColumn(
            "n_shards", F.least("n_shards", F.lit(4 * n_partitions)).cast("int")
        )
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    A lookup within the broadcast threshold is broadcast, which avoids shuffling ``df``.
    Otherwise the join is salted: each hot key's rows are sharded by a hash of the ``salt_by`` columns,
    and its lookup rows are replicated to every shard. Adaptive query execution (AQE) cannot do this when
    the lookup is an aggregate on the join keys. After salting, both sides are plain shuffles, so AQE can
    still split partitions skewed by duplicate rows, which also share their ``salt_by`` values.

    Pass ``hot`` if the hot keys can be found more cheaply than by counting the rows of ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join is inner, left, left_semi or left_anti, not {how!r}"
        )
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)

    hot = find_hot_keys(df, keys) if hot is None else hot
    shard_counts = F.broadcast(
        hot.select(F.struct(*keys).alias("_key"), F.col("n_shards").alias("_shards"))
    )
    n_shards = F.coalesce("_shards", F.lit(1))

    def with_shard(side_df: DataFrame, shard_expr) -> DataFrame:
        # Struct comparison is null-safe on its fields, so skewed null keys are salted too.
        joined_df = side_df.join(shard_counts, F.struct(*keys) == F.col("_key"), "left")
        return joined_df.withColumn("_shard", shard_expr).drop("_key", "_shards")

    salted_df = with_shard(df, F.pmod(F.xxhash64(*salt_by), n_shards).cast("int"))
    replicated_lookup = with_shard(
        lookup, F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_shard"], how).drop("_shard")


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
