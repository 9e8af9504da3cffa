"""Parquet tables partitioned by the hash bucket of a key, so key lookups read only the matching partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators.skew import estimate_size_bytes
from vitrine.storage import glob_paths, write_bytes

BYTES_PER_BUCKET = 16 * 2**20
MAX_BUCKETS = 2**16


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate how many buckets of ``BYTES_PER_BUCKET`` are needed for ``rows``, up to ``MAX_BUCKETS``."""
    return min(estimate_size_bytes(rows) // BYTES_PER_BUCKET + 1, MAX_BUCKETS)


def get_or_init_bucket_count(spark: SparkSession, folder: str, n_buckets: int) -> int:
    """Return the bucket count, stored as the name of an empty marker file in ``folder``. The first call sets it."""
    if marker_paths := glob_paths(spark, f"{folder}/[0-9]*"):
        return int(marker_paths[0].rpartition("/")[2])
    if n_buckets < 1:
        raise ValueError(f"the number of buckets must be at least 1, not {n_buckets}")
    write_bytes(spark, f"{folder}/{n_buckets}", b"")
    return n_buckets


def by_bucket(rows: DataFrame, keys: Sequence[str], n_buckets: int) -> DataFrame:
    """Add a ``bucket`` column and rebalance on it, so a small bucket is written to one file and a large one to many."""
    return rows.withColumn("bucket", _bucket_id(keys, n_buckets)).hint(
        "rebalance", "bucket"
    )


def collect_bucket_ids(
    rows: DataFrame, keys: Sequence[str], n_buckets: int
) -> set[int]:
    """Collect the distinct bucket IDs of the keys in ``rows``."""
    return {
        bucket_id
        for (bucket_id,) in rows.select(_bucket_id(keys, n_buckets))
        .distinct()
        .collect()
    }


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bucket_ids: Collection[int],
) -> DataFrame:
    """Read the given buckets, skipping any that do not exist. Files in other buckets are not listed."""
    bucket_paths = [
        folder
        for folder in glob_paths(spark, f"{path}/bucket=*")
        if int(folder.split("=")[-1]) in bucket_ids
    ]
    return spark.read.schema(schema).parquet(*bucket_paths)


def _bucket_id(keys: Sequence[str], n_buckets: int) -> Column:
    # Cast keys to string so the hash does not depend on integer width.
    return F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in keys)), F.lit(n_buckets)
    ).cast("int")
