"""Salting for hot keys that hashing alone cannot distribute, such as mass duplicates or rows without an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.skew import join_lookup, materialize_for_broadcast
from vitrine.storage import stage


def salt_hot_keys(df: DataFrame, hash_col: str, max_rows_per_key: int) -> DataFrame:
    """Apply a per-row salt to each 64-bit hash in ``hash_col`` that occurs more than ``max_rows_per_key`` times.

    Other rows are unchanged. If there are no hot keys, only ``hash_col`` is scanned. Otherwise rows are assigned
    ids and materialized once, so downstream readers and task retries see the same salted hashes.
    """
    hot_keys = (
        df.groupBy(hash_col)
        .agg(F.count("*").alias("_copies"))
        .filter(F.col("_copies") > max_rows_per_key)
    )
    if hot_keys.isEmpty():
        return df
    numbered = stage(
        df.withColumn("_number", F.monotonically_increasing_id()), "numbered"
    )
    joined = join_lookup(
        numbered,
        materialize_for_broadcast(hot_keys),
        [hash_col],
        salt_by=["_number"],
        how="left",
    )
    salted_hash = F.when(F.col("_copies").isNull(), F.col(hash_col)).otherwise(
        F.xxhash64(hash_col, "_number")
    )
    return joined.withColumn(hash_col, salted_hash).select(df.columns)
