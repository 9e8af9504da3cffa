"""Column name helpers and column profiling for dropdown options."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ordering import SPARSE_LEVELS, with_running_total
from vitrine.operators.skew import get_shuffle_partitions

# A HyperLogLog sketch with 2**15 registers has a standard error of about 0.6%.
SKETCH_BITS = 15


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if that creates duplicates."""
    names = [name.lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"these column names clash in lower case: {duplicates}")
    return df.toDF(*names)


def distinct_in_order(
    df: DataFrame, keys: Sequence[str], value_col: str, position_col: str
) -> DataFrame:
    """Return each group's distinct values with their ``first_pos``, numbered in that order as ``option_no``.

    Null counts as a distinct value.
    """
    first_seen = df.groupBy(*keys, value_col).agg(
        F.min(position_col).alias("first_pos")
    )
    numbered = with_running_total(
        first_seen,
        "option_no",
        F.lit(1),
        keys,
        ["first_pos", value_col],
        upper_levels=SPARSE_LEVELS,
    )
    return numbered.select(*keys, "option_no", value_col, "first_pos")


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Compute the exact ``n_nulls`` and approximate ``n_distinct`` of each column in one pass over ``df``.

    Per-partition sketches are merged in two levels, so no single task receives them all.
    """

    def build_partial_profile(name: str) -> Column:
        value = column(name)
        # Hashing lets the sketch accept any type, and normalizes NaNs and signed zeros.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        return F.struct(
            F.count_if(value.isNull()).alias("n_nulls"), sketch.alias("sketch")
        )

    def merge_profiles(index: int, name: str) -> Column:
        partial = F.col("parts")[index]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(partial["n_nulls"]), F.lit(0)).alias("n_nulls"),
            F.hll_sketch_estimate(F.hll_union_agg(partial["sketch"])).alias(
                "n_distinct"
            ),
        )

    bucket = F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    partial_profiles = df.groupBy(bucket).agg(
        F.array(*map(build_partial_profile, df.columns)).alias("parts")
    )
    profiles = partial_profiles.agg(
        F.array(*starmap(merge_profiles, enumerate(df.columns))).alias("columns")
    )
    return profiles.select(F.inline("columns"))
