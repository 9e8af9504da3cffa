"""Order-dependent operations that never sort an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.skew import materialize_for_broadcast, get_shuffle_partitions
from vitrine.storage import stage

BLOCK_BITS = 12
# Bit widths of the upper block levels. With these, no window over 64-bit values exceeds 2 ** 18 rows.
SPARSE_LEVELS = (17, 17)
# monotonically_increasing_id stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in column ``name``.

    Spark keeps only the top ``k`` rows per group in each partition before the shuffle, for any ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= k)


def first_rows(rows: DataFrame, order: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest values of ``order``.

    Merging every partition's top ``n`` in one task gets more expensive as the table grows. Instead, ``order`` alone is
    first hashed into buckets: the ``n``-th lowest bucket minimum is an upper bound that lets few extra rows through.
    """
    if n < 0:
        raise ValueError(f"the number of rows cannot be {n}")
    bucket_minima = rows.groupBy(F.pmod(F.xxhash64(order), F.lit(2 * n + 1))).agg(
        F.min(order).alias("lowest")
    )
    lowest = bucket_minima.select("lowest").dropna().orderBy("lowest").limit(n)
    upper_bound = lowest.agg(F.when(F.count("*") == n, F.max("lowest"))).scalar()
    return (
        rows.filter(F.coalesce(F.col(order) <= upper_bound, F.lit(True)))
        .orderBy(order)
        .limit(n)
    )


def first_rows_numbered(rows: DataFrame, order: str, n: int) -> DataFrame:
    """Return ``first_rows`` with a 1-based ``row_no``. Only those ``n`` rows are sorted in a single partition."""
    row_no = F.row_number().over(Window.orderBy(order)).cast("bigint")
    return first_rows(rows, order, n).withColumn("row_no", row_no)


def with_row_number(
    rows: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a global 0-based row number sorted by ``order``. Ties are broken arbitrarily.

    Each task sorts one range partition, and long runs of ties may span partitions. Only partition sizes are collected.
    The rows are staged to storage, so all downstream readers see the same numbers.
    """
    range_sorted = (
        stage(rows.withColumn(name, F.monotonically_increasing_id()), "unsorted")
        .repartitionByRange(get_shuffle_partitions(rows.sparkSession), *order, name)
        .sortWithinPartitions(*order, name)
    )
    staged = stage(
        range_sorted.withColumn(name, F.monotonically_increasing_id()), "sorted"
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(staged.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return staged.withColumn(
        name, F.lit(list(offsets))[partition_id] + F.col(name) % 2**_ROW_BITS
    )


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    initial: Column | None = None,
    block_bits: int = BLOCK_BITS,
    upper_levels: Sequence[int] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    The first ``order`` column must be a non-null integer. It splits each group into blocks of
    ``2 ** block_bits`` consecutive values, which are summed in parallel; only one total per block
    goes through the group-wide window. ``initial`` is the starting value, evaluated on the group's
    first row. Sparse order values produce almost one block per row; in that case, ``upper_levels``
    gives the bit widths used to recursively combine blocks into larger ones.
    """
    block_key = F.struct(
        *keys, F.shiftright(F.col(order[0]).cast("bigint"), block_bits).alias("_block")
    )
    keyed = rows.withColumn("_place", block_key)
    start = F.lit(0) if initial is None else F.min_by(initial, order[0])

    totals = keyed.groupBy("_place").agg(
        F.sum(value).alias("_total"), start.alias("_start")
    )
    if upper_levels:
        bits, *next_levels = upper_levels
        blocks = (
            materialize_for_broadcast(totals)
            .withColumnRenamed("_place", "_own")
            .select("*", "_own.*")
        )
        totals = with_running_total(
            blocks,
            "_after",
            F.col("_total"),
            keys,
            ["_block"],
            F.col("_start"),
            bits,
            next_levels,
        )
        totals = totals.withColumnRenamed("_own", "_place")
    else:
        group_window = Window.partitionBy(
            *(F.col("_place")[key] for key in keys)
        ).orderBy("_place._block")
        totals = totals.withColumn(
            "_after",
            F.sum("_total").over(group_window) + F.first("_start").over(group_window),
        )
    offsets = totals.select(
        "_place", (F.col("_after") - F.col("_total")).alias("_before")
    )
    block_window = (
        Window.partitionBy("_place")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        keyed.withColumn(name, F.sum(value).over(block_window))
        .join(offsets, "_place")
        .withColumn(name, F.col(name) + F.col("_before"))
        .drop("_place", "_before")
    )


def choose_sparse_levels(
    rows: DataFrame, order: str, block_bits: int = BLOCK_BITS
) -> Sequence[int]:
    """Return the ``SPARSE_LEVELS`` needed for the range of integer column ``order``. Only that column is scanned."""
    min_value, max_value = rows.agg(F.min(order), F.max(order)).first()
    excess_bits = ((max_value or 0) - (min_value or 0)).bit_length() - block_bits
    return SPARSE_LEVELS[
        : sum(excess_bits > bits for bits in accumulate(SPARSE_LEVELS))
    ]


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Compute each group's exact ``median`` of an integer column, averaging the two middle values for an even count.

    The built-in ``median`` holds all of a group's distinct values in one task's memory. This instead counts
    each value and locates the median from cumulative counts. Groups with only null values are omitted.
    """
    counts = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_n"))
    )
    block_key = F.struct(
        *keys, F.shiftright(F.col(value_col).cast("bigint"), block_bits).alias("_block")
    )
    counts = counts.withColumn("_place", block_key)

    def contains_median(count_col: str) -> Column:
        return (2 * F.col("_before") <= F.col("_all")) & (
            2 * (F.col("_before") + F.col(count_col)) >= F.col("_all")
        )

    group_window = Window.partitionBy(*(F.col("_place")[key] for key in keys))
    median_blocks = (
        counts.groupBy("_place")
        .agg(F.sum("_n").alias("_in_block"))
        .withColumn(
            "_before",
            F.sum("_in_block").over(group_window.orderBy("_place._block"))
            - F.col("_in_block"),
        )
        .withColumn("_all", F.sum("_in_block").over(group_window))
        .filter(contains_median("_in_block"))
    )
    offset_in_block = F.sum("_n").over(
        Window.partitionBy("_place").orderBy(value_col)
    ) - F.col("_n")
    return (
        counts.join(median_blocks, "_place")
        .withColumn("_before", F.col("_before") + offset_in_block)
        .filter(contains_median("_n"))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )
