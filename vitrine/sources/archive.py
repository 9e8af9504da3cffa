"""An append-only archive of log records, partitioned by period.

Records are stored under ``day=<UTC date>/start=<UTC time as HHmmss>``, derived from their ``period`` column.
The period is also stored in the files as a timestamp, so reads do not depend on a time zone. All runs
against the same archive must use the same period length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine import storage
from vitrine.functions.times import format_utc, utc_date
from vitrine.operators.skew import get_shuffle_partitions
from vitrine.sources.tables import append_files

PARTITION_COLUMNS = ("day", "start")


def with_partition_columns(records: DataFrame) -> DataFrame:
    """Add the ``PARTITION_COLUMNS``, derived from each record's ``period``."""
    period = F.col("period")
    time_of_day = F.replace(F.right(format_utc(period), F.lit(8)), F.lit(":"))
    return records.withColumns(
        {"day": utc_date(period).cast("string"), "start": time_of_day}
    )


def add_to_archive(
    records: DataFrame, path: str, key_columns: Sequence[str]
) -> DataFrame:
    """Append the ``records`` that are not yet archived, and return all archived records for the hours they cover.

    Reruns are idempotent, even after a failed write, and late-arriving records are added to their period's partition.
    Creates the archive if it is missing. ``records`` is evaluated more than once, so stage it if it is expensive.
    """
    spark = records.sparkSession
    existing_records = read_periods(spark, path, records.schema, records)
    new_records = records.join(existing_records, list(key_columns), "left_anti").select(
        records.columns
    )
    # Range partitioning writes a small period to a single file and spreads a large one across many tasks.
    append_files(
        with_partition_columns(
            new_records.repartitionByRange(
                get_shuffle_partitions(spark), "period", *key_columns
            )
        ),
        path,
        PARTITION_COLUMNS,
    )
    return existing_records.unionByName(new_records)


def read_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all archived records."""
    return (
        spark.read.schema(_with_partition_fields(schema))
        .parquet(path)
        .select(schema.names)
    )


def read_periods(
    spark: SparkSession, path: str, schema: StructType, requested_periods: DataFrame
) -> DataFrame:
    """Read archived records whose period starts in the same UTC hour as any ``period`` in ``requested_periods``.

    Partitions are pruned so that only the matching days are listed and only the matching hours are read. This
    collects just one 24-bit hour mask per calendar day to the driver.
    """
    day_paths = {
        folder.rpartition("=")[2]: folder
        for folder in storage.glob_paths(spark, f"{path}/day=*")
    }
    hour_bit = F.expr("shiftleft(1, int(left(start, 2)))")
    hour_masks_df = (
        with_partition_columns(requested_periods).groupBy("day").agg(F.bit_or(hour_bit))
    )
    hour_masks = {
        day: mask
        for day, mask in (hour_masks_df.collect() if day_paths else ())
        if day in day_paths
    }
    if not hour_masks:
        return spark.read.schema(schema).parquet().limit(0)
    day_records = (
        spark.read.schema(_with_partition_fields(schema))
        .option("basePath", path)
        .parquet(*map(day_paths.get, hour_masks))
    )
    mask_by_day = F.str_to_map(
        F.lit(",".join(f"{day}:{mask}" for day, mask in hour_masks.items()))
    )
    return day_records.filter(
        mask_by_day[F.col("day")].cast("int").bitwiseAND(hour_bit) != 0
    ).select(schema.names)


def _with_partition_fields(schema: StructType) -> StructType:
    return StructType(
        [*schema, *(StructField(name, StringType()) for name in PARTITION_COLUMNS)]
    )
