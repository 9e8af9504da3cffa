"""Named tables in the session catalog.

Tables are external and stored in their database's folder, so even with an in-memory catalog, a later session
can recover the data under the same name. Replacing a table alternates between two locations. Each location is
marked with an increasing generation number once its write completes.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine import storage
from vitrine.operators.ordering import first_rows


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create ``database`` if it does not exist, at ``location`` or by default in the session's warehouse."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
    if location is not None:
        statement += (
            f" LOCATION {_quote_sql_literal(storage.qualify_path(spark, location))}"
        )
    spark.sql(statement, args={"database": database})


def new_database(spark: SparkSession) -> str:
    """Create an empty database in a new shared folder, and return its name."""
    database = f"vitrine_{uuid.uuid4().hex}"
    ensure_database(spark, database, storage.new_folder(spark, "database"))
    return database


def ensure_table(
    spark: SparkSession, table: str, schema: StructType | str, path: str | None = None
) -> DataFrame:
    """Return ``table``, creating it at ``path`` or in its database's folder if needed. Existing data is preserved."""
    if not spark.catalog.tableExists(table):
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        location = storage.qualify_path(
            spark, path or _claim_path(spark, _get_generation_paths(spark, table)[0])
        )
        storage.make_folder(spark, location)
        spark.catalog.createTable(
            table, location, source="parquet", schema=table_schema
        )
    return spark.table(table)


def register_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register existing Parquet files as an external table without copying them, and return the table."""
    return spark.catalog.createTable(
        table, path=storage.qualify_path(spark, path), source="parquet"
    )


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Create or replace ``table`` with the data and schema of ``df``, and return the table.

    The new data is written to the inactive location before the catalog is updated to point to it. This lets ``df``
    read from the table itself, and a failure at any step leaves the table with either the old or the new data.
    """
    spark = df.sparkSession
    metadata = _get_table_metadata(spark, table)
    generation_paths = _get_generation_paths(spark, table)
    # A managed table's location is owned by the catalog and is deleted when the table is dropped.
    if metadata.get("type") == "EXTERNAL" and metadata["location"] in generation_paths:
        _claim_path(spark, metadata["location"])
    target_path = _claim_path(
        spark,
        next(
            path
            for path in reversed(generation_paths)
            if path != metadata.get("location")
        ),
    )
    generation = _get_generation(spark, generation_paths[0]) + 1
    df.write.parquet(target_path, "overwrite")
    storage.write_bytes(spark, f"{target_path}/_generation-{generation}", b"")

    if not metadata:
        return register_table(spark, table, target_path)
    is_unpartitioned_external_parquet = (
        metadata["type"],
        metadata.get("provider"),
        metadata.get("partition_columns"),
    ) == ("EXTERNAL", "parquet", None)
    if (
        is_unpartitioned_external_parquet
        and "bucket_columns" not in metadata
        and spark.table(table).dtypes == df.dtypes
    ):
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) SET LOCATION {_quote_sql_literal(target_path)}",
            args={"table": table},
        )
    else:
        _swap_table_definition(spark, table, target_path)
    return spark.table(table)


def snapshot_table(
    df: DataFrame, table: str, order: str, n_rows: int = 100
) -> DataFrame:
    """Create or replace a small sample table from the first ``n_rows`` rows of ``df``, and return the table."""
    return replace_table(first_rows(df, order, n_rows), table)


def append_rows(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to an existing table, matching columns by name, and return the table."""
    spark = df.sparkSession
    df.to(spark.table(table).schema).write.insertInto(table)
    return spark.table(table)


def _swap_table_definition(spark: SparkSession, table: str, path: str) -> None:
    """Re-register ``table`` at ``path``, keeping the old definition as a backup to restore on failure.

    This is needed because no single statement can change both the schema and the location.
    """
    rename_sql = "ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)"
    backup_table = f"{table}_replaced_{uuid.uuid4().hex[:8]}"
    spark.sql(rename_sql, args=[table, backup_table])
    try:
        register_table(spark, table, path)
    except BaseException:
        spark.sql(rename_sql, args=[backup_table, table])
        raise
    spark.sql("DROP TABLE IDENTIFIER(?)", args=[backup_table])


def _get_table_metadata(spark: SparkSession, table: str) -> dict:
    """Return the catalog metadata for ``table``, or an empty dict if it does not exist."""
    if not spark.catalog.tableExists(table):
        return {}
    metadata = json.loads(
        spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?) AS JSON", args=[table]
        ).first()[0]
    )
    if "location" not in metadata:
        raise ValueError(f"{table} is not a table of stored rows")
    return metadata | {"location": storage.qualify_path(spark, metadata["location"])}


def _get_generation_paths(spark: SparkSession, table: str) -> list[str]:
    """Return the table's two locations in its database, with the latest completed generation first."""
    database, _, name = table.rpartition(".")
    database_path = storage.qualify_path(
        spark,
        spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri,
    )
    return sorted(
        (f"{database_path}/{name}", f"{database_path}/{name}.twin"),
        key=lambda path: -_get_generation(spark, path),
    )


def _get_generation(spark: SparkSession, path: str) -> int:
    return storage.get_max_numeric_suffix(spark, f"{path}/_generation-*")


def _claim_path(spark: SparkSession, path: str) -> str:
    return storage.claim_table(spark, *path.rsplit("/", 1))


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
