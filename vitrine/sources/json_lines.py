"""Writer for JSON Lines, the batch request format used by model endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.storage import claim_table


def write_json_lines(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or overwrite the JSON Lines export ``name`` in ``folder``, one line per row, and read it back."""
    path = claim_table(df.sparkSession, folder, name)
    df.write.json(path, mode="overwrite")
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")
