"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct and add ``working_cols`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and append ``result_cols``, replacing any with the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
