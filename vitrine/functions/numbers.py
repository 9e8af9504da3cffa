"""Strict number parsing, finiteness checks and deterministic random sampling."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite, or null for null. NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def all_finite(values: Column) -> Column:
    """Return whether an array is non-empty and contains only finite, non-null values."""
    # array_contains returns null instead of false when the array contains a null.
    has_no_missing = ~F.array_contains(values, F.lit(math.nan).cast("float"))
    return F.coalesce(
        has_no_missing
        & is_finite(F.array_min(values))
        & is_finite(F.array_max(values)),
        F.lit(False),
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; return null for any other input."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def is_decimal(text: Column) -> Column:
    """Return whether ``text`` is ASCII digits with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal as a double, else null. A plain cast would also accept ``' 7'``, ``1d`` and ``NaN``."""
    return F.when(is_decimal(text), finite_or_null(text.try_cast("double")))


def standard_normal(seed: int, *key_cols: Column) -> Column:
    """Sample a standard normal value from ``seed`` and ``key_cols`` using the Box-Muller transform.

    Unlike ``randn``, the result is deterministic regardless of partitioning.
    """

    def sample_uniform(stream: int) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(stream), *key_cols), 12
        )
        return (bits + 0.5) / float(2**52)

    return F.sqrt(-2.0 * F.log(sample_uniform(0))) * F.cos(math.tau * sample_uniform(1))
