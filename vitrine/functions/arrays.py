"""Helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside an array lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for use in a projection so that downstream filters do not recompute it.

    Predicate pushdown inlines the projected expression into each filter, which multiplies
    the cost of parsing. Spark does not push a filter through a generator.
    """
    return F.explode(F.array(value))


def find_positions(
    values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices where ``predicate(element, index)`` is true."""
    return F.array_compact(
        F.transform(values, lambda value, index: F.when(predicate(value, index), index))
    )


def count_at_most(sorted_values: Column, value: Column, max_size: int) -> Column:
    """Count elements <= ``value`` by binary search over an ascending array of at most ``max_size`` elements."""
    strides = F.lit([2**bit for bit in range(max_size.bit_length(), -1, -1)])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            return F.when(
                F.get(sorted_values, count + stride - 1) <= target, count + stride
            ).otherwise(count)

        return F.aggregate(strides, F.lit(0), advance)

    return let(value, binary_search)
