"""Quick tests of membership, for sets that are too large to be searched from end to end for every row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.arrays import let

MAX_FILTER_BYTES = 2**22

_TREE_LEVELS = 3
# Seven bits of each byte of a filter are used, so that it can be read as an ASCII character.
_BITS_PER_FILTER_BYTE = 7


def build_hash_tree(values: Column) -> Column:
    """An array as nested arrays, branching by hash, whose leaves hold about the fourth root of its size."""

    def split(held: Column, width: Column, level: int) -> Column:
        def child(number: Column) -> Column:
            own = F.filter(
                held, lambda value: _branch_index(value, level, width) == number
            )
            return (
                own
                if level + 1 == _TREE_LEVELS
                else let(own, lambda part: split(part, width, level + 1))
            )

        return F.transform(F.sequence(F.lit(0), width - 1), child)

    return let(
        F.ceil((F.size(values) + 1) ** 0.25).cast("int"),
        lambda width: split(values, width, 0),
    )


def tree_contains(tree: Column, value: Column) -> Column:
    """Whether a ``hash_tree`` holds ``value``, which must be of the same type. This stays in generated code."""
    node = tree
    for level in range(_TREE_LEVELS):
        node = node[_branch_index(value, level, F.array_size(tree))]
    return F.array_contains(node, value)


def build_hash_filter(rows: DataFrame, digest: Column) -> bytes:
    """A bitmap of the 64-bit ``digest`` of all rows, with a few bytes for each and ``MAX_FILTER_BYTES`` at most.

    A full one only lets more through.
    """
    marks = rows.select(
        F.pmod(digest, F.lit(MAX_FILTER_BYTES)).alias("byte"),
        _bit_index(digest).alias("bit"),
    )
    marked = (
        marks.groupBy("byte")
        .agg(F.expr("bit_or(shiftleft(1, bit))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(
        min(MAX_FILTER_BYTES, 2 << len(marked).bit_length()), dtype=np.uint8
    )
    np.bitwise_or.at(
        bitmap,
        marked["byte"].to_numpy() % len(bitmap),
        marked["bits"].to_numpy().astype(np.uint8),
    )
    return bitmap.tobytes()


def may_contain(bitmap: bytes, digest: Column) -> Column:
    """True for every digest that went into a ``hash_filter``, and for a few others."""
    byte = F.substring(
        F.lit(bitmap), F.pmod(digest, F.lit(len(bitmap))).cast("int") + 1, 1
    )
    return F.bit_get(F.ascii(byte.cast("string")), _bit_index(digest)) == 1


def _branch_index(value: Column, level: int, width: Column) -> Column:
    return F.pmod(F.hash(value, F.lit(level)), width)


def _bit_index(digest: Column) -> Column:
    return F.pmod(digest, F.lit(_BITS_PER_FILTER_BYTE)).cast("int")
