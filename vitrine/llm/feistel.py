"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network (Black and Rogaway, 2002): each round shifts every other symbol by a
pseudorandom function of the remaining symbols. This is a bijection on any product of ranges, so cycle walking is
not needed. Each value is encrypted, incremented by one and decrypted. All values therefore form a single cycle in
a secret order, with no fixed points or shorter cycles.
Intended for pseudonymization; this is not a certified cipher such as FF1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.arrays import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A family of permutations derived from ``key``. Set ``inverse`` to reverse them."""

    key: str
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column, domain: Column) -> Column:
        """Apply the permutation to an array of integers in ``[0, radix)``. Each ``domain`` has its own permutation."""

        def apply_permutation(params: Column) -> Column:
            encrypted = _apply_rounds(
                symbols.cast("array<bigint>"), params["radices"], params["tweak"], 1
            )
            shifted = let(
                encrypted,
                lambda value: _add_with_carry(
                    value, params["radices"], -1 if self.inverse else 1
                ),
            )
            return _apply_rounds(shifted, params["radices"], params["tweak"], -1)

        tweak = F.concat_ws(":", F.lit(self.key), domain, radices.cast("array<string>"))
        return let(
            F.struct(tweak.alias("tweak"), radices.alias("radices")), apply_permutation
        )


def _add_with_carry(symbols: Column, radices: Column, step: int) -> Column:
    """Add 1 or -1 to a little-endian mixed-radix number, wrapping around on overflow or underflow."""
    stops_carry = F.zip_with(
        symbols, radices, lambda symbol, radix: (symbol + step).between(0, radix - 1)
    )

    def apply_step(n_changed: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.pmod(
                symbol + step * (i < n_changed).cast("int"), radices[i]
            ),
        )

    return let(F.array_position(F.array_append(stops_carry, True), True), apply_step)


def _apply_rounds(
    symbols: Column, radices: Column, tweak: Column, direction: int
) -> Column:
    def apply_round(state: Column, round_idx: Column) -> Column:
        fixed_symbols = F.filter(state, lambda _, i: (i + round_idx) % 2 == 1).cast(
            "array<string>"
        )
        digest = F.sha2(
            F.concat_ws(":", tweak, round_idx.cast("string"), fixed_symbols), 256
        )

        def shift_symbol(seed: Column, symbol: Column, i: Column) -> Column:
            shift = direction * F.shiftrightunsigned(F.xxhash64(seed, i), 2)
            return F.when((i + round_idx) % 2 == 1, symbol).otherwise(
                F.pmod(symbol + shift, radices[i])
            )

        return let(
            digest,
            lambda seed: F.transform(
                state, lambda symbol, i: shift_symbol(seed, symbol, i)
            ),
        )

    return F.aggregate(F.lit(list(range(ROUNDS))[::direction]), symbols, apply_round)
