"""Integer bitsets stored as 64-bit words.

A value is stored in block ``value >> 6`` at bit ``value & 63``. Bitsets are merged with ``bit_or``,
which ignores duplicates and is partially aggregated before a shuffle, so exact distinct counts need
no ``distinct`` step. Adjacent values share a word; sparse values take one word each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SHIFT = 6
BLOCK_SIZE = 1 << BLOCK_SHIFT


def _place(value: Column) -> Column:
    return value.bitwiseAND(BLOCK_SIZE - 1).cast("int")


def block_index(value: Column) -> Column:
    """Return the index of the block that contains ``value``."""
    return F.shiftright(value, BLOCK_SHIFT)


def bit_mask(value: Column, only_if: Column | None = None) -> Column:
    """Return a word with only this value's bit set, or 0 where ``only_if`` is false or null."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _place(value))
    return bit if only_if is None else F.when(only_if, bit).otherwise(0)


def get_bit(bits: str, value: Column) -> Column:
    """Return 1 if ``value`` is set in ``bits``, the word for its block, and 0 otherwise."""
    return F.getbit(bits, _place(value)).cast("int")


def bit_span(bits: str) -> Column:
    """Return the positions from the lowest to the highest set bit. The end may be one too high."""
    lowest = f"ifnull(bit_count(~{bits} & try_subtract({bits}, 1)), {BLOCK_SIZE - 1})"
    highest = f"least(int(log2({bits}) + 1e-9), {BLOCK_SIZE - 1})"
    return F.expr(f"sequence({lowest}, {highest})")


def intersection(left: str, right: str) -> Column:
    """Return the bits that are set in both words."""
    return F.col(left).bitwiseAND(F.col(right))


def difference(bits: Column | str, *others: Column | str) -> Column:
    """Return the bits set in ``bits`` but in none of ``others``, whose nulls count as empty."""
    remaining = F.col(bits) if isinstance(bits, str) else bits
    for other in others:
        remaining = remaining.bitwiseAND(F.bitwise_not(F.zeroifnull(other)))
    return remaining


def union_aggregates(*columns: str) -> list[Column]:
    """Return a ``bit_or`` aggregate for each column, aliased to the column's name."""
    return [F.bit_or(name).alias(name) for name in columns]


def total(bits: Column | str) -> Column:
    """Return an aggregate that counts the set bits across all words."""
    return F.sum(F.bit_count(bits))
