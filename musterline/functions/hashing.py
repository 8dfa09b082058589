"""Order-independent fingerprint of a set of rows, with support for partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEEDS = (1, 2)
EMPTY_FINGERPRINT = "0" * 16 * len(SEEDS)


def set_fingerprint(columns: Sequence[str], only_if: Column | None = None) -> Column:
    """Aggregate rows into a 128-bit hex fingerprint. Rows must be distinct on ``columns``.

    Whole-row hashes are XORed, so the result is independent of row order and partitioning but
    changes when values move between rows or columns. Spark's hash skips nulls, so each value is
    prefixed with a null flag to distinguish a null from any value and from a null in another column.
    """
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    hex_parts = []
    for seed in SEEDS:
        row_hash = F.xxhash64(F.lit(seed), *hash_inputs)
        if only_if is not None:
            row_hash = F.when(only_if, row_hash).otherwise(0)
        hex_parts.append(F.lpad(F.hex(F.bit_xor(row_hash)), 16, "0"))
    return F.concat(*hex_parts)
