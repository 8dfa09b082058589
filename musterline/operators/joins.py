"""Skew-tolerant joins for data dominated by a single tenant, group or name."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.keys import GROUP_KEY
from musterline.sources.scratch import materialize

# Preferred salt inputs: the columns with the highest cardinality within a hot key.
SALT_COLUMNS = ("person_id", "person_block", "meet_date")
# An 8 MB filter keeps the false positive rate low for up to ten million keys.
BLOOM_FILTER_WORDS = 1 << 20
# Row limit for packed lookups: about 130 MB when broadcast, at a few 64-bit words per row.
PACKED_LOOKUP_ROWS = 1_500_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def sum_by_key(keys: list[str], *dfs: DataFrame) -> DataFrame:
    """Sum non-key columns per key across DataFrames, using one shuffle instead of outer joins."""
    combined = union_all(*dfs)
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(keys).agg(*sums)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Whether ``lookup`` is known to be within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark takes a join to be as large as the product of its sides. A lookup has no more rows than
    the tables it is made from, so the sum of their sizes is a bound too, and often far tighter.
    """
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    if threshold < 0:
        return False
    execution = lookup._jdf.queryExecution()
    inputs = execution.analyzed().collectLeaves()
    input_bytes = sum(
        inputs.apply(i).stats().sizeInBytes() for i in range(inputs.size())
    )
    return (
        input_bytes <= threshold
        or execution.optimizedPlan().stats().sizeInBytes() <= threshold
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner", salts: int = 8
) -> DataFrame:
    """Join ``df`` (inner, left, semi or anti) to a smaller table on a potentially skewed key.

    The lookup is broadcast if it fits. Otherwise each join key in ``df`` is salted into ``salts``
    buckets and the lookup is replicated for each. Because no later step can reuse a salted
    partitioning, adaptive query execution (AQE) is also free to split oversized partitions.

    ``lookup`` must not have more rows than its source tables; materialize it first if it does.
    The salt hashes two columns of ``df``, which preserves predicate pushdown and column pruning.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    non_key_cols = [name for name in df.columns if name not in on]
    non_key_cols.sort(key=lambda name: name not in SALT_COLUMNS)
    # A non-nullable salt avoids an inferred IS NOT NULL filter on the scan.
    salt = F.coalesce(F.pmod(F.hash(*non_key_cols[:2] or on), F.lit(salts)), F.lit(0))
    salt_values = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    return (
        df.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", salt_values), [*on, "_salt"], how)
        .drop("_salt")
    )


def try_broadcast_bitsets(lookup: DataFrame) -> DataFrame | None:
    """Mark a bitset lookup for broadcast. Return None if it is too large or broadcasting is off."""
    if lookup.sparkSession._jconf.autoBroadcastJoinThreshold() < 0:
        return None
    if not fits_broadcast(lookup):
        lookup = materialize(lookup)
        if lookup.count() > PACKED_LOOKUP_ROWS:
            return None
    return F.broadcast(lookup)


def try_broadcast_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame | None:
    """Broadcast join (inner, left, semi or anti) on tenant and id, or return None if not possible.

    ``lookup`` must have unique keys. If it is too large to broadcast directly, its keys are packed
    into bitsets, up to 64 per row. This requires all non-key columns to be non-nullable booleans.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    value_fields = [field for field in lookup.schema if field.name not in on]
    if df.isStreaming or any(
        field.nullable or field.dataType.typeName() != "boolean"
        for field in value_fields
    ):
        return None
    tenant_col = on[0]
    id_col = F.col(on[1])
    flags = [field.name for field in value_fields]
    block = bitsets.block_index(id_col).alias("_block")
    packed_lookup = try_broadcast_bitsets(
        lookup.groupBy(tenant_col, block).agg(
            F.bit_or(bitsets.bit_mask(id_col)).alias("_listed"),
            *(
                F.bit_or(bitsets.bit_mask(id_col, F.col(flag))).alias(flag)
                for flag in flags
            ),
        )
    )
    if packed_lookup is None:
        return None
    is_matched = bitsets.get_bit("_listed", id_col).eqNullSafe(1)
    join_filters = {
        "inner": is_matched,
        "semi": is_matched,
        "anti": ~is_matched,
        "left": F.lit(True),
    }
    flag_values = [
        F.when(is_matched, bitsets.get_bit(flag, id_col) == 1).alias(flag)
        for flag in flags
    ]
    return (
        df.select("*", block)
        .join(packed_lookup, [tenant_col, "_block"], "left")
        .where(join_filters[how])
        .select(*df.columns, *(flag_values if how in ("inner", "left") else ()))
    )


def _probe_bloom_filter(
    df: DataFrame, keys: DataFrame, on: list[str]
) -> tuple[DataFrame, Column]:
    """Return ``df`` joined to a Bloom filter of ``keys``, along with the match predicate."""
    key_hash = f"xxhash64({', '.join(on)})"
    # A non-nullable index adds no filter to the scan, so matches and non-matches can share a shuffle.
    word_index = F.expr(
        f"ifnull(pmod(shiftright({key_hash}, 18), {BLOOM_FILTER_WORDS}), 0)"
    ).alias("_word")
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    joined = df.select("*", word_index).join(bloom_filter, "_word", "left")
    return joined, F.col("_bits").bitwiseAND(mask) == mask


def filter_bloom_matches(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Keep all rows matching ``keys``, plus a few false positives, without shuffling ``df``.

    The keys are aggregated into a broadcast Bloom filter of at most ``BLOOM_FILTER_WORDS`` rows.
    The key columns must have the same types as in ``df``.
    """
    joined, might_match = _probe_bloom_filter(df, keys, on)
    return joined.where(might_match).select(df.columns)


def exclude_bloom_matches(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Return the rows that ``filter_bloom_matches`` drops. None of them match ``keys``."""
    joined, might_match = _probe_bloom_filter(df, keys, on)
    return joined.where(~might_match.eqNullSafe(True)).select(df.columns)
