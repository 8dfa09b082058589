"""Attendance marks packed into bitsets, the representation used by nearly every job.

A register row covers one ``person_block`` of up to 64 people at one meeting. Its bitsets record
who was ``marked``, ``present`` and ``absent``. Several rows may cover the same block and meeting,
so always call ``merge_registers`` before counting.

A meeting's marks are stored together and a tenant's person ids are clustered. Merging therefore
shrinks the data severalfold before the shuffle and deduplicates it, and even the largest meeting
is spread over one shuffle key per block. If ids are sparse, a register holds one person and costs
the same as a single mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.keys import (
    GROUP_KEY,
    GROUP_NAME_KEY,
    MEETING_KEY,
    PERSON_KEY,
    UNIT_KEY,
    UNIT_LEVEL,
)
from musterline.operators.groups import get_units_with_group_names
from musterline.operators.joins import (
    try_broadcast_bitsets,
    fits_broadcast,
    try_broadcast_join,
    lookup_join,
)
from musterline.sources.tables import Tables

BITSET_COLUMNS = ("marked", "present", "absent")
BLOCK = ["tenant_id", "person_block"]
# Grouping key for ``unpack_by_person`` output: identifies a person and needs no extra shuffle.
PERSON_IN_BLOCK = ["tenant_id", "person_block", "person_id"]


def person_block() -> Column:
    """Return the block index of a row's ``person_id``."""
    return bitsets.block_index(F.col("person_id")).alias("person_block")


def person_bitset(condition: Column | None = None) -> Column:
    """Return the bit mask for a row's ``person_id``."""
    return bitsets.bit_mask(F.col("person_id"), condition)


def pack(marks: DataFrame, *columns: Column | str) -> DataFrame:
    """Convert each mark to a register row, keeping any additional ``columns``."""
    return marks.select(
        *MEETING_KEY,
        person_block(),
        person_bitset().alias("marked"),
        person_bitset(F.col("present") == 1).alias("present"),
        person_bitset(F.col("present") == 0).alias("absent"),
        *columns,
    )


def merge_registers(registers: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate registers to one row per ``keys`` and block, combining bitsets with bitwise OR."""
    bitset_cols = [name for name in BITSET_COLUMNS if name in registers.columns]
    return registers.groupBy(*keys, "person_block").agg(
        *bitsets.union_aggregates(*bitset_cols)
    )


def join_packed(
    registers: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Apply ``lookup_join`` to unmerged registers, merging batch input first if it must shuffle."""
    if not registers.isStreaming and not fits_broadcast(lookup):
        registers = merge_registers(registers, *MEETING_KEY)
    return lookup_join(registers, lookup, on, how)


def build_registers(
    marks: DataFrame, groups: DataFrame, scope: DataFrame | None = None
) -> DataFrame:
    """Build registers for the given groups, including the non-key columns of ``groups``.

    ``scope`` restricts the result to the tenants, or tenant-date pairs, that it contains.
    """
    registers = pack(marks.where(F.col("group_id") != UNIT_LEVEL))
    # Later joins infer this filter for some consumers; applying it here lets all share one scan.
    registers = registers.where("meet_date IS NOT NULL AND person_block IS NOT NULL")
    if scope is not None:
        registers = join_packed(registers, scope, scope.columns, "semi")
    joined = try_broadcast_join(registers, groups, GROUP_KEY, "inner")
    return join_packed(registers, groups, GROUP_KEY) if joined is None else joined


def build_presence_registers(marks: DataFrame, groups: DataFrame) -> DataFrame:
    """Apply ``build_registers`` to present marks only."""
    return build_registers(marks.where(F.col("present") == 1), groups)


def unpack_registers(registers: DataFrame, bitset_col: str, *flags: str) -> DataFrame:
    """Explode ``bitset_col`` to one row per ``person_id``, decoding ``flags`` bitsets to 1 or 0."""
    bit_position = F.col("_place")
    return (
        registers.where(F.col(bitset_col) != 0)
        .withColumn("_place", F.explode(bitsets.bit_span(bitset_col)))
        .where(bitsets.get_bit(bitset_col, bit_position) == 1)
        .withColumns(
            {
                "person_id": F.shiftleft("person_block", bitsets.BLOCK_SHIFT)
                + bit_position,
                **{flag: bitsets.get_bit(flag, bit_position) for flag in flags},
            }
        )
        .drop("_place")
    )


def repartition_by_block(registers: DataFrame, *keys: str) -> DataFrame:
    """Repartition registers by block and ``keys`` before unpacking.

    The partition count is fixed because adaptive query execution would base it on the packed size.
    """
    num_partitions = int(
        registers.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return registers.repartition(num_partitions, *BLOCK, *keys)


def unpack_by_person(registers: DataFrame, *keys: str) -> DataFrame:
    """Return one row per marked person and ``keys``, with ``present`` as 1 or 0.

    Rows are unpacked after repartitioning by block. Aggregates and windows over
    ``PERSON_IN_BLOCK`` reuse that partitioning, so individual marks are never shuffled.
    """
    partitioned = repartition_by_block(merge_registers(registers, "tenant_id", *keys))
    return unpack_registers(partitioned, "marked", "present").select(
        *PERSON_IN_BLOCK, *keys, "present"
    )


def build_rosters(people: DataFrame, *keys: str) -> DataFrame:
    """Pack people into a ``roster`` bitset per tenant, ``keys`` and block."""
    return people.groupBy("tenant_id", *keys, person_block()).agg(
        F.bit_or(person_bitset()).alias("roster")
    )


def count_attenders_by(
    registers: DataFrame, period_col: str, people: DataFrame, dimension_col: str
) -> DataFrame:
    """Count distinct ``people`` present per ``period_col`` and ``dimension_col``, as ``attenders``.

    ``period_col`` is a column of ``registers`` and ``dimension_col`` is a column of ``people``.
    Zero counts are omitted.
    """
    return count_merged_attenders_by(
        merge_registers(registers, "tenant_id", period_col),
        period_col,
        people,
        dimension_col,
    )


def count_merged_attenders_by(
    merged: DataFrame, period_col: str, people: DataFrame, dimension_col: str
) -> DataFrame:
    """Like ``count_attenders_by``, for registers already merged by tenant and ``period_col``."""
    return (
        merged.join(build_rosters(people, dimension_col), BLOCK)
        .where(bitsets.intersection("present", "roster") != 0)
        .groupBy("tenant_id", period_col, dimension_col)
        .agg(
            bitsets.total(bitsets.intersection("present", "roster")).alias("attenders")
        )
    )


def with_home_unit_members(registers: DataFrame, tables: Tables) -> DataFrame:
    """Add ``residents``, a bitset of people whose home unit maps to the row's ``group_name``."""
    home_groups = lookup_join(
        tables.person.select(*PERSON_KEY, "unit_id"),
        get_units_with_group_names(tables).select(*UNIT_KEY, "group_name"),
        UNIT_KEY,
    )
    return (
        registers.join(
            build_rosters(home_groups, "group_name"),
            [*GROUP_NAME_KEY, "person_block"],
            "left",
        )
        .withColumn("residents", F.coalesce("roster", F.lit(0)))
        .drop("roster")
    )


def with_unknown_references(registers: DataFrame, tables: Tables) -> DataFrame:
    """Add a ``strangers`` bitset of unknown marked people and flag unknown groups as ``is_stray``."""
    groups = tables.grp.select(*GROUP_KEY, F.lit(True).alias("is_known"))
    if (joined := try_broadcast_join(registers, groups, GROUP_KEY, "left")) is None:
        joined = lookup_join(registers, groups, GROUP_KEY, "left")
    if (rosters := try_broadcast_bitsets(build_rosters(tables.person))) is None:
        rosters = build_rosters(tables.person)
    return joined.join(rosters, BLOCK, "left").select(
        *registers.columns,
        bitsets.difference("marked", "roster").alias("strangers"),
        (F.isnull("is_known") & (F.col("group_id") != UNIT_LEVEL)).alias("is_stray"),
    )


def count_distinct_bitsets(
    df: DataFrame, keys: list[str], **sets: tuple[Column, Column]
) -> DataFrame:
    """Compute exact distinct counts for several sets per ``keys`` in a single pass.

    Each set is a (block, bitset) pair of columns. The output column ``<name>`` holds its distinct
    count, and ``<name>_with_repeats`` holds its total count including duplicates across rows.
    """
    entries = [
        F.struct(
            F.lit(set_index).alias("kind"),
            block.cast("bigint").alias("block"),
            bits.alias("bits"),
        )
        for set_index, (block, bits) in enumerate(sets.values())
    ]
    block_counts = (
        df.select(*keys, F.inline(F.array(*entries)))
        .groupBy(*keys, "kind", "block")
        .agg(
            F.bit_count(F.bit_or("bits")).alias("once"),
            bitsets.total("bits").alias("each"),
        )
    )
    aggregates = [
        F.sum(F.when(F.col("kind") == set_index, F.col(count_col))).alias(name + suffix)
        for set_index, name in enumerate(sets)
        for count_col, suffix in (("once", ""), ("each", "_with_repeats"))
    ]
    return block_counts.groupBy(keys).agg(*aggregates)
