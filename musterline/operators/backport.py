"""Backfill unit-level attendance marks and headcounts into each unit's attendance groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.keys import GROUP_KEY, GROUP_NAME_KEY, MEETING_KEY, UNIT_KEY, UNIT_LEVEL
from musterline.operators.groups import get_units_with_group_names
from musterline.operators.joins import (
    filter_bloom_matches,
    lookup_join,
    exclude_bloom_matches,
    union_all,
)
from musterline.operators.marks import SHEET, from_sheets, to_sheets
from musterline.operators.registers import BLOCK, BITSET_COLUMNS, build_rosters
from musterline.sources.scratch import materialize
from musterline.sources.tables import Tables


def _expand_units_to_groups(tables: Tables, df: DataFrame) -> DataFrame:
    with_group_names = lookup_join(
        df, get_units_with_group_names(tables).select(*UNIT_KEY, "group_name"), UNIT_KEY
    )
    groups = tables.grp.select(*GROUP_KEY, "group_name")
    return lookup_join(with_group_names, groups, GROUP_NAME_KEY).drop(
        "unit_id", "group_name"
    )


def _split_unit_sheets_by_group(tables: Tables) -> DataFrame:
    """Split unit-level attendance sheets across the groups of each person's current unit."""
    unit_sheets = to_sheets(tables.attendance.where(F.col("group_id") == UNIT_LEVEL))
    group_rosters = _expand_units_to_groups(
        tables, build_rosters(tables.person, "unit_id")
    )
    return (
        unit_sheets.drop("group_id")
        .join(group_rosters, BLOCK)
        .withColumns(
            {name: bitsets.intersection(name, "roster") for name in BITSET_COLUMNS}
        )
        .where(F.col("marked") != 0)
    )


def merge_unit_marks_into_groups(tables: Tables) -> DataFrame:
    """Return deduplicated group marks with each unit mark upserted into the person's home groups.

    If a copied mark matches an existing one, only ``present`` is updated: to the OR of both values,
    or to null if either is null. Unmatched copies are inserted as new marks.
    """
    existing = to_sheets(
        tables.attendance.where(~F.col("group_id").eqNullSafe(UNIT_LEVEL))
    )
    copied = materialize(
        _split_unit_sheets_by_group(tables).select(*SHEET, *BITSET_COLUMNS)
    )
    # Align column types for the Bloom filter, which lets meetings with no copies skip the second shuffle.
    existing = union_all(existing.select(*SHEET, *BITSET_COLUMNS), copied.limit(0))
    copied = union_all(existing.limit(0), copied)
    matched = filter_bloom_matches(existing, copied, MEETING_KEY)
    sheets = union_all(matched.withColumn("is_stored", F.lit(True)), copied)
    # Each person in a block appears on at most one existing and one copied sheet per meeting.
    block_window = Window.partitionBy(*MEETING_KEY, "person_block")
    marked, present, absent = map(F.col, BITSET_COLUMNS)
    with_block_bitsets = sheets.withColumns(
        {
            "taken": F.bit_or(F.when(F.col("is_stored"), marked)).over(block_window),
            "came": F.bit_or(present).over(block_window),
            "undecided": F.bit_or(bitsets.difference(marked, present, absent)).over(
                block_window
            ),
        }
    )
    merge_exprs = {
        "marked": F.when(F.col("is_stored"), marked).otherwise(
            bitsets.difference(marked, "taken")
        ),
        "present": bitsets.difference("came", "undecided"),
        "absent": bitsets.difference(marked, "came", "undecided"),
    }
    unmatched = exclude_bloom_matches(existing, copied, MEETING_KEY)
    return from_sheets(
        union_all(with_block_bitsets.withColumns(merge_exprs), unmatched)
    )


def append_unit_headcounts(tables: Tables) -> DataFrame:
    """Return deduplicated group headcounts with unit headcounts appended and flagged as ``copied``."""
    existing = tables.group_headcount.distinct().withColumn("copied", F.lit(False))
    copied = _expand_units_to_groups(tables, tables.unit_headcount.distinct())
    if tables.rules.backport_only_uncounted:
        counted_meetings = existing.where(F.col("headcount").isNotNull())
        copied = copied.join(counted_meetings, MEETING_KEY, "anti")
    return existing.unionByName(copied.withColumn("copied", F.lit(True))).select(
        *MEETING_KEY, "headcount", "copied"
    )
