"""Dry-run reports on the data that the backport and roll-up would add, change or lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.functions.calendar import is_recording_day
from musterline.keys import (
    DAY_KEY,
    GROUP_KEY,
    GROUP_NAME_KEY,
    MEETING_KEY,
    PERSON_KEY,
    PERSON_DAY_KEY,
    UNIT_KEY,
    UNIT_DAY_KEY,
    UNIT_LEVEL,
)
from musterline.operators.groups import (
    get_attendance_and_other_groups,
    get_units_with_group_names,
    get_rollup_groups,
)
from musterline.operators.headcounts import estimate_headcounts
from musterline.operators.joins import lookup_join
from musterline.operators.registers import (
    PERSON_IN_BLOCK,
    BITSET_COLUMNS,
    repartition_by_block,
    join_packed,
    merge_registers,
    pack,
    build_registers,
    unpack_registers,
    with_home_unit_members,
)
from musterline.operators.rollup import build_rollup_presence
from musterline.sources.scratch import materialize
from musterline.sources.tables import Source, Tables, open_tables


def _build_unit_and_rollup_registers(tables: Tables) -> DataFrame:
    """Build the unit and roll-up group registers, with ``group_name``, in a single scan."""
    groups = get_rollup_groups(tables, "group_name")
    return join_packed(pack(tables.attendance), groups, GROUP_KEY, "left").where(
        (F.col("group_id") == UNIT_LEVEL) | F.col("is_attendance_group").isNotNull()
    )


def _align_stored_and_derived_marks(registers: DataFrame) -> DataFrame:
    """Aggregate the roll-up and ``stored_`` unit mark bitsets into one row per day and block."""
    is_unit_level = F.col("group_id") == UNIT_LEVEL
    return registers.groupBy(*DAY_KEY, "person_block").agg(
        *(
            F.bit_or(F.when(condition, F.col(column)).otherwise(0)).alias(
                prefix + column
            )
            for prefix, condition in (("", ~is_unit_level), ("stored_", is_unit_level))
            for column in BITSET_COLUMNS
        )
    )


def rollup_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each day's stored unit marks with those the roll-up would produce.

    ``differing`` and ``only_derived`` indicate a stale day. ``only_stored`` indicates marks entered
    directly on a unit, which the next roll-up deletes.
    """
    matching_count = F.bit_count(
        bitsets.intersection("present", "stored_present")
    ) + F.bit_count(
        bitsets.difference("marked", "present").bitwiseAND(F.col("stored_absent"))
    )
    overlap_count = F.bit_count(bitsets.intersection("marked", "stored_marked"))
    return (
        _align_stored_and_derived_marks(
            _build_unit_and_rollup_registers(open_tables(spark, source))
        )
        .groupBy(DAY_KEY)
        .agg(
            F.sum(matching_count).alias("agreeing"),
            F.sum(overlap_count - matching_count).alias("differing"),
            bitsets.total(bitsets.difference("stored_marked", "marked")).alias(
                "only_stored"
            ),
            bitsets.total(bitsets.difference("marked", "stored_marked")).alias(
                "only_derived"
            ),
        )
    )


def _get_people_with_home_groups(tables: Tables) -> DataFrame:
    """Return people with their unit's group name and group count, or nulls without a known unit."""
    group_counts = tables.grp.groupBy(GROUP_NAME_KEY).count()
    units = (
        get_units_with_group_names(tables)
        .join(group_counts, GROUP_NAME_KEY, "left")
        .select(
            *UNIT_KEY, "group_name", F.coalesce("count", F.lit(0)).alias("own_groups")
        )
    )
    return lookup_join(
        tables.person.select(*PERSON_KEY, "unit_id"), units, UNIT_KEY, "left"
    )


def migration_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unit-level present marks that backport and roll-up would lose, with a ``reason``.

    A mark is preserved if the person was also present in a roll-up group, or if it is copied to one
    of their unit's groups that has no null mark for them. Merging with a null mark discards it.
    """
    tables = open_tables(spark, source)
    registers = materialize(
        merge_registers(
            _build_unit_and_rollup_registers(tables), *MEETING_KEY, "group_name"
        )
    )
    at_risk_blocks = _align_stored_and_derived_marks(registers).select(
        *DAY_KEY,
        "person_block",
        bitsets.difference("stored_present", "present").alias("at_risk"),
    )
    null_marks = registers.withColumn(
        "undecided", bitsets.difference("marked", "present", "absent")
    )
    null_mark_counts = (
        unpack_registers(null_marks, "undecided")
        .groupBy(*PERSON_DAY_KEY, "group_name")
        .agg(F.count("*").alias("undecided_groups"))
    )
    people = _get_people_with_home_groups(tables).withColumn("is_known", F.lit(True))
    reason = (
        F.when(F.isnull("is_known"), "unknown_person")
        .when(F.isnull("own_groups"), "no_unit")
        .when(F.col("own_groups") == 0, "no_group")
        .when(F.col("own_groups") == F.col("undecided_groups"), "null_merge")
    )
    return (
        unpack_registers(at_risk_blocks, "at_risk")
        .join(people, PERSON_KEY, "left")
        .join(null_mark_counts, [*PERSON_DAY_KEY, "group_name"], "left")
        .select(*PERSON_DAY_KEY, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def attended_elsewhere(spark: SparkSession, source: Source) -> DataFrame:
    """Return, per day, people who missed their home unit's groups but attended another roll-up group.

    The roll-up adds these as present marks, and a later backport would incorrectly copy them to the
    home unit's groups. People whose unit has no attendance group are excluded.
    """
    tables = open_tables(spark, source)
    registers = build_registers(
        tables.attendance, get_rollup_groups(tables, "group_name")
    )
    registers = with_home_unit_members(
        merge_registers(registers, *MEETING_KEY, "group_name"), tables
    )
    day_window = Window.partitionBy(*DAY_KEY, "person_block")
    visits = registers.withColumns(
        {
            "at_home": F.bit_or(bitsets.intersection("present", "residents")).over(
                day_window
            ),
            "missed": F.bit_or(bitsets.intersection("absent", "residents")).over(
                day_window
            ),
        }
    ).withColumn("visitors", bitsets.difference("present", "at_home"))
    people = _get_people_with_home_groups(tables).where(F.col("own_groups") > 0)
    return (
        unpack_registers(visits, "visitors", "missed")
        .groupBy(*DAY_KEY, "person_block", "person_id")
        .agg(
            F.count("*").alias("groups_present"),
            F.min("group_id").alias("first_group_id"),
            (F.max("missed") == 1).alias("marked_absent_at_home"),
        )
        .join(people, PERSON_KEY, "semi")
        .select(
            *PERSON_DAY_KEY, "groups_present", "first_group_id", "marked_absent_at_home"
        )
    )


def rollup_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an extended roll-up that also includes every active group on its recording days."""
    tables = open_tables(spark, source)
    groups = get_attendance_and_other_groups(tables, F.col("is_archived") == 0).select(
        *GROUP_KEY, "is_attendance_group", "recording_days"
    )
    registers = build_registers(tables.attendance, groups).where(
        F.col("is_attendance_group") | is_recording_day("recording_days", "meet_date")
    )
    return (
        unpack_registers(
            repartition_by_block(merge_registers(registers, *MEETING_KEY), "meet_date"),
            "marked",
            "present",
        )
        .groupBy(*PERSON_IN_BLOCK, "meet_date")
        .agg(
            F.max("present").alias("present"), F.sum("present").alias("groups_present")
        )
        .select(*PERSON_DAY_KEY, "present", "groups_present")
    )


def unit_headcount_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each unit's highest manual headcount per day with the estimate that would replace it."""
    tables = open_tables(spark, source)
    stored = tables.unit_headcount.groupBy(UNIT_DAY_KEY).agg(
        F.max("headcount").cast("bigint").alias("stored_count"),
        F.lit(True).alias("is_stored"),
    )
    estimated = estimate_headcounts(build_rollup_presence(tables), tables).select(
        *UNIT_DAY_KEY,
        F.col("headcount").alias("estimated_count"),
        F.lit(True).alias("is_estimated"),
    )
    outcome = (
        F.when(F.isnull("is_estimated"), "lost")
        .when(F.isnull("is_stored"), "new")
        .when(F.col("stored_count").eqNullSafe(F.col("estimated_count")), "same")
        .otherwise("changed")
    )
    return stored.join(estimated, UNIT_DAY_KEY, "full").select(
        *UNIT_DAY_KEY,
        "stored_count",
        "estimated_count",
        (F.col("estimated_count") - F.col("stored_count")).alias("difference"),
        outcome.alias("outcome"),
    )
