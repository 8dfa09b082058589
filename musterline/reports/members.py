"""Attendance group membership reports: printable lists and dry runs."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import GROUP_KEY, MEMBER_KEY, PERSON_KEY
from musterline.operators.groups import attendance_groups, filter_to_attendance_groups
from musterline.operators.memberships import (
    build_attendance_memberships,
    get_latest_member_statuses,
)
from musterline.operators.numbering import with_row_numbers
from musterline.operators.registers import (
    PERSON_IN_BLOCK,
    unpack_by_person,
    build_registers,
)
from musterline.operators.statuses import with_member_status
from musterline.rules import StatusMap
from musterline.sources.tables import Source, Tables, open_tables

# Maps the usual person status ranks to three tiers: regulars, staff, and everyone else.
THREE_TIER_STATUS_MAP = StatusMap(
    by_rank={0: "Member", 1: "Member", 2: "Member", 3: "Leader", 6: "Member"},
    default="Fringe",
)


def memberships_with_status_map(
    spark: SparkSession, source: Source, status_map: StatusMap | None = None
) -> DataFrame:
    """Preview the attendance group memberships that a status mapping would produce.

    ``status_map`` defaults to the mapping in the source's rules, then to ``THREE_TIER_STATUS_MAP``.
    To store the result, set the mapping in the rules and regenerate the memberships.
    """
    tables = open_tables(spark, source)
    resolved_map = status_map or tables.rules.status_map or THREE_TIER_STATUS_MAP
    preview_tables = Tables(
        tables.find, dataclasses.replace(tables.rules, status_map=resolved_map)
    )
    return build_attendance_memberships(preview_tables).drop("status_id")


def membership_regeneration_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the membership job and return the additions, removals and status changes."""
    tables = open_tables(spark, source)
    stored = get_latest_member_statuses(tables).select(
        *MEMBER_KEY,
        F.col("status_label").alias("old_label"),
        F.lit(True).alias("is_old"),
    )
    regenerated = build_attendance_memberships(tables).select(
        *MEMBER_KEY,
        F.col("status_label").alias("new_label"),
        F.lit(True).alias("is_new"),
    )
    change_kind = (
        F.when(F.isnull("is_old"), "added")
        .when(F.isnull("is_new"), "removed")
        .when(~F.col("old_label").eqNullSafe(F.col("new_label")), "status_changed")
    )
    return (
        stored.join(regenerated, MEMBER_KEY, "full")
        .select(*MEMBER_KEY, change_kind.alias("change_kind"), "old_label", "new_label")
        .where(F.col("change_kind").isNotNull())
    )


def _get_members_with_status(tables: Tables, status_column: str) -> DataFrame:
    members = filter_to_attendance_groups(
        tables, tables.membership.select(*MEMBER_KEY, "status_id")
    )
    return with_member_status(tables, members, status_column)


def marking_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """List each attendance group's members by status rank (likeliest attenders first), then name."""
    tables = open_tables(spark, source)
    members = (
        _get_members_with_status(tables, "sort_rank")
        .groupBy(MEMBER_KEY)
        .agg(F.min("sort_rank").alias("sort_rank"))
        .join(tables.person, PERSON_KEY)
        .select(*GROUP_KEY, "person_id", "first_name", "last_name", "sort_rank")
    )
    sort_order = [
        F.asc_nulls_last(column)
        for column in ("sort_rank", "last_name", "first_name", "person_id")
    ]
    return with_row_numbers(members, "list_position", GROUP_KEY, sort_order)


def name_label_list(
    spark: SparkSession,
    source: Source,
    labels: Sequence[str] = ("Member", "Leader"),
    leader_label: str = "Leader",
) -> DataFrame:
    """Return printable name labels for attendance group members whose status is in ``labels``."""
    tables = open_tables(spark, source)
    name_parts = [F.nullif(column, F.lit("")) for column in ("first_name", "last_name")]
    return (
        _get_members_with_status(tables, "status_label")
        .where(F.col("status_label").isin(*labels))
        .groupBy(MEMBER_KEY)
        .agg(F.bool_or(F.col("status_label") == leader_label).alias("is_leader"))
        .join(tables.person, PERSON_KEY)
        .select(
            *GROUP_KEY,
            "person_id",
            F.concat_ws(" ", *name_parts).alias("label_text"),
            "is_leader",
        )
    )


def attendance_by_member_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the attendance rate per member status, to check whether status predicts attendance.

    Marks with a null ``present`` are excluded. People without a status label share a separate row.
    """
    tables = open_tables(spark, source)
    non_null_marks = tables.attendance.where(F.col("present").isNotNull())
    return (
        unpack_by_person(
            build_registers(non_null_marks, attendance_groups(tables)),
            "meet_date",
            "group_id",
        )
        .groupBy(*PERSON_IN_BLOCK, "group_id")
        .agg(F.count("*").alias("marks"), F.sum("present").alias("present_marks"))
        .join(get_latest_member_statuses(tables), MEMBER_KEY, "left")
        .groupBy("tenant_id", "status_label")
        .agg(
            F.sum("marks").alias("marks"), F.sum("present_marks").alias("present_marks")
        )
        .withColumn("attendance_rate", F.col("present_marks") / F.col("marks"))
    )
