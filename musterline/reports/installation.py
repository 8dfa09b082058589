"""Per-tenant and per-person summary statistics of the tables after the jobs have run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import (
    DAY_KEY,
    GROUP_KEY,
    MEETING_KEY,
    PERSON_KEY,
    TENANT_KEY,
    UNIT_KEY,
    UNIT_LEVEL,
)
from musterline.operators.groups import (
    attendance_groups,
    filter_to_attendance_groups,
    get_units_with_group_names,
)
from musterline.operators.joins import sum_by_key, lookup_join
from musterline.operators.registers import (
    PERSON_IN_BLOCK,
    unpack_by_person,
    merge_registers,
    pack,
    build_registers,
)
from musterline.operators.statuses import with_member_status
from musterline.sources.tables import Source, open_tables


def installation_figures(spark: SparkSession, source: Source) -> DataFrame:
    """Count the groups, memberships, marks and headcounts of each tenant that has units."""
    tables = open_tables(spark, source)
    groups = attendance_groups(tables)
    group_marks = merge_registers(
        build_registers(tables.attendance, groups), *MEETING_KEY
    )
    unit_marks = merge_registers(
        pack(tables.attendance.where(F.col("group_id") == UNIT_LEVEL)), *DAY_KEY
    )
    members = filter_to_attendance_groups(tables, tables.membership).distinct()
    one = F.lit(1)
    totals = sum_by_key(
        TENANT_KEY,
        tables.unit.select("tenant_id", one.alias("units")),
        groups.select("tenant_id", one.alias("attendance_groups")),
        members.select("tenant_id", one.alias("memberships")),
        group_marks.select("tenant_id", F.bit_count("marked").alias("group_marks")),
        unit_marks.select(
            "tenant_id",
            F.bit_count("marked").alias("unit_marks"),
            F.bit_count("present").alias("unit_present"),
        ),
        tables.unit_headcount.distinct().select(
            "tenant_id",
            one.alias("headcount_rows"),
            F.col("headcount").alias("headcount_sum"),
        ),
    )
    return totals.where(F.col("units") > 0).drop("units")


def person_figures(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's status in their home unit's group, with membership and unit mark counts.

    ``home_label`` is null if they are not in that group. If they have several labels, the first in
    sort order is used.
    """
    tables = open_tables(spark, source)
    members = lookup_join(
        tables.membership, attendance_groups(tables, "group_name"), GROUP_KEY
    )
    memberships_by_group_name = (
        with_member_status(tables, members.distinct())
        .groupBy(*PERSON_KEY, "group_name")
        .agg(F.min("status_label").alias("label"), F.count("*").alias("rows"))
    )
    home_units = get_units_with_group_names(tables).select(
        *UNIT_KEY, F.col("group_name").alias("home_group_name")
    )
    people = lookup_join(
        tables.person.select(*PERSON_KEY, "unit_id"), home_units, UNIT_KEY, "left"
    )
    mark_counts = (
        unpack_by_person(
            pack(tables.attendance.where(F.col("group_id") == UNIT_LEVEL)), "meet_date"
        )
        .groupBy(PERSON_IN_BLOCK)
        .agg(F.count("*").alias("unit_marks"), F.sum("present").alias("unit_present"))
    )
    home_label = F.when(F.col("group_name") == F.col("home_group_name"), F.col("label"))
    return (
        people.join(memberships_by_group_name, PERSON_KEY, "left")
        .groupBy(PERSON_KEY)
        .agg(F.min(home_label).alias("home_label"), F.sum("rows").alias("memberships"))
        .join(mark_counts.drop("person_block"), PERSON_KEY, "left")
        .fillna(0, ["memberships", "unit_marks", "unit_present"])
    )
