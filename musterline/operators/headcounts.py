"""Estimate unit headcounts from group headcounts.

Group headcounts cannot be summed, since known people may attend several groups on the same day.
Anonymous guests (extras) are unlikely to. A meeting's extras are its headcount minus the people
marked present, and a unit's headcount is its distinct attenders plus the day's extras.

``registers`` arguments hold the registers of the roll-up groups, with ``is_attendance_group``.
If they are already merged by meeting, callers can set ``is_merged`` or pass ``daily_registers``
(the same registers merged by day) to avoid repeating those merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.keys import DAY_KEY, MEETING_KEY, UNIT_DAY_KEY
from musterline.operators.registers import (
    count_attenders_by,
    merge_registers,
    count_merged_attenders_by,
)
from musterline.sources.tables import Tables


def count_present_per_meeting(
    registers: DataFrame, is_merged: bool = False
) -> DataFrame:
    """Compute ``total_present`` for each meeting with at least one person marked present."""
    presence_registers = registers.where(F.col("present") != 0)
    return (
        (
            presence_registers
            if is_merged
            else merge_registers(presence_registers, *MEETING_KEY)
        )
        .groupBy(MEETING_KEY)
        .agg(bitsets.total("present").alias("total_present"))
    )


def count_present_per_attendance_group(registers: DataFrame) -> DataFrame:
    """Apply ``count_present_per_meeting`` to attendance groups only."""
    return count_present_per_meeting(registers.where("is_attendance_group"))


def count_present_per_unit(
    registers: DataFrame, person: DataFrame, daily_registers: DataFrame | None = None
) -> DataFrame:
    """Compute ``total_present`` per day and attenders' current ``unit_id``, which may be null."""
    if daily_registers is None:
        totals = count_attenders_by(registers, "meet_date", person, "unit_id")
    else:
        totals = count_merged_attenders_by(
            daily_registers, "meet_date", person, "unit_id"
        )
    return totals.withColumnRenamed("attenders", "total_present")


def compute_extras_per_headcount(
    meetings: DataFrame, group_headcount: DataFrame
) -> DataFrame:
    """Compute ``extras``, which may be negative or null, per meeting and distinct headcount."""
    headcounts = group_headcount.select(*MEETING_KEY, "headcount").distinct()
    return headcounts.join(meetings, MEETING_KEY).withColumn(
        "extras", F.col("headcount") - F.col("total_present")
    )


def sum_extras_per_day(
    registers: DataFrame, tables: Tables, is_merged: bool = False
) -> DataFrame:
    """Sum each day's eligible extras as ``sum_extras`` and list the terms in ``sum_explained``."""
    eligible = registers.where(
        F.col("is_attendance_group") | tables.rules.extras_of_all_groups
    )
    extras = compute_extras_per_headcount(
        count_present_per_meeting(eligible, is_merged), tables.group_headcount
    )
    terms = F.expr(
        "listagg(string(extras), '+') WITHIN GROUP (ORDER BY group_id, extras)"
    )
    return extras.groupBy(DAY_KEY).agg(
        F.sum("extras").alias("sum_extras"), terms.alias("sum_explained")
    )


def compute_headcount_breakdown(
    registers: DataFrame, tables: Tables, daily_registers: DataFrame | None = None
) -> DataFrame:
    """Return each unit's estimated headcount and its components for days that have extras.

    Extras cannot be attributed to a unit, so every unit gets the full daily total. Summing the
    estimates across a tenant's units would therefore double-count them.
    """
    return (
        count_present_per_unit(registers, tables.person, daily_registers)
        .join(
            sum_extras_per_day(
                registers, tables, is_merged=daily_registers is not None
            ),
            DAY_KEY,
        )
        .withColumn("headcount", F.col("total_present") + F.col("sum_extras"))
    )


def estimate_headcounts(
    registers: DataFrame, tables: Tables, daily_registers: DataFrame | None = None
) -> DataFrame:
    """Estimate ``headcount`` per unit and day, excluding attenders without a unit."""
    people_with_unit = tables.person.where(F.col("unit_id").isNotNull())
    breakdown = compute_headcount_breakdown(
        registers, tables.replacing(person=people_with_unit), daily_registers
    )
    return breakdown.select(*UNIT_DAY_KEY, "headcount")
