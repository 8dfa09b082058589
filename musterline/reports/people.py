"""Reports on people: how many there are, who is eligible, and who has secondary units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.keys import PERSON_KEY, STATUS_KEY, TENANT_KEY, UNIT_KEY
from musterline.operators import secondary
from musterline.operators.groups import attendance_groups
from musterline.operators.joins import lookup_join
from musterline.operators.memberships import get_eligible_people, infer_secondary_units
from musterline.operators.numbering import with_row_numbers
from musterline.operators.registers import (
    PERSON_IN_BLOCK,
    unpack_by_person,
    build_presence_registers,
)
from musterline.operators.statuses import get_person_statuses
from musterline.sources.tables import Source, open_tables


def person_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count people per tenant, as a quick smoke test that an export is readable."""
    return (
        open_tables(spark, source)
        .person.groupBy(TENANT_KEY)
        .agg(F.count("*").alias("people"))
    )


def person_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's attendance group eligibility; ``reason`` is the first failed check."""
    tables = open_tables(spark, source)
    units = tables.unit.select(
        *UNIT_KEY, F.coalesce("recording_days", F.lit(0)).alias("days")
    )
    statuses = get_person_statuses(tables).select(
        *STATUS_KEY, F.col("require_unit").eqNullSafe(1).alias("needs_unit")
    )
    people = lookup_join(
        tables.person.select(*PERSON_KEY, "unit_id", "status_id"),
        units,
        UNIT_KEY,
        "left",
    )
    reason = (
        F.when(F.isnull("days"), "no_unit")
        .when(F.col("days") <= 0, "unit_not_recorded")
        .when(F.isnull("needs_unit"), "no_status")
        .when(~F.col("needs_unit"), "status_needs_no_unit")
        .otherwise("eligible")
    )
    return lookup_join(people, statuses, STATUS_KEY, "left").select(
        *PERSON_KEY, (reason == "eligible").alias("eligible"), reason.alias("reason")
    )


def secondary_unit_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the secondary field to distinct (person, unit) pairs, matching units by name."""
    return secondary.get_secondary_units(open_tables(spark, source))


def people_with_secondary_units(spark: SparkSession, source: Source) -> DataFrame:
    """Build the saved report of people with a secondary field value, numbered by last name."""
    tables = open_tables(spark, source)
    choices = secondary.get_secondary_choices(tables).select(
        *PERSON_KEY, "option_id", "option_value"
    )
    people = tables.person.select(*PERSON_KEY, "first_name", "last_name", "unit_id")
    home_units = tables.unit.select(*UNIT_KEY, F.col("unit_name").alias("home_unit"))
    report = lookup_join(
        choices.distinct().join(people, PERSON_KEY), home_units, UNIT_KEY, "left"
    ).select(*PERSON_KEY, "option_id", *secondary.REPORT_COLUMNS)
    return with_row_numbers(
        report, "list_position", TENANT_KEY, ["last_name", "person_id", "option_id"]
    )


def seed_secondary_units(spark: SparkSession, source: Source) -> DataFrame:
    """The secondary units that hand-kept member lists imply, to enter before those are wiped.

    Someone who has a unit and is listed in another unit's group, at any status but 'Other Unit',
    evidently goes there too. ``option_value`` is the text to pick in their field.
    """
    return infer_secondary_units(open_tables(spark, source))


def suggest_secondary_units(
    spark: SparkSession, source: Source, min_days: int = 4, min_share: float = 0.25
) -> DataFrame:
    """Suggest secondary units for eligible people who regularly attend another unit.

    The unit must account for at least ``min_days`` days and ``min_share`` of their attended days.
    """
    tables = open_tables(spark, source)
    presence = build_presence_registers(
        tables.attendance, attendance_groups(tables, "group_name")
    )
    person_window = Window.partitionBy(PERSON_IN_BLOCK)
    days_at_unit = F.col("days_there")
    candidates = (
        unpack_by_person(presence, "meet_date", "group_name")
        .withColumn("nth_day", F.dense_rank().over(person_window.orderBy("meet_date")))
        .groupBy(*PERSON_IN_BLOCK, "group_name")
        .agg(F.count("*").alias("days_there"), F.max("nth_day").alias("nth_day"))
        .withColumn(
            "days_anywhere", F.max("nth_day").over(person_window).cast("bigint")
        )
        .where(
            (days_at_unit >= min_days)
            & (days_at_unit >= F.col("days_anywhere") * min_share)
        )
        .select(*PERSON_KEY, "group_name", "days_there", "days_anywhere")
    )
    return secondary.find_unselected_units(
        tables, candidates, get_eligible_people(tables)
    ).select(*PERSON_KEY, "unit_id", "days_there", "days_anywhere")
