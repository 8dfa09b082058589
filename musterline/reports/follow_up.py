"""Per-person attendance history and follow-up reports.

A person's marked days are the days on which they have any mark in a roll-up group. They count as
present if at least one of that day's marks is present, and as absent otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.functions.calendar import month_start
from musterline.keys import DAY_KEY, PERSON_KEY, TENANT_KEY
from musterline.operators.joins import lookup_join
from musterline.operators.memberships import get_eligible_people
from musterline.operators.registers import (
    PERSON_IN_BLOCK,
    count_attenders_by,
    unpack_by_person,
    merge_registers,
)
from musterline.operators.rollup import (
    build_rollup_presence,
    build_rollup_registers,
    get_tenant_date_ranges,
)
from musterline.sources.scratch import materialize
from musterline.sources.tables import Source, open_tables


def person_attendance_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's day counts, first and last attendance, and 'P' or 'A' per marked day."""
    tables = open_tables(spark, source)
    attended_date = F.when(F.col("present") == 1, F.col("meet_date"))
    # An integer with the present flag in its lowest bit is cheaper to sort than a struct.
    encoded_days = F.sort_array(
        F.collect_list(F.unix_date("meet_date") * 2 + F.col("present"))
    )
    attendance_codes = F.transform(
        encoded_days, lambda day: F.when(day % 2 == 0, "A").otherwise("P")
    )
    history = (
        unpack_by_person(build_rollup_registers(tables), "meet_date")
        .groupBy(PERSON_IN_BLOCK)
        .agg(
            F.count("*").alias("days_marked"),
            F.sum("present").alias("days_attended"),
            F.min(attended_date).alias("first_attended"),
            F.max(attended_date).alias("last_attended"),
            F.array_join(attendance_codes, "").alias("history"),
        )
    )
    return (
        tables.person.select(PERSON_KEY)
        .join(history.drop("person_block"), PERSON_KEY, "left")
        .fillna({"days_marked": 0, "days_attended": 0, "history": ""})
    )


def low_attendance_report(
    spark: SparkSession, source: Source, weeks: int = 12, below_percent: int = 50
) -> DataFrame:
    """Return eligible people who attended less than ``below_percent`` of their recent marked days.

    The lookback period spans ``weeks`` weeks and ends on the tenant's last marked day.
    """
    tables = open_tables(spark, source)
    start_date = F.date_sub("last_day", weeks * 7 - 1).alias("start")
    tenant_starts = materialize(
        get_tenant_date_ranges(tables.attendance).select("tenant_id", start_date)
    )
    # Filter on the earliest start across tenants as a literal, so the scan can prune older dates.
    min_start_date = F.lit(
        tenant_starts.agg(F.min("start").cast("string")).first()[0]
    ).cast("date")
    marks = tables.attendance.where(F.col("meet_date") >= min_start_date)
    registers = merge_registers(
        build_rollup_registers(tables.replacing(attendance=marks)), *DAY_KEY
    ).drop("absent")
    recent_registers = lookup_join(registers, tenant_starts, TENANT_KEY).where(
        F.col("meet_date") >= F.col("start")
    )
    days_marked = F.col("days_marked")
    days_attended = F.col("days_attended")
    return (
        unpack_by_person(recent_registers, "meet_date")
        .groupBy(PERSON_IN_BLOCK)
        .agg(F.count("*").alias("days_marked"), F.sum("present").alias("days_attended"))
        .where(days_attended * 100 < days_marked * below_percent)
        .join(get_eligible_people(tables), PERSON_KEY)
        .select(*PERSON_KEY, "unit_id", days_marked, days_attended)
        .withColumn("attendance_percent", days_attended * 100 / days_marked)
    )


def absence_streaks(
    spark: SparkSession, source: Source, min_days: int = 3
) -> DataFrame:
    """Return each known person's absence streaks of at least ``min_days`` consecutive marked days.

    A streak is ``ongoing`` if it includes the person's last marked day.
    """
    tables = open_tables(spark, source)
    person_window = Window.partitionBy(PERSON_IN_BLOCK).orderBy("meet_date")
    cumulative_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        unpack_by_person(build_rollup_registers(tables), "meet_date")
        # Gaps and islands: the running attendance count is constant within an absence streak.
        .withColumns(
            {
                "run": F.sum("present").over(cumulative_window),
                "is_last": F.lead("meet_date").over(person_window).isNull(),
            }
        )
        .where(F.col("present") == 0)
        .groupBy(*PERSON_IN_BLOCK, "run")
        .agg(
            F.min("meet_date").alias("first_absent"),
            F.max("meet_date").alias("last_absent"),
            F.count("*").alias("days_absent"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .where(F.col("days_absent") >= min_days)
        .join(tables.person.select(PERSON_KEY), PERSON_KEY)
        .drop("person_block", "run")
    )


def newcomer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of each monthly newcomer cohort that attended in that and each later month.

    Newcomers are people created between their tenant's first and last marked day.
    """
    tables = open_tables(spark, source)
    people = tables.person.select(
        *PERSON_KEY, F.col("created_at").cast("date").alias("added")
    )
    newcomers = (
        lookup_join(people, get_tenant_date_ranges(tables.attendance), TENANT_KEY)
        .where(F.col("added").between(F.col("first_day"), F.col("last_day")))
        .withColumn("cohort_month", month_start("added"))
    )
    max_month_offset = F.months_between(
        month_start(F.max("last_day")), "cohort_month"
    ).cast("int")
    cohorts = (
        newcomers.groupBy("tenant_id", "cohort_month")
        .agg(F.count("*").alias("cohort_size"), max_month_offset.alias("months"))
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), "months")))
        .withColumn("month", F.add_months("cohort_month", "months_later"))
    )
    presence = build_rollup_presence(tables).withColumn(
        "month", month_start("meet_date")
    )
    attender_counts = count_attenders_by(presence, "month", newcomers, "cohort_month")
    return (
        cohorts.join(attender_counts, ["tenant_id", "cohort_month", "month"], "left")
        .fillna({"attenders": 0})
        .select("tenant_id", "cohort_month", "months_later", "cohort_size", "attenders")
        .withColumn("retention", F.col("attenders") / F.col("cohort_size"))
    )
