"""Reports on each step of the headcount estimate and on the data missing from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.functions.calendar import is_recording_day
from musterline.keys import DAY_KEY, GROUP_KEY, MEETING_KEY, TENANT_KEY
from musterline.operators import headcounts
from musterline.operators.groups import attendance_groups
from musterline.operators.joins import sum_by_key, lookup_join, union_all
from musterline.operators.registers import merge_registers
from musterline.operators.rollup import build_rollup_presence
from musterline.sources.scratch import materialize
from musterline.sources.tables import Source, open_tables


def group_total_present(spark: SparkSession, source: Source) -> DataFrame:
    """Count the people marked present at each attendance group meeting."""
    return headcounts.count_present_per_attendance_group(
        build_rollup_presence(open_tables(spark, source))
    )


def group_extras(spark: SparkSession, source: Source) -> DataFrame:
    """Return the extras (headcount minus people marked present) per attendance group meeting.

    Meetings with no headcount or nobody marked present are omitted; two headcounts give two rows.
    """
    tables = open_tables(spark, source)
    return headcounts.compute_extras_per_headcount(
        group_total_present(spark, tables), tables.group_headcount
    )


def daily_extras(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each day's extras across attendance groups, with the terms as a string, e.g. '4+-1+0'."""
    tables = open_tables(spark, source)
    return headcounts.sum_extras_per_day(build_rollup_presence(tables), tables)


def unit_total_present(spark: SparkSession, source: Source) -> DataFrame:
    """Count the people who attended any roll-up group, per home unit and day."""
    tables = open_tables(spark, source)
    return headcounts.count_present_per_unit(
        build_rollup_presence(tables), tables.person
    )


def unit_headcount_explained(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each estimated unit headcount, including a row for attenders without a unit."""
    tables = open_tables(spark, source)
    return headcounts.compute_headcount_breakdown(build_rollup_presence(tables), tables)


def tenant_headcount(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total headcount per tenant and day, counting each attender and extra once.

    Unlike the unit estimates, this includes unknown people and the extras of all roll-up groups.
    """
    tables = open_tables(spark, source)
    # The join below implies this filter. Applying it to both branches lets them share one scan.
    registers = merge_registers(
        build_rollup_presence(tables).where(F.col("meet_date").isNotNull()),
        *MEETING_KEY,
    )
    block_counts = registers.groupBy(*DAY_KEY, "person_block").agg(
        bitsets.total("present").alias("present_marks"),
        F.bit_count(F.bit_or("present")).alias("attenders"),
    )
    meeting_counts = headcounts.count_present_per_meeting(registers)
    extras = headcounts.compute_extras_per_headcount(
        meeting_counts, tables.group_headcount
    )
    return sum_by_key(
        DAY_KEY, block_counts.drop("person_block"), extras.select(*DAY_KEY, "extras")
    ).withColumn("headcount", F.col("attenders") + F.col("extras"))


def incomplete_meetings(spark: SparkSession, source: Source) -> DataFrame:
    """Return scheduled meetings of active attendance groups that are missing marks or a headcount.

    These are excluded from the estimate. A group's meetings are scheduled on its recording days,
    from its first marked day to its tenant's last marked day.
    """
    tables = open_tables(spark, source)
    active_groups = attendance_groups(tables, "recording_days", "is_archived").where(
        (F.col("is_archived") == 0) & (F.col("recording_days") > 0)
    )
    marked_dates = tables.attendance.select(
        *GROUP_KEY, F.col("meet_date").alias("marked")
    )
    valid_headcounts = tables.group_headcount.where(F.col("headcount").isNotNull())
    headcount_dates = valid_headcounts.select(
        *GROUP_KEY, F.col("meet_date").alias("counted")
    )
    # The collected sets are bounded by the number of calendar days, not the number of marks.
    group_dates = materialize(
        union_all(marked_dates.distinct(), headcount_dates)
        .groupBy(GROUP_KEY)
        .agg(
            F.collect_set("marked").alias("marked"),
            F.collect_set("counted").alias("counted"),
        )
    )
    last_days = group_dates.groupBy(TENANT_KEY).agg(
        F.max(F.array_max("marked")).alias("last_day")
    )
    meet_date = F.col("meet_date")
    return (
        lookup_join(group_dates.join(active_groups, GROUP_KEY), last_days, TENANT_KEY)
        .withColumn(
            "meet_date", F.explode(F.sequence(F.array_min("marked"), "last_day"))
        )
        .where(is_recording_day("recording_days", meet_date))
        .select(
            *GROUP_KEY,
            meet_date,
            F.array_contains("marked", meet_date).alias("has_marks"),
            F.array_contains("counted", meet_date).alias("has_headcount"),
        )
        .where(~(F.col("has_marks") & F.col("has_headcount")))
    )
