"""Data quality checks for late entries, mistyped headcounts and stale member lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.keys import GROUP_KEY, MEETING_KEY, MEMBER_KEY, PERSON_KEY, TENANT_KEY
from musterline.operators.groups import attendance_groups
from musterline.operators.memberships import get_eligible_people
from musterline.operators.registers import (
    merge_registers,
    pack,
    build_presence_registers,
    build_rosters,
    unpack_registers,
)
from musterline.reports.headcounts import group_extras
from musterline.sources.scratch import materialize
from musterline.sources.tables import Source, open_tables


def suspect_headcounts(
    spark: SparkSession, source: Source, factor: int = 5, min_extras: int = 20
) -> DataFrame:
    """Return anomalous group headcounts for review, since each one affects every unit's estimate.

    ``suspicion`` is the first matching rule: 'far_too_high' if the headcount is at least ``factor``
    times the number marked present and exceeds it by at least ``min_extras`` (e.g. an extra digit);
    'below_marked' if it is below that number; or 'counted_twice' if the meeting has conflicting
    headcounts, all of which are included in the estimate.
    """
    headcounts = materialize(
        group_extras(spark, source).where(F.col("headcount").isNotNull())
    )
    duplicate_keys = headcounts.groupBy(MEETING_KEY).count().where(F.col("count") > 1)
    extras = F.col("extras")
    is_inflated = (F.col("headcount") >= F.col("total_present") * factor) & (
        extras >= min_extras
    )
    anomaly_type = (
        F.when(is_inflated, "far_too_high")
        .when(extras < 0, "below_marked")
        .when(F.col("count").isNotNull(), "counted_twice")
    )
    return (
        headcounts.join(duplicate_keys, MEETING_KEY, "left")
        .select(*headcounts.columns, anomaly_type.alias("suspicion"))
        .where(F.col("suspicion").isNotNull())
    )


def marking_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Count each tenant's attendance records by the number of days between meeting and entry.

    ``share_so_far`` is the cumulative share, which shows how long a day's metrics keep changing.
    """
    delay = F.date_diff(F.col("marked_at").cast("date"), "meet_date").alias("days_late")
    tenant_window = Window.partitionBy(TENANT_KEY)
    cumulative_share = F.sum("marks").over(tenant_window.orderBy("days_late")) / F.sum(
        "marks"
    ).over(tenant_window)
    return (
        merge_registers(
            pack(open_tables(spark, source).attendance, delay),
            *MEETING_KEY,
            "days_late",
        )
        .groupBy("tenant_id", "days_late")
        .agg(bitsets.total("marked").alias("marks"))
        .withColumn("share_so_far", cumulative_share)
    )


def unlisted_attenders(spark: SparkSession, source: Source) -> DataFrame:
    """Return people marked present in an attendance group they are not a member of.

    If they are ``eligible``, the member list is just stale and the next membership rebuild adds
    them. Otherwise their person record must be corrected first.
    """
    tables = open_tables(spark, source)
    presence = merge_registers(
        build_presence_registers(tables.attendance, attendance_groups(tables)),
        *MEETING_KEY,
    )
    unlisted = presence.join(
        build_rosters(tables.membership, "group_id"),
        [*GROUP_KEY, "person_block"],
        "left",
    ).withColumn("unlisted", bitsets.difference("present", "roster"))
    return (
        unpack_registers(unlisted, "unlisted")
        .groupBy(MEMBER_KEY)
        .agg(
            F.count("*").alias("days_present"), F.max("meet_date").alias("last_present")
        )
        .join(get_eligible_people(tables), PERSON_KEY, "left")
        .withColumn("eligible", F.col("unit_id").isNotNull())
        .drop("unit_id")
    )
