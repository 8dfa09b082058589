"""Streaming counts per meeting, per unit, and per ten-minute window of ``marked_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.functions.calendar import is_after_day, window_start
from musterline.keys import GROUP_KEY, MEETING_KEY, UNIT_LEVEL
from musterline.operators.groups import filter_to_attendance_groups, get_rollup_groups
from musterline.operators.headcounts import estimate_headcounts
from musterline.operators.joins import lookup_join, union_all
from musterline.operators.registers import (
    BITSET_COLUMNS,
    merge_registers,
    pack,
    person_bitset,
)
from musterline.sources.tables import Tables
from musterline.streaming.live_table import StreamSource, StatefulLiveTable, LiveTable


def _stream_group_marks(table: LiveTable) -> DataFrame:
    return table.arriving("attendance").where(F.col("group_id") != UNIT_LEVEL)


class LiveGroupTotals(StatefulLiveTable):
    """Maintains the totals for each attendance group meeting."""

    name = "live_group_totals"

    def changes(self) -> DataFrame:
        checked_in = person_bitset(
            (F.col("present") == 1) & F.col("checkin_id").isNotNull()
        )
        return pack(
            _stream_group_marks(self), checked_in.alias("checked_in"), "marked_at"
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return filter_to_attendance_groups(self.tables, self.combine(batch_df))

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*MEETING_KEY, "person_block").agg(
            *bitsets.union_aggregates(*BITSET_COLUMNS, "checked_in"),
            F.max("marked_at").alias("marked_at"),
        )

    def derive(self, state_df: DataFrame, tables: Tables) -> DataFrame:
        marked, present, absent = map(bitsets.total, BITSET_COLUMNS)
        return state_df.groupBy(MEETING_KEY).agg(
            present.alias("total_present"),
            absent.alias("total_absent"),
            (marked - present - absent).alias("total_undecided"),
            bitsets.total("checked_in").alias("checked_in"),
            F.max("marked_at").alias("last_marked_at"),
        )


def stream_group_totals(
    spark: SparkSession,
    source: StreamSource,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count present, absent, undecided and checked-in people per meeting as marks arrive."""
    return LiveGroupTotals(spark, source, output, files_per_batch).run(every)


class LiveUnitHeadcounts(StatefulLiveTable):
    """Maintains the estimated headcount per unit and day.

    Presence registers and group headcounts share one state table, so either may arrive first.
    Headcount rows have a null ``person_block``.
    """

    name = "live_unit_headcounts"

    def changes(self) -> DataFrame:
        presence_registers = pack(
            _stream_group_marks(self).where(F.col("present") == 1)
        )
        return union_all(presence_registers, self.arriving("group_headcount"))

    def condense(self, batch_df: DataFrame) -> DataFrame:
        merged_df = merge_registers(
            batch_df.drop("marked", "absent"), *MEETING_KEY, "headcount"
        )
        return lookup_join(merged_df, get_rollup_groups(self.tables), GROUP_KEY)

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_registers(df, *MEETING_KEY, "headcount", "is_attendance_group")

    def derive(self, state_df: DataFrame, tables: Tables) -> DataFrame:
        is_headcount = F.col("person_block").isNull()
        registers = state_df.where(~is_headcount)
        headcounts = state_df.where(is_headcount)
        return estimate_headcounts(
            registers, tables.replacing(group_headcount=headcounts)
        )


def stream_unit_headcounts(
    spark: SparkSession,
    source: StreamSource,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update estimated unit headcounts as marks and group headcounts arrive independently."""
    return LiveUnitHeadcounts(spark, source, output, files_per_batch).run(every)


class LiveRefreshWindows(StatefulLiveTable):
    """Counts the group marks saved in each tumbling window, per tenant and ``meet_date``."""

    name = "live_refresh_windows"
    minutes = 10

    def changes(self) -> DataFrame:
        start = window_start("marked_at", self.minutes).alias("window_start")
        return pack(_stream_group_marks(self), start).drop("present", "absent")

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_registers(df, *MEETING_KEY, "window_start")

    def derive(self, state_df: DataFrame, tables: Tables) -> DataFrame:
        return (
            state_df.groupBy("tenant_id", "window_start", "meet_date")
            .agg(bitsets.total("marked").alias("marks"))
            .withColumn("is_late", is_after_day("window_start", "meet_date"))
        )


def stream_refresh_windows(
    spark: SparkSession,
    source: StreamSource,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group incoming marks into ten-minute windows to list the days whose roll-up is stale."""
    return LiveRefreshWindows(spark, source, output, files_per_batch).run(every)
