"""The attendance roll-up and absence alerts, updated incrementally as marks arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.keys import DAY_KEY, MARK_KEY, PERSON_KEY, UNIT_LEVEL
from musterline.operators.groups import get_rollup_groups
from musterline.operators.joins import union_all
from musterline.operators.registers import (
    BLOCK,
    merge_registers,
    pack,
    person_block,
    build_registers,
)
from musterline.operators.rollup import unpack_daily_presence, roll_up
from musterline.operators.scopes import BY_DATE, BY_TENANT, Scope
from musterline.sources.scratch import materialize
from musterline.sources.tables import Tables
from musterline.streaming.live_table import StreamSource, StatefulLiveTable, LiveTable


def _build_daily_registers(marks: DataFrame, tables: Tables) -> DataFrame:
    return merge_registers(
        build_registers(marks, get_rollup_groups(tables)).drop("absent"), *DAY_KEY
    )


class LiveRollup(LiveTable):
    """Tracks whether each marked person attended on each day.

    Each micro-batch is ORed into the stored rows of the affected days, so no other state is needed.
    """

    name = "live_rollup"

    def changes(self) -> DataFrame:
        return self.arriving("attendance").select(*MARK_KEY, "present")

    def apply(self, batch_df: DataFrame) -> None:
        registers = _build_daily_registers(batch_df, self.tables)
        if self.name not in self.store:
            self.store.write(
                self.name,
                unpack_daily_presence(registers.sortWithinPartitions("meet_date")),
            )
            return
        registers = materialize(registers)
        day_scope = Scope(registers.select(DAY_KEY).distinct(), BY_DATE)
        stored_df = day_scope.inside(self.store.read_near(self.name, day_scope))
        stored_registers = pack(stored_df.withColumn("group_id", F.lit(UNIT_LEVEL)))
        self.store.replace(
            self.name, roll_up(union_all(registers, stored_registers)), day_scope
        )


def stream_rollup_attendance(
    spark: SparkSession,
    source: StreamSource,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Roll up marks as they arrive: ``present`` is 1 once a person is marked present that day."""
    return LiveRollup(spark, source, output, files_per_batch).run(every)


def _filter_since_last_presence(registers: DataFrame) -> DataFrame:
    """Merge registers by day and drop the marks that precede each person's latest attendance."""
    latest_first = Window.partitionBy(BLOCK).orderBy(F.desc("meet_date"))
    attended_later = F.bit_or("present").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        merge_registers(registers, *DAY_KEY)
        .withColumns(
            {
                column: bitsets.difference(column, attended_later)
                for column in ("marked", "present")
            }
        )
        .where(F.col("marked") != 0)
    )


class LiveAbsenceAlerts(StatefulLiveTable):
    """Tracks known people with at least ``min_days`` marked days since they last attended.

    The state holds each person's latest attendance and the marked days after it. Earlier marks
    cannot affect the result, however late they arrive, so they are pruned.
    """

    name = "live_absence_alerts"
    key = BLOCK
    partitioning = BY_TENANT
    min_days = 3

    def changes(self) -> DataFrame:
        return self.arriving("attendance").select(*MARK_KEY, "present")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(_build_daily_registers(batch_df, self.tables))

    def combine(self, df: DataFrame) -> DataFrame:
        return _filter_since_last_presence(df)

    def derive(self, state_df: DataFrame, tables: Tables) -> DataFrame:
        is_present = F.col("present") == 1
        return (
            unpack_daily_presence(state_df)
            .groupBy(PERSON_KEY)
            .agg(
                F.max(F.when(is_present, F.col("meet_date"))).alias("last_attended"),
                F.count_if(~is_present).alias("days_missed"),
            )
            .where(F.col("days_missed") >= self.min_days)
            .join(tables.person.select(*PERSON_KEY, person_block()), PERSON_KEY)
        )

    def result(self) -> DataFrame:
        return super().result().drop("person_block")


def stream_absence_alerts(
    spark: SparkSession,
    source: StreamSource,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """List people who missed three or more days since last attending; late marks can retract alerts."""
    return LiveAbsenceAlerts(spark, source, output, files_per_batch).run(every)
