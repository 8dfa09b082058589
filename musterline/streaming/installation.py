"""Streaming job that keeps the warehouse's own tables up to date after an installation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.errors import JobPreconditionError
from musterline.functions import bitsets
from musterline.keys import DAY_KEY, PERSON_KEY, UNIT_LEVEL
from musterline.operators.joins import union_all
from musterline.operators.memberships import rebuild_memberships
from musterline.operators.registers import BLOCK, merge_registers, build_rosters
from musterline.operators.rollup import build_rollup_presence
from musterline.operators.scopes import BY_DATE, BY_TENANT, Scope, Tenants
from musterline.plans.incremental import UNIT_TABLES_STATE, recompute_days
from musterline.plans.rollup import get_rollup_tables
from musterline.reports.installation import installation_figures
from musterline.sources import progress
from musterline.sources.progress import BACKPORTED, DAYS_KNOWN, ROLLED_UP, has_step
from musterline.sources.scratch import materialize
from musterline.sources.warehouse import Warehouse
from musterline.streaming.live_table import StreamSource, LiveJob

STREAMED_TABLES = ("person", "custom_field_value", "attendance", "group_headcount")


class LiveInstallation(LiveJob):
    """Maintains ``membership``, unit marks and ``unit_headcount`` for installed tenants.

    Incoming rows identify which people and days to recompute. These are recomputed from the tables
    that the batch jobs use, so no mark is stored twice and the backported history is included.
    Tenants that are not installed are skipped.
    """

    name = "live_installation"

    def changes(self) -> DataFrame:
        if progress.TABLE not in self.warehouse:
            raise JobPreconditionError(
                f"there is no installation in {self.warehouse.folder}"
            )
        return union_all(
            self.arriving("person").select(PERSON_KEY),
            self.arriving("custom_field_value").select(PERSON_KEY),
            self.arriving("attendance")
            .where(F.col("group_id") != UNIT_LEVEL)
            .select(DAY_KEY),
            self.arriving("group_headcount").select(DAY_KEY),
        )

    def apply(self, batch_df: DataFrame) -> None:
        # Reopen the warehouse for each micro-batch, so that batch jobs can run in between.
        warehouse = self.warehouse = Warehouse(
            self.spark, self.warehouse.folder, self.export
        )
        installed_tenants = progress.read_progress(warehouse).where(
            has_step(BACKPORTED) & has_step(ROLLED_UP)
        )
        affected_keys = materialize(
            Tenants(installed_tenants).inside(batch_df.distinct())
        )
        person_scope = Scope(affected_keys.select(PERSON_KEY).dropna(), BY_TENANT)
        day_scope = Scope(affected_keys.select(DAY_KEY).dropna(), BY_DATE)
        with warehouse.transaction():
            warehouse.take_up_export(STREAMED_TABLES, day_scope.partitions)
            if person_scope.partitions:
                self._place(person_scope)
                attended_days = self._days_attended_by(person_scope.keys, day_scope)
                day_scope = Scope(
                    materialize(day_scope.keys.union(attended_days).distinct()), BY_DATE
                )
            if day_scope.partitions:
                recompute_days(warehouse, day_scope)
                if UNIT_TABLES_STATE in warehouse:
                    tenants = day_scope.keys.select("tenant_id").distinct()
                    progress.update(warehouse, tenants, undone=[DAYS_KNOWN])

    def result(self) -> DataFrame:
        return installation_figures(self.spark, self.warehouse.tables())

    def _place(self, person_scope: Scope) -> None:
        tables = self.warehouse.tables(Tenants(person_scope.keys))
        scoped_tables = {
            name: person_scope.inside(tables[name]) for name in ("person", "membership")
        }
        memberships = rebuild_memberships(tables.replacing(**scoped_tables))
        self.warehouse.replace("membership", memberships, person_scope)

    def _days_attended_by(self, people: DataFrame, pending_days: Scope) -> DataFrame:
        """Return the days whose headcounts change if these people are new or have changed unit.

        Days that will already be recomputed along with ``pending_days`` are excluded.
        """
        tables = get_rollup_tables(self.warehouse, Tenants(people))
        other_date_marks = tables.attendance.where(
            ~BY_DATE.among(pending_days.partitions)
        )
        marks = other_date_marks.union(
            Tenants(pending_days.keys).outside(pending_days.near(tables.attendance))
        )
        presence = merge_registers(
            build_rollup_presence(tables.replacing(attendance=marks)), *DAY_KEY
        )
        matched_df = presence.join(build_rosters(people), BLOCK).where(
            bitsets.intersection("present", "roster") != 0
        )
        return matched_df.select(DAY_KEY)


def stream_installed_tables(
    spark: SparkSession,
    source: StreamSource,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the installed memberships, unit marks and unit headcounts as rows arrive."""
    return LiveInstallation(spark, source, output, files_per_batch).run(every)
