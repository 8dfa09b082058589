"""Recurring job that rolls group attendance and headcounts up to units, and its rollback."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.errors import JobPreconditionError
from musterline.keys import DAY_KEY, MARK_KEY, MEETING_KEY, UNIT_DAY_KEY, UNIT_LEVEL
from musterline.operators.headcounts import estimate_headcounts
from musterline.operators.joins import sum_by_key
from musterline.operators.marks import distinct_marks, in_date_ranges
from musterline.operators.registers import BLOCK, merge_registers, pack
from musterline.operators.rollup import build_rollup_registers, build_unit_marks
from musterline.operators.scopes import ALL_TENANTS, BY_DATE, TenantChoice, Tenants
from musterline.plans import safety_copies
from musterline.plans.safety_copies import (
    BEFORE_ROLLUP,
    PROTECTED_TABLES,
    copied,
    read_backup,
)
from musterline.sources import progress
from musterline.sources.progress import (
    BACKPORTED,
    DAYS_KNOWN,
    ROLLED_UP,
    TORN_DOWN,
    has_step,
)
from musterline.sources.scratch import materialize
from musterline.sources.store import rebalance_by_partition
from musterline.sources.tables import Tables
from musterline.sources.warehouse import (
    GROUP_MARKS,
    UNIT_MARKS,
    Target,
    Warehouse,
    open_warehouse,
)

READS = ("attendance", "person", "unit", "grp", "group_headcount", "unit_headcount")
# Metadata flag set when tenants get their groups from the install job, which backfills history.
INSTALLS_TENANTS = "installs_tenants"

log = logging.getLogger(__name__)


def _filter_ready_tenants(
    warehouse: Warehouse, tenants: Tenants, steps: DataFrame
) -> Tenants:
    """Exclude tenants that have only unit-level history and still need a backfill."""
    needs_backfill = has_step(TORN_DOWN)
    if warehouse.notes.get(INSTALLS_TENANTS):
        needs_backfill |= ~has_step(BACKPORTED) & ~has_step(ROLLED_UP)
    if pending_count := steps.where(needs_backfill).count():
        log.warning(
            "%d tenants are not rolled up until they are installed", pending_count
        )
        return Tenants(steps.where(~needs_backfill))
    return tenants


@contextmanager
def rolling_up(
    warehouse: Warehouse, tenants: Tenants, tables: Iterable[str], by_days: bool = False
) -> Iterator[tuple[Tenants, DataFrame]]:
    """Open a transaction with ``tables`` backed up, so their unit rows can be safely overwritten.

    Yields the tenants that are ready for rollup and their previously completed ``steps``.
    """
    steps = progress.of(
        warehouse, safety_copies.get_tenants_with_units(warehouse, tenants)
    )
    if progress.TABLE in warehouse:
        steps = materialize(steps)
        tenants = _filter_ready_tenants(warehouse, tenants, steps)
        steps = tenants.inside(steps)
    with warehouse.transaction():
        for table in tables:
            safety_copies.ensure_backup(warehouse, table, tenants, steps)
        completed_steps = [*map(copied, tables), ROLLED_UP, *[DAYS_KNOWN] * by_days]
        progress.update(warehouse, steps, completed_steps, undone=[DAYS_KNOWN])
        yield tenants, steps


def get_rollup_tables(warehouse: Warehouse, tenants: Tenants) -> Tables:
    """Return the tenants' tables. For large tenant sets, attendance is filtered after bit packing."""
    tables = warehouse.tables()
    return tables.of_tenants(tenants).replacing(
        attendance=tenants.near(tables.attendance)
    )


def derived_tables(
    registers: DataFrame, tables: Tables, by_date: bool = False
) -> dict[str, DataFrame]:
    """Derive unit attendance and headcounts from the registers (bitsets) of rolled-up groups.

    With ``by_date``, both outputs are repartitioned for a date-partitioned write.
    """
    # Materialize to scan attendance only once; the rollup and both parts of the estimate reuse these.
    registers = materialize(
        merge_registers(registers.drop("absent"), *MEETING_KEY, "is_attendance_group")
    )
    daily_registers = materialize(
        merge_registers(registers, *DAY_KEY).sortWithinPartitions("meet_date", *BLOCK)
    )
    headcounts = estimate_headcounts(registers, tables, daily_registers)
    return {
        UNIT_MARKS: build_unit_marks(
            registers, in_date_ranges(daily_registers) if by_date else daily_registers
        ),
        "unit_headcount": (
            rebalance_by_partition(headcounts, BY_DATE) if by_date else headcounts
        ),
    }


def derive_unit_tables(warehouse: Warehouse, tenants: Tenants = ALL_TENANTS) -> None:
    """Overwrite the tenants' unit attendance and headcounts, leaving group attendance unchanged."""
    with rolling_up(warehouse, tenants, PROTECTED_TABLES) as (tenants, _):
        tables = get_rollup_tables(warehouse, tenants)
        for name, df in derived_tables(build_rollup_registers(tables), tables).items():
            warehouse.replace_tenants(name, df, tenants)


def regenerate_unit_attendance(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Overwrite unit attendance with the rollup and return the new ``attendance``, deduplicated.

    A person is present in their unit if they were present in any rolled-up group that day, even if
    their own unit's group marked them absent. A tenant's records are backed up before its first run.
    """
    warehouse = open_warehouse(spark, source, output, READS)
    with rolling_up(warehouse, Tenants.of(tenants), ["attendance"]) as (
        ready_tenants,
        _,
    ):
        registers = build_rollup_registers(get_rollup_tables(warehouse, ready_tenants))
        warehouse.replace_tenants(
            UNIT_MARKS, build_unit_marks(registers), ready_tenants
        )
    attendance = distinct_marks(warehouse.read(GROUP_MARKS)).unionByName(
        warehouse.read(UNIT_MARKS)
    )
    return attendance.select(*MARK_KEY, "present", "checkin_id")


def regenerate_unit_headcounts(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Roll up attendance, overwrite all unit headcounts with estimates, and return the headcounts.

    A unit's estimate is the number of its people who attended any meeting plus the day's unnamed
    attendees. Both tables are committed atomically, and a tenant's rows are backed up before its
    first run. If the install job is in use, tenants that are not currently installed are skipped.
    """
    warehouse = open_warehouse(spark, source, output, READS)
    derive_unit_tables(warehouse, Tenants.of(tenants))
    return warehouse.read("unit_headcount").select(*UNIT_DAY_KEY, "headcount")


def undo_rollup(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Restore the manually entered unit attendance and headcounts from backup.

    Group attendance and tenants that were never rolled up are unchanged. Raises
    ``JobPreconditionError`` if a backup is missing. Returns distinct counts, per tenant and day, of
    the derived attendance records removed and the attendance records and headcounts restored.
    """
    warehouse = open_warehouse(spark, source, output, PROTECTED_TABLES)
    attendance = read_backup(warehouse, BEFORE_ROLLUP, "attendance").where(
        F.col("group_id") == UNIT_LEVEL
    )
    headcounts = read_backup(warehouse, BEFORE_ROLLUP, "unit_headcount")
    steps = (
        Tenants.of(tenants)
        .inside(progress.read_progress(warehouse))
        .where(has_step(ROLLED_UP))
    )
    if missing_backup := steps.where(~has_step(copied("unit_headcount"))).first():
        raise JobPreconditionError(
            f"tenant {missing_backup.tenant_id} has no safety copy of unit_headcount"
        )
    target_tenants = Tenants(steps)
    derived = target_tenants.inside(warehouse.read(UNIT_MARKS))
    with warehouse.transaction():
        warehouse.replace_tenants(
            UNIT_MARKS, target_tenants.inside(attendance), target_tenants
        )
        warehouse.replace_tenants(
            "unit_headcount", target_tenants.inside(headcounts), target_tenants
        )
        progress.update(warehouse, steps, undone=[ROLLED_UP, DAYS_KNOWN])
    return sum_by_key(
        DAY_KEY,
        merge_registers(pack(derived), *DAY_KEY).select(
            *DAY_KEY, F.bit_count("marked").alias("marks_removed")
        ),
        merge_registers(
            pack(target_tenants.inside(warehouse.read(UNIT_MARKS))), *DAY_KEY
        ).select(
            *DAY_KEY,
            F.bit_count("marked").alias("marks_restored"),
            F.bit_count("present").alias("present_restored"),
        ),
        target_tenants.inside(warehouse.read("unit_headcount"))
        .distinct()
        .select(*DAY_KEY, F.lit(1).alias("headcounts_restored")),
    )
