"""Incremental roll-up jobs that recompute only the days that have changed.

Change detection uses a fingerprint per tenant and day, never ``marked_at``. It therefore catches
late-arriving data, updated or deleted rows, and changes to the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import DAY_KEY, UNIT_DAY_KEY
from musterline.operators import fingerprints
from musterline.operators.groups import get_rollup_groups
from musterline.operators.joins import lookup_join, union_all
from musterline.operators.registers import build_registers
from musterline.operators.rollup import roll_up, build_rollup_registers
from musterline.operators.scopes import (
    ALL_TENANTS,
    BY_DATE,
    Scope,
    TenantChoice,
    Tenants,
)
from musterline.plans import rollup
from musterline.plans.safety_copies import PROTECTED_TABLES
from musterline.sources import progress
from musterline.sources.scratch import materialize
from musterline.sources.tables import Tables
from musterline.sources.warehouse import UNIT_MARKS, Target, Warehouse, open_warehouse

DAILY_ROLLUP = "daily_rollup"
DAY_FINGERPRINTS = "day_fingerprint"
# Per-job state tables holding each day's ``fingerprint`` and the ``run_no`` that last computed it.
DAILY_ROLLUP_STATE = "daily_rollup_day"
UNIT_TABLES_STATE = "unit_table_day"


def _next_run_number(warehouse: Warehouse, state_table: str) -> int:
    warehouse.note(state_table, warehouse.notes.get(state_table, 0) + 1)
    return warehouse.notes[state_table]


def _record_changed_days(
    warehouse: Warehouse,
    state_table: str,
    current: DataFrame,
    tenants: Tenants,
    *forced_days: DataFrame,
) -> Scope:
    """Store the tenants' ``current`` fingerprints; return the new, changed and deleted days."""
    previous = (
        tenants.inside(warehouse.read(state_table))
        if state_table in warehouse
        else current.limit(0)
    )
    versions = union_all(
        current,
        previous.select(*DAY_KEY, F.col("fingerprint").alias("before")),
        *(
            days.select(*DAY_KEY, F.lit("unknown").alias("before"))
            for days in forced_days
        ),
    )
    changed = materialize(
        versions.groupBy(DAY_KEY)
        .agg(F.max("fingerprint").alias("fingerprint"), F.max("before").alias("before"))
        .where("fingerprint IS DISTINCT FROM before")
        .select(
            *DAY_KEY,
            "fingerprint",
            F.lit(_next_run_number(warehouse, state_table)).alias("run_no"),
        )
    )
    days = Scope(changed.select(DAY_KEY), BY_DATE)
    warehouse.replace(state_table, changed.where("fingerprint IS NOT NULL"), days)
    return days


def _build_registers_for_days(days: Scope, tables: Tables) -> DataFrame:
    return build_registers(
        days.near(tables.attendance), get_rollup_groups(tables), days.keys
    )


def recompute_days(warehouse: Warehouse, days: Scope) -> None:
    """Recompute unit marks and headcounts for ``days``. Other dates are not read or written.

    Every affected tenant is recomputed for every affected date, since those partitions are read
    and written anyway. This avoids shuffling the marks to join them with the list of days.
    """
    tenants = Tenants(days.keys)
    tables = rollup.get_rollup_tables(warehouse, tenants)
    pruned_tables = {
        name: days.near(tables[name]) for name in ("attendance", "group_headcount")
    }
    tables = tables.replacing(**pruned_tables)
    derived = rollup.derived_tables(
        build_rollup_registers(tables), tables, by_date=True
    )
    with warehouse.transaction():
        for name, df in derived.items():
            other_tenant_rows = tenants.outside(warehouse.read_near(name, days))
            warehouse.write_partitions(
                name, union_all(other_tenant_rows, df), BY_DATE, days.partitions
            )


def redo_changed_days(warehouse: Warehouse, tenants: Tenants = ALL_TENANTS) -> None:
    """Incrementally update the tenants' unit marks and headcounts to match a full roll-up."""
    with rollup.rolling_up(warehouse, tenants, PROTECTED_TABLES, by_days=True) as (
        tenants,
        tenant_progress,
    ):
        tables = rollup.get_rollup_tables(warehouse, tenants)
        current = fingerprints.fingerprint_rollup_inputs(tables)
        is_tracked = progress.has_step(progress.DAYS_KNOWN)
        if tenant_progress.where(is_tracked).isEmpty():
            run_no = F.lit(_next_run_number(warehouse, UNIT_TABLES_STATE))
            days = current.withColumn("run_no", run_no)
            warehouse.replace_tenants(UNIT_TABLES_STATE, days, tenants)
            for name, df in rollup.derived_tables(
                build_rollup_registers(tables), tables
            ).items():
                warehouse.replace_tenants(name, df, tenants)
            return
        # Recompute all stored days for new tenants and for tenants rolled up by another job.
        untracked_tenants = Tenants(tenant_progress.where(~is_tracked))
        table_names = (UNIT_MARKS, "unit_headcount", UNIT_TABLES_STATE)
        forced_days = [
            untracked_tenants.inside(warehouse.read(name).select(DAY_KEY).distinct())
            for name in table_names
        ]
        days = _record_changed_days(
            warehouse, UNIT_TABLES_STATE, current, tenants, *forced_days
        )
        if days.partitions:
            recompute_days(warehouse, days)


def update_unit_headcounts(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Like ``regenerate_unit_headcounts``, but rewrite only the days whose inputs have changed.

    A day's inputs are its marks in rolled-up groups, its group headcounts and its attendees' units.
    Change detection scans the marks once. Returns the unit headcounts, each with the ``run_no``
    that last computed its day. Progress is committed atomically with both tables.
    """
    warehouse = open_warehouse(spark, source, output, rollup.READS)
    redo_changed_days(warehouse, Tenants.of(tenants))
    runs = warehouse.read(UNIT_TABLES_STATE).select(*DAY_KEY, "run_no")
    headcounts = lookup_join(
        warehouse.read("unit_headcount"), runs, DAY_KEY, "left", salts=2
    )
    return headcounts.select(*UNIT_DAY_KEY, "headcount", "run_no")


def roll_up_new_marks(
    spark: SparkSession, source: Target, output: str | None = None
) -> DataFrame:
    """Maintain the roll-up in a separate ``daily_rollup`` table by recomputing changed days.

    Unit marks are not modified, so this suits tenants that still enter them manually.
    ``run_no`` identifies the run that last computed a day. Progress is committed atomically with
    the rows, so an interrupted run is safe to retry.
    """
    warehouse = open_warehouse(
        spark, source, output, reads=["attendance", "unit", "grp"]
    )
    tables = warehouse.tables()
    current = fingerprints.fingerprint_registers(build_rollup_registers(tables)).drop(
        "marks"
    )
    with warehouse.transaction():
        days = _record_changed_days(warehouse, DAILY_ROLLUP_STATE, current, ALL_TENANTS)
        run_no = F.lit(warehouse.notes[DAILY_ROLLUP_STATE])
        rollup_df = roll_up(_build_registers_for_days(days, tables)).withColumn(
            "run_no", run_no
        )
        warehouse.replace(DAILY_ROLLUP, rollup_df, days)
    return warehouse.read(DAILY_ROLLUP)


def find_changed_days(
    spark: SparkSession, source: Target, output: str | None = None
) -> DataFrame:
    """Compare each day's group marks with its stored fingerprint, then update the fingerprints.

    ``day_state`` is 'new', 'changed' or 'same'. Updated and deleted marks count as changes. A day
    whose marks were all deleted is reported once, as changed, with ``marks_now`` of 0.
    """
    warehouse = open_warehouse(spark, source, output, reads=["attendance"])
    stored = warehouse.find(DAY_FINGERPRINTS)
    warehouse.write(
        DAY_FINGERPRINTS,
        fingerprints.fingerprint_daily_marks(warehouse.tables().attendance),
    )
    current = warehouse.read(DAY_FINGERPRINTS)
    previous = (current.where(F.lit(False)) if stored is None else stored).alias(
        "before"
    )
    day_state = (
        F.when(F.isnull("before.fingerprint"), "new")
        .when(F.col("before.fingerprint") == F.col("now.fingerprint"), "same")
        .otherwise("changed")
    )
    return previous.join(current.alias("now"), DAY_KEY, "full").select(
        *DAY_KEY,
        F.coalesce("before.marks", F.lit(0)).alias("marks_before"),
        F.coalesce("now.marks", F.lit(0)).alias("marks_now"),
        day_state.alias("day_state"),
    )
