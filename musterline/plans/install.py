"""The full installation, run as resumable steps with progress tracked per tenant."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.errors import JobPreconditionError
from musterline.functions import bitsets
from musterline.keys import DAY_KEY, MARK_KEY, MEETING_KEY, TENANT_KEY, UNIT_LEVEL
from musterline.operators.differences import filter_changed_partitions
from musterline.operators.joins import sum_by_key, union_all
from musterline.operators.registers import person_block, person_bitset
from musterline.operators.scopes import TenantChoice, Tenants
from musterline.plans import backport, memberships, refresh, rollup, setup
from musterline.plans.safety_copies import (
    add_to_backup,
    read_backup,
    get_tenants_in_tables,
)
from musterline.reports.installation import installation_figures
from musterline.sources import progress
from musterline.sources.progress import (
    BACKPORTED,
    DAYS_KNOWN,
    ROLLED_UP,
    TORN_DOWN,
    has_step,
)
from musterline.sources.schemas import SCHEMAS
from musterline.sources.scratch import materialize
from musterline.sources.warehouse import (
    Target,
    Warehouse,
    open_warehouse,
    get_stored_names,
)

BEFORE_INSTALL = "before_install"
# Progress flag for tenants in the backup. Unlike 'backup', it survives an installation reset.
IN_BACKUP = "in_backup"

log = logging.getLogger(__name__)


def _back_up(warehouse: Warehouse, tenants: Tenants) -> None:
    """Back up the tenants, keeping a versioned copy of the backup if it already has any of them."""
    if (
        not tenants.inside(progress.read_progress(warehouse))
        .where(has_step(IN_BACKUP))
        .isEmpty()
    ):
        for backup_name in (
            f"{name}_{BEFORE_INSTALL}" for name in get_stored_names(*SCHEMAS)
        ):
            warehouse.copy(backup_name, f"{backup_name}_{warehouse.version}")
            warehouse.remove_tenants(backup_name, tenants)
    for table in SCHEMAS:
        add_to_backup(warehouse, BEFORE_INSTALL, table, tenants)
    warehouse.note(rollup.INSTALLS_TENANTS, True)


def _create_groups(warehouse: Warehouse, tenants: Tenants) -> None:
    setup.create_attendance_groups(warehouse.spark, warehouse, tenants=tenants)


def _list_groups(warehouse: Warehouse, tenants: Tenants) -> None:
    pair_count = tenants.inside(warehouse.read(setup.UNIT_GROUP_MAP)).count()
    log.info(
        "table %s lists %d pairs of attendance group and unit",
        setup.UNIT_GROUP_MAP,
        pair_count,
    )


def _create_field(warehouse: Warehouse, tenants: Tenants) -> None:
    setup.create_secondary_field(warehouse.spark, warehouse, tenants=tenants)
    setup.register_secondary_report(warehouse.spark, warehouse, tenants=tenants)


def _backport(warehouse: Warehouse, tenants: Tenants) -> None:
    backport.backport_unit_history(warehouse.spark, warehouse, tenants=tenants)


STEPS = {
    "backup": _back_up,
    "create_groups": _create_groups,
    "list_groups": _list_groups,
    "create_field": _create_field,
    "fill_groups": memberships.refill_groups,
    BACKPORTED: _backport,
    ROLLED_UP: rollup.derive_unit_tables,
}
RUN_ONCE_STEPS = ("backup", BACKPORTED)


def _get_steps_to_run(pending_steps: list[str], step: str | None) -> list[str]:
    if step is None:
        return pending_steps
    if step not in STEPS:
        raise JobPreconditionError(
            f"unknown step {step}; the steps are {', '.join(STEPS)}"
        )
    if pending_steps and list(STEPS).index(pending_steps[0]) < list(STEPS).index(step):
        raise JobPreconditionError(f"step {pending_steps[0]} has to come before {step}")
    return [step] if step in pending_steps or step not in RUN_ONCE_STEPS else []


def install_all_steps(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    step: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Back up, create the groups and field, populate the groups, backport history and roll up.

    The steps are backup, create_groups, list_groups, create_field, fill_groups, backport and
    rollup. Each is committed atomically with its per-tenant progress. Rerunning therefore resumes
    an interrupted run, installs newly added tenants, and skips the rest. Passing ``step`` runs
    only that step, provided the preceding steps are complete.

    A tenant's backport is never repeated, and a tenant that was rolled up without one is rejected
    until the roll-up is undone. Nothing is written unless all tables pass schema validation.
    Returns each tenant's installation metrics after the run.
    """
    warehouse = open_warehouse(spark, source, output, reads=())
    selected_tenants = Tenants.of(tenants)
    warehouse.source.check_required_values(*SCHEMAS)
    if warehouse.version:
        warehouse.take_up_export(SCHEMAS)
    tenant_progress = materialize(
        progress.of(
            warehouse, get_tenants_in_tables(warehouse, SCHEMAS, selected_tenants)
        )
    )
    tenant_count, *counts = tenant_progress.agg(
        F.count("*"), *(F.count_if(has_step(s)) for s in STEPS)
    ).first()
    completed_counts = dict(zip(STEPS, counts))
    steps_to_run = _get_steps_to_run(
        [s for s in STEPS if completed_counts[s] < max(tenant_count, 1)], step
    )
    if completed_counts[ROLLED_UP]:
        backport.require_no_rollup(tenant_progress.where(~has_step(BACKPORTED)))
    for name in steps_to_run:
        log.info("installation step %s", name)
        is_partial = 0 < completed_counts[name] < tenant_count
        with warehouse.transaction():
            STEPS[name](
                warehouse,
                (
                    Tenants(tenant_progress.where(~has_step(name)))
                    if is_partial
                    else selected_tenants
                ),
            )
            progress.update(warehouse, tenant_progress, done=[IN_BACKUP, name])
    return installation_figures(spark, warehouse.tables())


def reset_installation_state(
    warehouse: Warehouse,
    tenants: Tenants,
    tenants_df: DataFrame,
    done: Sequence[str] = (),
    undone: Sequence[str] = (),
) -> None:
    """Clear the state that depends on the attendance groups, so the tenants can be reinstalled.

    ``tenants_df`` holds the same tenants as a DataFrame. ``done`` and ``undone`` are additional
    progress steps to set and clear.
    """
    with warehouse.transaction():
        for name in (setup.UNIT_GROUP_MAP, *(job.state_table for job in refresh.JOBS)):
            warehouse.remove_tenants(name, tenants)
        progress.update(
            warehouse,
            tenants_df,
            done,
            [*STEPS.keys() - {ROLLED_UP}, DAYS_KNOWN, *undone],
        )


def _diff_marks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute ``_diff_table`` for ``attendance``, comparing rows as bitsets of people."""
    is_new = F.col("is_new")
    present = F.col("present")
    marks = union_all(
        before.withColumn("is_new", F.lit(False)),
        after.withColumn("is_new", F.lit(True)),
    )
    # The roll-up replaces every day's unit marks, so pruning unchanged days only helps group marks.
    is_unit_mark = F.col("group_id").eqNullSafe(UNIT_LEVEL)
    group_marks = filter_changed_partitions(
        marks.where(~is_unit_mark), [*MARK_KEY, "present", "checkin_id"], DAY_KEY
    )
    # To handle any ``present`` value, its low bit selects the bitset and the rest is a grouping key.
    is_odd = F.getbit(present, F.lit(0)).eqNullSafe(1)
    person_bit = F.ifnull(person_bitset(), F.lit(1))
    bitset_aggs = [
        F.bit_or(F.when(in_version & has_parity, person_bit).otherwise(0)).alias(
            f"{version}_{parity}"
        )
        for version, in_version in (("old", ~is_new), ("new", is_new))
        for parity, has_parity in (("even", ~is_odd), ("odd", is_odd))
    ]

    def count_difference(left: str, right: str) -> Column:
        even, odd = (
            bitsets.difference(f"{left}_{suffix}", f"{right}_{suffix}")
            for suffix in ("even", "odd")
        )
        return F.bit_count(even) + F.bit_count(odd)

    changes = {
        "rows_removed": count_difference("old", "new"),
        "rows_returned": count_difference("new", "old"),
    }
    block_diffs = (
        group_marks.union(marks.where(is_unit_mark))
        .groupBy(*MEETING_KEY, person_block(), "checkin_id", F.shiftright(present, 1))
        .agg(*bitset_aggs)
        .withColumns(changes)
        .select("tenant_id", *changes)
    )
    totals = sum_by_key(
        TENANT_KEY,
        block_diffs,
        after.groupBy(TENANT_KEY).agg(F.count("*").alias("rows_after")),
    )
    return totals.select(
        "tenant_id", F.lit("attendance").alias("table_name"), *changes, "rows_after"
    )


def _diff_table(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    if table == "attendance":
        return _diff_marks(before, after)
    columns = [name for name in SCHEMAS[table].names if name != "marked_at"]
    return (
        union_all(
            before.select(columns),
            after.select(*columns, F.lit(True).alias("is_after")),
        )
        .groupBy(columns)
        .agg(F.count("is_after").alias("after"), F.count("*").alias("both"))
        .groupBy(TENANT_KEY)
        .agg(
            F.lit(table).alias("table_name"),
            F.count_if(F.col("after") == 0).alias("rows_removed"),
            F.count_if(F.col("after") == F.col("both")).alias("rows_returned"),
            F.sum("after").alias("rows_after"),
        )
    )


def restore_backup(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Restore all twelve tables to their state before each tenant's latest installation.

    Only the backup is required, not the export. Data entered since the backup is discarded; use
    ``adopt_export`` to revert to the current export instead. A later installation starts from
    scratch. Returns, per tenant and table, the counts of distinct rows removed and restored, and
    the resulting total row count.
    """
    warehouse = open_warehouse(spark, source, output)
    selected_tenants = Tenants.of(tenants)
    backups = {
        table: read_backup(warehouse, BEFORE_INSTALL, table) for table in SCHEMAS
    }
    before = warehouse.tables()
    tenant_progress = progress.of(
        warehouse,
        get_tenants_in_tables(warehouse, get_stored_names(*SCHEMAS), selected_tenants),
    )
    backed_up = selected_tenants.inside(progress.read_progress(warehouse)).where(
        has_step(IN_BACKUP)
    )
    if missing_tenant := tenant_progress.where(~has_step(IN_BACKUP)).first():
        if not selected_tenants.is_all:
            raise JobPreconditionError(
                f"the backup does not hold tenant {missing_tenant.tenant_id}"
            )
        selected_tenants = Tenants(backed_up)
    with warehouse.transaction():
        for name in get_stored_names(*SCHEMAS):
            warehouse.restore(name, f"{name}_{BEFORE_INSTALL}", selected_tenants)
        warehouse.remove_tenants(setup.SAVED_REPORTS, selected_tenants)
        reset_installation_state(
            warehouse, selected_tenants, backed_up, undone=[ROLLED_UP, TORN_DOWN]
        )
        warehouse.note(rollup.INSTALLS_TENANTS, not selected_tenants.is_all)
    baseline = {
        table: before[table] if table in before else backups[table] for table in SCHEMAS
    }
    after = warehouse.tables()
    return union_all(
        *(_diff_table(table, baseline[table], after[table]) for table in SCHEMAS)
    )
