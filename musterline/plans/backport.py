"""One-off job that migrates unit-level history into the attendance groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterline.errors import JobPreconditionError
from musterline.keys import MARK_KEY
from musterline.operators import backport
from musterline.operators.marks import distinct_marks
from musterline.operators.scopes import TenantChoice, Tenants
from musterline.plans.rollup import READS
from musterline.plans.safety_copies import get_tenants_with_units
from musterline.sources import progress
from musterline.sources.warehouse import GROUP_MARKS, UNIT_MARKS, Target, open_warehouse


def require_no_rollup(tenant_progress: DataFrame) -> None:
    """Raise if any tenant in ``tenant_progress`` has unit marks generated by the roll-up."""
    if rolled_up_tenant := tenant_progress.where(
        progress.has_step(progress.ROLLED_UP)
    ).first():
        raise JobPreconditionError(
            f"the roll-up has run for tenant {rolled_up_tenant.tenant_id}: a backport would now mark visitors "
            "as present at home as well, so undo the roll-up first"
        )


def backport_unit_history(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Merge unit marks and unit headcounts into the attendance groups; return ``attendance``.

    Each mark is merged into the groups of the person's current unit; on conflict, present takes
    precedence. Both tables are committed atomically. Raises if a tenant's unit marks were
    generated by the roll-up.
    """
    warehouse = open_warehouse(spark, source, output, READS)
    tenants = Tenants.of(tenants)
    require_no_rollup(tenants.inside(progress.read_progress(warehouse)))
    tables = warehouse.tables(tenants)
    tenants_with_units = get_tenants_with_units(warehouse, tenants)
    with warehouse.transaction():
        headcounts = backport.append_unit_headcounts(tables)
        warehouse.replace_tenants("group_headcount", headcounts, tenants)
        progress.update(
            warehouse,
            tenants_with_units,
            [progress.BACKPORTED],
            undone=[progress.TORN_DOWN],
        )
        warehouse.replace_tenants(
            GROUP_MARKS, backport.merge_unit_marks_into_groups(tables), tenants
        )
    marks = warehouse.read(GROUP_MARKS).unionByName(
        distinct_marks(warehouse.read(UNIT_MARKS))
    )
    return marks.select(*MARK_KEY, "present", "checkin_id")


def backport_headcounts(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Append each unit headcount to its unit's attendance groups; return ``group_headcount``.

    Rows are never merged, even if the group already has a headcount for that day. ``copied`` flags
    the appended rows.
    """
    input_tables = ["unit", "grp", "group_headcount", "unit_headcount"]
    warehouse = open_warehouse(spark, source, output, input_tables)
    tenants = Tenants.of(tenants)
    require_no_rollup(tenants.inside(progress.read_progress(warehouse)))
    headcounts = backport.append_unit_headcounts(warehouse.tables(tenants))
    warehouse.replace_tenants("group_headcount", headcounts, tenants)
    return warehouse.read("group_headcount")
