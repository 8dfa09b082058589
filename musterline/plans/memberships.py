"""Recurring job that rebuilds attendance group memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import MEMBER_KEY, STATUS_KEY
from musterline.operators.memberships import rebuild_memberships
from musterline.operators.numbering import with_new_ids
from musterline.operators.scopes import ALL_TENANTS, TenantChoice, Tenants
from musterline.operators.statuses import (
    get_member_statuses,
    build_missing_member_statuses,
)
from musterline.sources.warehouse import Target, Warehouse, open_warehouse

INPUT_TABLES = (
    "unit",
    "grp",
    "person",
    "status_option",
    "membership",
    "custom_field",
    "custom_field_option",
    "custom_field_value",
)


def _add_member_statuses(
    warehouse: Warehouse, tenants: Tenants = ALL_TENANTS
) -> DataFrame:
    tables = warehouse.tables()
    missing_statuses = build_missing_member_statuses(tables.of_tenants(tenants))
    sort_columns = ["tenant_id", "status_label", "sort_rank", "is_default"]
    new_statuses = with_new_ids(missing_statuses, "status_id", tables, sort_columns)
    warehouse.add_rows("status_option", new_statuses)
    return new_statuses


def refill_groups(warehouse: Warehouse, tenants: Tenants = ALL_TENANTS) -> None:
    """Add missing member statuses and rebuild group memberships for the given tenants."""
    with warehouse.transaction():
        _add_member_statuses(warehouse, tenants)
        memberships = rebuild_memberships(warehouse.tables().of_tenants(tenants))
        warehouse.replace_tenants("membership", memberships, tenants)


def sync_member_statuses(
    spark: SparkSession, source: Target, output: str | None = None
) -> DataFrame:
    """Ensure a member status exists for 'Other Unit' and each person status that requires a unit.

    Returns all resulting member statuses, with ``is_new`` set on the added ones.
    """
    warehouse = open_warehouse(spark, source, output, INPUT_TABLES)
    existing_statuses = get_member_statuses(warehouse.tables())
    new_statuses = _add_member_statuses(warehouse)
    columns = [*STATUS_KEY, "status_label", "sort_rank", "is_default"]
    return existing_statuses.select(*columns, F.lit(False).alias("is_new")).unionByName(
        new_statuses.select(*columns, F.lit(True).alias("is_new"))
    )


def regenerate_memberships(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Rebuild every attendance group with all eligible people; return the new ``membership`` table.

    People keep their own status in the groups of their primary and secondary units and get
    'Other Unit' elsewhere, which sorts likely attendees to the top of the attendance list. Manual
    edits to these groups are overwritten; other groups are unchanged. Readers never see empty
    groups, because the old table stays in place until the new one is complete.
    """
    warehouse = open_warehouse(spark, source, output, INPUT_TABLES)
    tenants = Tenants.of(tenants)
    refill_groups(warehouse, tenants)
    memberships = tenants.inside(warehouse.read("membership"))
    return memberships.select(*MEMBER_KEY, "status_id", "status_label", "created_at")
