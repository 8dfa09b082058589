"""Full or partial teardown of the attendance groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import CATEGORY_KEY, FIELD_KEY, TENANT_KEY
from musterline.operators.groups import (
    get_attendance_categories,
    exclude_attendance_groups,
)
from musterline.operators.joins import sum_by_key, lookup_join
from musterline.operators.secondary import (
    get_secondary_fields,
    build_secondary_sentences,
)
from musterline.operators.scopes import BY_TENANT, Scope, TenantChoice, Tenants
from musterline.plans.install import reset_installation_state
from musterline.plans.safety_copies import get_tenants_with_units
from musterline.sources.progress import TORN_DOWN
from musterline.sources.scratch import materialize
from musterline.sources.tables import Tables
from musterline.sources.warehouse import GROUP_MARKS, Target, Warehouse, open_warehouse

SENTENCES = "secondary_unit_sentence"
GROUP_TABLES = ("grp", "membership", "group_headcount", "attendance")
FIELD_TABLES = ("custom_field", "custom_field_option", "custom_field_value")


def _record_sentences(warehouse: Warehouse, tables: Tables) -> None:
    """Upsert the sentences. An overwrite would lose them once teardown has deleted the source rows."""
    sentences = build_secondary_sentences(tables)
    if SENTENCES in warehouse:
        sentences = materialize(sentences)
    warehouse.replace(
        SENTENCES, sentences, Scope(sentences.drop("sentence"), BY_TENANT)
    )


def secondary_unit_listing(
    spark: SparkSession, source: Target, output: str | None = None
) -> DataFrame:
    """Put everyone's secondary units on record as sentences, which outlast the field itself."""
    warehouse = open_warehouse(spark, source, output, reads=["person", *FIELD_TABLES])
    _record_sentences(warehouse, warehouse.tables())
    return warehouse.read(SENTENCES)


def _remove_group_rows(
    warehouse: Warehouse, snapshot: Tables, table: str, tenants: Tenants
) -> None:
    """Delete the rows of ``table`` that belong to the attendance groups in ``snapshot``."""
    if table == "attendance":
        # Unit attendance is always kept. Sort by date for data skipping and denser packing in later jobs.
        remaining_df = exclude_attendance_groups(
            snapshot, tenants.inside(warehouse.read(GROUP_MARKS))
        )
        warehouse.replace_tenants(
            GROUP_MARKS, remaining_df.sortWithinPartitions("meet_date"), tenants
        )
    else:
        warehouse.replace_tenants(
            table, exclude_attendance_groups(snapshot, snapshot[table]), tenants
        )


def _purge(warehouse: Warehouse, table: str, tenants: TenantChoice) -> DataFrame:
    tenants = Tenants.of(tenants)
    _remove_group_rows(warehouse, warehouse.tables(tenants), table, tenants)
    return warehouse.tables()[table]


def purge_group_attendance(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Delete attendance group rows from ``attendance``, e.g. to redo a bad backfill; return the rest."""
    return _purge(open_warehouse(spark, source, output), "attendance", tenants)


def purge_group_headcounts(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Delete only the attendance groups' headcounts, which a bad backfill also affects."""
    return _purge(open_warehouse(spark, source, output), "group_headcount", tenants)


def purge_group_memberships(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Clear attendance group memberships for manual re-entry, keeping the groups and their history."""
    return _purge(open_warehouse(spark, source, output), "membership", tenants)


def _get_remaining_categories(tables: Tables) -> DataFrame:
    used_categories = (
        exclude_attendance_groups(tables, tables.grp).select(CATEGORY_KEY).distinct()
    )
    unused_categories = get_attendance_categories(tables).join(
        used_categories, CATEGORY_KEY, "anti"
    )
    return tables.grp_category.join(unused_categories, CATEGORY_KEY, "anti").select(
        tables.grp_category.columns
    )


def teardown_attendance_groups(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Delete the attendance groups, their dependent rows and category, and the secondary unit field.

    The category is kept if another group uses it. Unit attendance, statuses, saved reports and
    backups are also kept. Secondary units are first archived as sentences, and all changes commit
    atomically. Returns counts of rows removed and kept per tenant and table, including duplicates.

    Unit attendance and headcounts are then a tenant's only history, so rollups skip the tenant
    until it is reinstalled.
    """
    warehouse, tenants = open_warehouse(spark, source, output), Tenants.of(tenants)
    # All deletes are evaluated against the pre-teardown snapshot, so their order does not matter.
    snapshot = warehouse.tables(tenants)
    tenant_ids = get_tenants_with_units(warehouse, tenants)
    with warehouse.transaction():
        _record_sentences(warehouse, snapshot)
        reset_installation_state(warehouse, tenants, tenant_ids, done=[TORN_DOWN])
        warehouse.replace_tenants(
            "grp_category", _get_remaining_categories(snapshot), tenants
        )
        for table in FIELD_TABLES:
            remaining_df = lookup_join(
                snapshot[table], get_secondary_fields(snapshot), FIELD_KEY, "anti"
            )
            warehouse.replace_tenants(
                table, remaining_df.select(snapshot[table].columns), tenants
            )
        for table in GROUP_TABLES:
            _remove_group_rows(warehouse, snapshot, table, tenants)
    counts = [
        tables[table].select(
            "tenant_id", F.lit(table).alias("table_name"), F.lit(1).alias(metric)
        )
        for metric, tables in (
            ("rows_before", snapshot),
            ("rows_kept", warehouse.tables(tenants)),
        )
        for table in (*GROUP_TABLES, *FIELD_TABLES, "grp_category")
    ]
    rows_removed = F.col("rows_before") - F.col("rows_kept")
    return sum_by_key([*TENANT_KEY, "table_name"], *counts).select(
        "tenant_id",
        "table_name",
        "rows_before",
        rows_removed.alias("rows_removed"),
        "rows_kept",
    )
