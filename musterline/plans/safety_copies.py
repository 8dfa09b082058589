"""Per-tenant backups, taken before a job first overwrites manually entered data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.errors import JobPreconditionError
from musterline.keys import DAY_KEY, TENANT_KEY
from musterline.operators.joins import union_all
from musterline.operators.scopes import ALL_TENANTS, Tenants
from musterline.sources import progress
from musterline.sources.warehouse import (
    UNIT_MARKS,
    Target,
    Warehouse,
    open_warehouse,
    get_stored_names,
)

BEFORE_ROLLUP = "before_rollup"
# Maps each table that the rollup overwrites to the column used to validate its backup.
PROTECTED_TABLES = {"attendance": "present", "unit_headcount": "headcount"}


def get_tenants_in_tables(
    warehouse: Warehouse, names: Iterable[str], tenants: Tenants
) -> DataFrame:
    """Return the distinct ``tenants`` that have rows in any of the given stored or exported tables."""
    tenant_dfs = [
        df.select(TENANT_KEY)
        for name in names
        if (df := warehouse.find(name)) is not None
    ]
    if not tenant_dfs:
        raise JobPreconditionError(
            f"there are no tables in {warehouse.folder} or its export"
        )
    return tenants.inside(union_all(*tenant_dfs).distinct())


def get_tenants_with_units(warehouse: Warehouse, tenants: Tenants) -> DataFrame:
    """Return the tenants that a rollup can affect."""
    return get_tenants_in_tables(
        warehouse, ["unit", "grp", UNIT_MARKS, "unit_headcount"], tenants
    )


def add_to_backup(
    warehouse: Warehouse, label: str, table: str, tenants: Tenants
) -> None:
    """Append the tenants' rows to ``<table>_<label>``, or copy the whole table for all tenants."""
    with warehouse.transaction():
        for name in get_stored_names(table):
            if tenants.is_all:
                warehouse.copy(name, f"{name}_{label}")
            elif not tenants.is_empty:
                warehouse.append(
                    f"{name}_{label}", tenants.inside(warehouse.read(name))
                )


def has_backup(warehouse: Warehouse, label: str, table: str) -> bool:
    """Return whether a committed, and therefore complete, backup exists for any tenant."""
    return all(f"{name}_{label}" in warehouse for name in get_stored_names(table))


def read_backup(warehouse: Warehouse, label: str, table: str) -> DataFrame:
    """Read a table backup written by ``add_to_backup``."""
    if not has_backup(warehouse, label, table):
        raise JobPreconditionError(
            f"there is no safety copy of {table} ({label}) in {warehouse.folder}"
        )
    return union_all(
        *(warehouse.read(f"{name}_{label}") for name in get_stored_names(table))
    )


def copied(table: str) -> str:
    """Return the progress step that marks a tenant's rows in a protected table as backed up."""
    return f"{table}_{BEFORE_ROLLUP}"


def ensure_backup(
    warehouse: Warehouse, table: str, tenants: Tenants, steps: DataFrame
) -> None:
    """Back up tenants whose ``steps`` lack ``copied(table)``. The caller must record that step."""
    if has_backup(warehouse, BEFORE_ROLLUP, table):
        tenants = Tenants(steps.where(~progress.has_step(copied(table))))
    add_to_backup(warehouse, BEFORE_ROLLUP, table, tenants)


def keep_safety_copies(
    spark: SparkSession, source: Target, output: str | None = None
) -> DataFrame:
    """Back up each tenant's ``attendance`` and ``unit_headcount``, preserving existing backups.

    Returns the backups' row counts and value sums per table, tenant and day.
    """
    warehouse = open_warehouse(spark, source, output, reads=PROTECTED_TABLES)
    tenant_ids = get_tenants_in_tables(warehouse, PROTECTED_TABLES, ALL_TENANTS)
    steps = progress.of(warehouse, tenant_ids)
    with warehouse.transaction():
        for table in PROTECTED_TABLES:
            ensure_backup(warehouse, table, ALL_TENANTS, steps)
        progress.update(
            warehouse, tenant_ids, done=[copied(table) for table in PROTECTED_TABLES]
        )
    backup_stats = [
        read_backup(warehouse, BEFORE_ROLLUP, table)
        .groupBy(DAY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(value_column), F.lit(0)).alias("value_sum"),
        )
        .select(F.lit(table).alias("table_name"), "*")
        for table, value_column in PROTECTED_TABLES.items()
    ]
    return union_all(*backup_stats)
