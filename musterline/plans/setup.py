"""One-time setup of the attendance groups, the secondary unit field and its saved report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import FIELD_KEY
from musterline.operators import groups, secondary
from musterline.operators.joins import lookup_join, union_all
from musterline.operators.scopes import TenantChoice, Tenants
from musterline.sources.warehouse import Target, open_warehouse

UNIT_GROUP_MAP = "unit_group_map"
SAVED_REPORTS = "saved_report"


def create_attendance_groups(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Create a group for each unit that records attendance, and return the new groups.

    The groups share one category per tenant, which is created if missing. The unit-to-group mapping
    is written to ``unit_group_map``, but this package's jobs match by name on every run, so they
    pick up later renames. The job is idempotent, except for unnamed units, which can never match a
    group.
    """
    warehouse = open_warehouse(spark, source, output)
    tenants = Tenants.of(tenants)
    with warehouse.transaction():
        warehouse.add_rows(
            "grp_category", groups.build_missing_categories(warehouse.tables(tenants))
        )
        new_groups = groups.build_missing_groups(warehouse.tables(tenants))
        warehouse.add_rows("grp", new_groups)
        unit_group_map = groups.unit_group_map(warehouse.tables(tenants))
        warehouse.replace_tenants(UNIT_GROUP_MAP, unit_group_map, tenants)
    return new_groups


def create_secondary_field(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Create the multi-choice field for secondary units, with an option per recording unit.

    Returns each tenant's field with all the options it has afterwards, and which of them are new.
    """
    warehouse = open_warehouse(spark, source, output)
    tenants = Tenants.of(tenants)
    snapshot = warehouse.tables(tenants)
    with warehouse.transaction():
        new_fields = secondary.build_missing_fields(snapshot)
        warehouse.add_rows("custom_field", new_fields)
        new_options = secondary.build_missing_options(warehouse.tables(tenants))
        warehouse.add_rows("custom_field_option", new_options)

    fields = _union_with_new_flag(
        secondary.get_first_secondary_fields(snapshot),
        new_fields.select(*FIELD_KEY, F.col("sort_rank").alias("field_rank")),
        "field_is_new",
    )
    options = _union_with_new_flag(
        snapshot.custom_field_option, new_options, "option_is_new"
    )
    fields_without_options = fields.join(
        options.select(FIELD_KEY).distinct(), FIELD_KEY, "anti"
    )
    return union_all(
        lookup_join(options, fields, FIELD_KEY), fields_without_options
    ).select(
        *fields.columns,
        "option_id",
        "option_value",
        F.col("sort_rank").alias("option_rank"),
        "option_is_new",
    )


def _union_with_new_flag(
    existing_df: DataFrame, new_df: DataFrame, flag_column: str
) -> DataFrame:
    return existing_df.withColumn(flag_column, F.lit(False)).unionByName(
        new_df.withColumn(flag_column, F.lit(True))
    )


def register_secondary_report(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: TenantChoice = None,
) -> DataFrame:
    """Save the report on people in secondary units for each tenant that has the field.

    A tenant that already has a report of that name keeps it. Returns all saved reports; the rows of
    the report itself come from ``reports.people.people_with_secondary_units``.
    """
    warehouse = open_warehouse(spark, source, output)
    tenants = Tenants.of(tenants)
    reports = secondary.build_report_definitions(warehouse.tables(tenants))
    if SAVED_REPORTS in warehouse:
        reports = reports.join(
            warehouse.read(SAVED_REPORTS), ["tenant_id", "report_name"], "anti"
        )
    warehouse.append(SAVED_REPORTS, reports)
    return warehouse.read(SAVED_REPORTS)
