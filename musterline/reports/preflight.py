"""Checks to run before regenerating data: group selection, setup and referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import (
    CATEGORY_KEY,
    GROUP_KEY,
    GROUP_NAME_KEY,
    MEETING_KEY,
    OPTION_KEY,
    UNIT_KEY,
)
from musterline.operators.groups import (
    get_attendance_categories,
    group_name_for,
    meets_on_rollup_days,
    count_group_name_usage,
    get_units_with_group_names,
    find_near_match_groups,
    get_rollup_groups,
    unit_group_map,
)
from musterline.operators.joins import lookup_join, union_all
from musterline.operators.registers import (
    merge_registers,
    pack,
    unpack_registers,
    with_unknown_references,
)
from musterline.operators.secondary import (
    filter_to_secondary_fields,
    get_secondary_fields,
)
from musterline.operators.statuses import get_member_statuses, get_person_statuses
from musterline.sources.scratch import materialize
from musterline.sources.tables import Source, Tables, open_tables


def list_attendance_groups(spark: SparkSession, source: Source) -> DataFrame:
    """List the attendance groups with the unit or units each is named after."""
    return unit_group_map(open_tables(spark, source))


def rollup_group_set(spark: SparkSession, source: Source) -> DataFrame:
    """List the groups rolled up into unit attendance, with flags showing why each is included."""
    tables = open_tables(spark, source)
    return get_rollup_groups(
        tables, meets_on_rollup_days(tables.rules).alias("is_sunday_group")
    )


def near_miss_group_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups that match an attendance group name except for case, spacing or Unicode form.

    Renaming a group to ``wanted_name`` before setup preserves its history; ``unit_has_group``
    indicates that the name is already taken.
    """
    tables = open_tables(spark, source)
    units = get_units_with_group_names(tables).select(
        *UNIT_KEY, F.col("group_name").alias("wanted_name")
    )
    return lookup_join(
        find_near_match_groups(tables), units, ["tenant_id", "wanted_name"]
    ).select(*UNIT_KEY, "group_id", "group_name", "wanted_name", "unit_has_group")


def check_setup(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing, ambiguous and orphaned groups, options and names; a valid tenant has no rows.

    Each row has an ``issue`` and the ``subject_id`` of the affected unit, group, option, category,
    field or status.
    """
    tables = open_tables(spark, source)
    return union_all(*_find_naming_issues(tables), _find_duplicate_names(tables))


def _build_issue_rows(df: DataFrame, id_column: str, **conditions: Column) -> DataFrame:
    issues = F.explode(
        F.array(*(F.when(condition, issue) for issue, condition in conditions.items()))
    )
    return df.select(
        "tenant_id", issues.alias("issue"), F.col(id_column).alias("subject_id")
    ).where(F.col("issue").isNotNull())


def _find_naming_issues(tables: Tables) -> list[DataFrame]:
    """Validate each unit, group and option by the number of units and groups sharing its name."""
    units = get_units_with_group_names(tables)
    name_counts = count_group_name_usage(tables)
    groups = lookup_join(
        tables.grp.select(*GROUP_KEY, "group_name", "category_id"),
        get_attendance_categories(tables).withColumn("is_filed", F.lit(True)),
        CATEGORY_KEY,
        "left",
    )
    options = filter_to_secondary_fields(tables, tables.custom_field_option).select(
        *OPTION_KEY, group_name_for("option_value", tables.rules)
    )
    units, groups, options = (
        lookup_join(df, name_counts, GROUP_NAME_KEY, "left", salts=2).fillna(
            0, ["units", "groups"]
        )
        for df in (units, groups, options)
    )
    return [
        _build_issue_rows(
            units,
            "unit_id",
            unit_without_group=(F.col("recording_days") != 0) & (F.col("groups") == 0),
            unit_with_several_groups=F.col("groups") > 1,
        ),
        _build_issue_rows(
            groups,
            "group_id",
            group_with_several_units=F.col("units") > 1,
            group_of_unrecorded_unit=F.col("unrecorded_units") > 0,
            group_without_unit=F.col("is_filed") & (F.col("units") == 0),
        ),
        _build_issue_rows(
            options, "option_id", option_without_unit=F.col("units") == 0
        ),
    ]


def _find_duplicate_names(tables: Tables) -> DataFrame:
    """Find duplicates of names that must be unique per tenant, excluding each name's lowest id."""
    uniqueness_checks = {
        "second_category": (
            get_attendance_categories(tables),
            "category_id",
            F.lit(""),
        ),
        "second_field": (get_secondary_fields(tables), "field_id", F.lit("")),
        "second_member_status": (
            get_member_statuses(tables),
            "status_id",
            F.col("status_label"),
        ),
    }
    name_key = ["tenant_id", "issue", "name"]
    names = union_all(
        *(
            df.select("tenant_id", F.lit(issue), name_expr, id_column).toDF(
                *name_key, "subject_id"
            )
            for issue, (df, id_column, name_expr) in uniqueness_checks.items()
        )
    )
    duplicates = (
        names.groupBy(name_key)
        .agg(F.min("subject_id").alias("first_id"), F.count("*").alias("uses"))
        .where(F.col("uses") > 1)
    )
    return (
        lookup_join(names, duplicates, name_key)
        .where(F.col("subject_id") > F.col("first_id"))
        .select("tenant_id", "issue", "subject_id")
    )


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct orphan rows and ids per tenant and foreign key (``link``).

    The jobs silently drop these rows. Null ids and the group id of a unit-level mark are not
    violations.
    """
    tables = open_tables(spark, source)
    foreign_keys = {
        "membership.person_id": tables.person,
        "membership.group_id": tables.grp,
        "membership.status_id": get_member_statuses(tables),
        "person.unit_id": tables.unit,
        "person.status_id": get_person_statuses(tables),
        "group_headcount.group_id": tables.grp,
        "unit_headcount.unit_id": tables.unit,
        "custom_field_value.person_id": tables.person,
        "custom_field_value.option_id": tables.custom_field_option,
    }
    orphans = union_all(
        *(
            _find_orphan_rows(tables, key, parent)
            for key, parent in foreign_keys.items()
        )
    )
    violations = union_all(
        orphans.distinct().drop("cells").withColumn("rows", F.lit(1)),
        *_find_orphan_marks(tables),
    )
    return violations.groupBy("tenant_id", "link").agg(
        F.sum("rows").alias("broken_rows"), F.count_distinct("id").alias("broken_ids")
    )


def _find_orphan_rows(tables: Tables, foreign_key: str, parent: DataFrame) -> DataFrame:
    """Return rows with no match in ``parent``, with all their values in ``cells`` for deduplication."""
    table, column = foreign_key.split(".")
    join_key = ["tenant_id", column]
    child = tables[table].where(F.col(column).isNotNull())
    row_values = F.array(*(F.col(name).cast("string") for name in child.columns))
    return lookup_join(
        child, parent.select(join_key), join_key, "anti", salts=2
    ).select(
        "tenant_id",
        F.lit(foreign_key).alias("link"),
        F.col(column).alias("id"),
        row_values.alias("cells"),
    )


def _find_orphan_marks(tables: Tables) -> list[DataFrame]:
    """Find orphans for both foreign keys of ``attendance``, which is only joined in packed form."""
    packed = pack(tables.attendance).drop("present", "absent")
    registers = with_unknown_references(merge_registers(packed, *MEETING_KEY), tables)
    invalid_registers = materialize(
        registers.where(F.col("is_stray") | (F.col("strangers") != 0))
    )
    unknown_person_marks = unpack_registers(invalid_registers, "strangers").select(
        "tenant_id", F.lit("attendance.person_id"), "person_id", F.lit(1)
    )
    unknown_group_marks = invalid_registers.where("is_stray").select(
        "tenant_id", F.lit("attendance.group_id"), "group_id", F.bit_count("marked")
    )
    return [
        df.toDF("tenant_id", "link", "id", "rows")
        for df in (unknown_person_marks, unknown_group_marks)
    ]
