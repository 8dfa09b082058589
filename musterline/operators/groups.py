"""Identify attendance groups and roll-up groups, and build missing groups.

Groups are linked to units by name only. Names are not unique, so most operators here match on
the name without building every group-unit pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.text import normalize_name
from musterline.keys import (
    CATEGORY_KEY,
    GROUP_KEY,
    GROUP_NAME_KEY,
    TENANT_KEY,
    UNIT_KEY,
)
from musterline.operators.joins import (
    sum_by_key,
    try_broadcast_join,
    filter_bloom_matches,
    lookup_join,
)
from musterline.operators.numbering import with_new_ids
from musterline.rules import Rules
from musterline.sources.tables import Tables


def group_name_for(unit_name_col: str, rules: Rules) -> Column:
    """Return a unit's attendance group name, or null if the unit name is null."""
    return F.concat(unit_name_col, F.lit(rules.group_suffix)).alias("group_name")


def get_units_with_group_names(tables: Tables) -> DataFrame:
    """Return each unit with its ``recording_days`` and attendance ``group_name``."""
    return tables.unit.select(
        *UNIT_KEY, "recording_days", group_name_for("unit_name", tables.rules)
    )


def _join_unit_group_names(tables: Tables, groups: DataFrame, how: str) -> DataFrame:
    return groups.join(
        get_units_with_group_names(tables).select(GROUP_NAME_KEY), GROUP_NAME_KEY, how
    )


def attendance_groups(tables: Tables, *columns: str) -> DataFrame:
    """Return one row per attendance group, with its key and the requested ``grp`` columns."""
    return _join_unit_group_names(tables, tables.grp, "semi").select(
        *GROUP_KEY, *columns
    )


def unit_group_map(tables: Tables) -> DataFrame:
    """Map each attendance group to every unit it is named after."""
    pairs = lookup_join(
        tables.grp.select(*GROUP_KEY, "group_name"),
        get_units_with_group_names(tables).select(*GROUP_NAME_KEY, "unit_id"),
        GROUP_NAME_KEY,
    )
    return pairs.select(*GROUP_KEY, "unit_id", "group_name")


def count_group_name_usage(tables: Tables) -> DataFrame:
    """Count ``groups``, ``units`` and ``unrecorded_units`` per group name."""
    one = F.lit(1)
    unrecorded = (
        (F.zeroifnull("recording_days") == 0).cast("int").alias("unrecorded_units")
    )
    return sum_by_key(
        GROUP_NAME_KEY,
        tables.grp.select(*GROUP_NAME_KEY, one.alias("groups")),
        get_units_with_group_names(tables).select(
            *GROUP_NAME_KEY, one.alias("units"), unrecorded
        ),
    )


def find_near_match_groups(tables: Tables) -> DataFrame:
    """Pair groups with each expected name (``wanted_name``) they match only after normalization."""
    unit_group_names = count_group_name_usage(tables).where(F.col("units") > 0)
    expected_names = unit_group_names.select(
        "tenant_id",
        normalize_name("group_name").alias("loose_name"),
        F.col("group_name").alias("wanted_name"),
        (F.col("groups") > 0).alias("unit_has_group"),
    )
    groups = tables.grp.select(
        *GROUP_KEY, "group_name", normalize_name("group_name").alias("loose_name")
    )
    return (
        lookup_join(groups, expected_names, ["tenant_id", "loose_name"])
        .where(F.col("group_name") != F.col("wanted_name"))
        .select(*GROUP_KEY, "group_name", "wanted_name", "unit_has_group")
    )


def get_attendance_and_other_groups(tables: Tables, other_filter: Column) -> DataFrame:
    """Return attendance groups and ``other_filter`` matches, with ``is_attendance_group`` added."""
    attendance_groups = _join_unit_group_names(tables, tables.grp, "semi")
    other_groups = _join_unit_group_names(
        tables, tables.grp.where(other_filter), "anti"
    )
    return attendance_groups.withColumn("is_attendance_group", F.lit(True)).unionByName(
        other_groups.withColumn("is_attendance_group", F.lit(False))
    )


def meets_on_rollup_days(rules: Rules) -> Column:
    """Return whether a group is active and meets on exactly the roll-up days (Sundays)."""
    days_match = F.col("recording_days").eqNullSafe(rules.rollup_days)
    return days_match & F.col("is_archived").eqNullSafe(0)


def get_rollup_groups(tables: Tables, *columns: Column | str) -> DataFrame:
    """Return one row per group whose marks count towards unit attendance."""
    rules = tables.rules
    other_filter = meets_on_rollup_days(rules) | F.col("group_name").isin(
        *rules.nominated_groups
    )
    if rules.tenant_groups is not None:
        groups = tables.grp
        for key, flag in ((GROUP_KEY, "is_chosen"), (TENANT_KEY, "tenant_chooses")):
            overrides = rules.tenant_groups.select(
                *key, F.lit(True).alias(flag)
            ).distinct()
            groups = lookup_join(groups, overrides, key, "left")
        tables = tables.replacing(grp=groups)
        other_filter = F.when(F.col("tenant_chooses"), F.col("is_chosen")).otherwise(
            other_filter
        )
    return get_attendance_and_other_groups(tables, other_filter).select(
        *GROUP_KEY, "is_attendance_group", *columns
    )


def filter_to_attendance_groups(tables: Tables, df: DataFrame) -> DataFrame:
    """Keep rows whose ``group_id`` refers to an attendance group."""
    groups = attendance_groups(tables)
    if (matched := try_broadcast_join(df, groups, GROUP_KEY, "semi")) is None:
        matched = lookup_join(df, groups, GROUP_KEY, "semi")
    return matched.select(df.columns)


def exclude_attendance_groups(tables: Tables, df: DataFrame) -> DataFrame:
    """Drop attendance group rows. Unit-level rows and rows of unknown groups are kept.

    Usually few rows remain. If the join needs a shuffle, a Bloom filter of the groups to keep is
    built first, so nearly all attendance group rows are dropped in the scan stage.
    """
    groups = attendance_groups(tables)
    if (unmatched := try_broadcast_join(df, groups, GROUP_KEY, "anti")) is None:
        df = filter_bloom_matches(
            df,
            df.select(GROUP_KEY).distinct().join(groups, GROUP_KEY, "anti"),
            GROUP_KEY,
        )
        unmatched = lookup_join(df, groups, GROUP_KEY, "anti")
    return unmatched.select(df.columns)


def get_attendance_categories(tables: Tables) -> DataFrame:
    """Return the keys of attendance group categories. A tenant may have several."""
    name_matches = F.col("category_name") == tables.rules.category_name
    return tables.grp_category.where(name_matches).select(CATEGORY_KEY)


def build_missing_categories(tables: Tables) -> DataFrame:
    """Build a top-level ``grp_category`` row per tenant with units but no attendance category."""
    tenants = tables.unit.select(TENANT_KEY).distinct()
    tenants_without_category = tenants.join(
        get_attendance_categories(tables), TENANT_KEY, "anti"
    )
    return with_new_ids(
        tenants_without_category, "category_id", tables, TENANT_KEY
    ).withColumns(
        {
            "category_name": F.lit(tables.rules.category_name),
            "parent_id": F.lit(None).cast("bigint"),
        }
    )


def build_missing_groups(tables: Tables) -> DataFrame:
    """Build a ``grp`` row, including ``unit_id``, for each recording unit without a group.

    The group is assigned to the tenant's attendance category with the lowest id.
    """
    recording_units = get_units_with_group_names(tables).where(
        F.col("recording_days") != 0
    )
    units_without_group = recording_units.join(
        tables.grp.select(GROUP_NAME_KEY), GROUP_NAME_KEY, "anti"
    )
    categories = (
        get_attendance_categories(tables)
        .groupBy(TENANT_KEY)
        .agg(F.min("category_id").alias("category_id"))
    )
    new_groups = with_new_ids(units_without_group, "group_id", tables, UNIT_KEY)
    return lookup_join(new_groups, categories, TENANT_KEY, "left").select(
        *UNIT_KEY,
        "group_id",
        "group_name",
        "category_id",
        F.lit(tables.rules.category_name).alias("category_name"),
        F.lit(0).alias("is_archived"),
        F.lit(None).cast("bigint").alias("owner_id"),
        F.lit("no").alias("show_add_family"),
        F.lit(0).alias("share_member_details"),
        "recording_days",
    )
