"""Person statuses and their mapping to member statuses in attendance groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.keys import STATUS_KEY, TENANT_KEY
from musterline.operators.joins import lookup_join, union_all
from musterline.rules import Rules
from musterline.sources.tables import Tables

LABEL = ["tenant_id", "status_label"]


def get_person_statuses(tables: Tables) -> DataFrame:
    """Return the ``status_option`` rows that apply to people."""
    return tables.status_option.where(F.col("status_kind") == "person")


def get_member_statuses(tables: Tables) -> DataFrame:
    """Return the ``status_option`` rows that apply to group members."""
    return tables.status_option.where(F.col("status_kind") == "member")


def get_statuses_requiring_unit(tables: Tables) -> DataFrame:
    """Return the person statuses that require a unit, and therefore attendance group membership."""
    return get_person_statuses(tables).where(F.col("require_unit") == 1)


def with_member_status(
    tables: Tables, df: DataFrame, column: str = "status_label"
) -> DataFrame:
    """Add ``column`` from the member status referenced by ``status_id``; null if unmatched."""
    return lookup_join(
        df, get_member_statuses(tables).select(*STATUS_KEY, column), STATUS_KEY, "left"
    )


def _target_status_label(rules: Rules) -> Column:
    """Return the member status label that a person status maps to."""
    if rules.status_map is None:
        return F.col("status_label")
    mapped_labels = [
        F.when(F.col("sort_rank") == rank, label)
        for rank, label in rules.status_map.by_rank.items()
    ]
    return F.coalesce(*mapped_labels, F.lit(rules.status_map.default)).alias(
        "status_label"
    )


def build_missing_member_statuses(tables: Tables) -> DataFrame:
    """Build the missing member statuses needed to populate the groups, without assigning ids.

    These are copies of person statuses, plus the status for people from other units, ranked last.
    """
    rules = tables.rules
    existing = get_member_statuses(tables).select(*LABEL, "sort_rank")
    copied_statuses = (
        get_statuses_requiring_unit(tables)
        .select("tenant_id", _target_status_label(rules), "sort_rank", "is_default")
        .join(existing.select(LABEL), LABEL, "anti")
    )
    if rules.status_map:
        copied_statuses = copied_statuses.groupBy(LABEL).agg(
            F.min("sort_rank").alias("sort_rank"),
            F.max("is_default").alias("is_default"),
        )
    is_other = F.col("status_label") == rules.other_status
    other_unit_statuses = (
        union_all(existing, copied_statuses, tables.status_option.select(TENANT_KEY))
        .groupBy(TENANT_KEY)
        .agg(F.max("sort_rank").alias("top"), F.count_if(is_other).alias("has"))
        .where(F.col("has") == 0)
        .select(
            "tenant_id",
            F.lit(rules.other_status).alias("status_label"),
            F.try_add("top", F.lit(1)).alias("sort_rank"),
            F.lit(0).alias("is_default"),
        )
    )
    return copied_statuses.unionByName(other_unit_statuses).withColumn(
        "status_kind", F.lit("member")
    )


def map_person_to_member_statuses(tables: Tables) -> DataFrame:
    """Map each person status that requires a unit to its member statuses.

    ``home_label`` and ``home_status_id`` apply in the groups of a person's home and secondary
    units, and ``other_status_id`` in all others. A status without a label falls back to the
    tenant's first member status. Ids are null until the member status has been stored.
    """
    member_statuses = get_member_statuses(tables)
    ids_by_label = member_statuses.groupBy(LABEL).agg(
        F.min("status_id").alias("twin_id")
    )
    is_other = F.col("status_label") == tables.rules.other_status
    tenant_defaults = member_statuses.groupBy(TENANT_KEY).agg(
        F.min("status_id").alias("first_id"),
        F.min_by("status_label", "status_id").alias("first_label"),
        F.min(F.when(is_other, F.col("status_id"))).alias("other_status_id"),
    )
    targets = get_statuses_requiring_unit(tables).select(
        *STATUS_KEY, _target_status_label(tables.rules)
    )
    is_unlabelled = F.col("status_label").isNull()
    default_mapping = lookup_join(
        targets.join(ids_by_label, LABEL, "left"), tenant_defaults, TENANT_KEY, "left"
    ).select(
        *STATUS_KEY,
        F.coalesce("status_label", "first_label").alias("home_label"),
        F.when(is_unlabelled, F.col("first_id"))
        .otherwise(F.col("twin_id"))
        .alias("home_status_id"),
        "other_status_id",
    )
    overrides = tables.rules.tenant_statuses
    return (
        default_mapping
        if overrides is None
        else _apply_status_overrides(default_mapping, overrides, member_statuses)
    )


def _apply_status_overrides(
    default_mapping: DataFrame, overrides: DataFrame, member_statuses: DataFrame
) -> DataFrame:
    """Apply the per-tenant overrides that reference an existing member status."""
    targets = member_statuses.selectExpr(
        "tenant_id", "status_id AS member_status_id", "status_label"
    )
    valid_overrides = (
        overrides.select(*STATUS_KEY, "member_status_id")
        .join(targets, ["tenant_id", "member_status_id"])
        .groupBy(STATUS_KEY)
        .agg(F.min(F.struct("member_status_id", "status_label")).alias("chosen"))
    )
    return default_mapping.join(valid_overrides, STATUS_KEY, "left").select(
        *STATUS_KEY,
        F.expr("if(chosen IS NULL, home_label, chosen.status_label)").alias(
            "home_label"
        ),
        F.coalesce("chosen.member_status_id", "home_status_id").alias("home_status_id"),
        "other_status_id",
    )
