"""Migrate the groups that tenants maintained manually before installation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import FIELD_KEY, GROUP_KEY, PERSON_KEY
from musterline.operators.groups import find_near_match_groups
from musterline.operators.joins import lookup_join
from musterline.operators.memberships import infer_secondary_units
from musterline.operators.secondary import get_first_secondary_fields
from musterline.sources.scratch import materialize
from musterline.sources.warehouse import Target, open_warehouse


def rename_near_miss_groups(
    spark: SparkSession, source: Target, output: str | None = None
) -> DataFrame:
    """Rename near-match legacy groups to their exact attendance group names; return the changes.

    Run this before setup, which would otherwise create an empty duplicate of each group. A group
    is renamed only if the target name is unused and the match between group and name is
    one-to-one. All other matches are left for manual review.
    """
    warehouse = open_warehouse(spark, source, output)
    tables = warehouse.tables()
    near_matches = materialize(
        find_near_match_groups(tables).drop("unit_id").distinct()
    )
    renames = near_matches.where(~F.col("unit_has_group"))
    for key in (GROUP_KEY, ["tenant_id", "wanted_name"]):
        renames = renames.join(
            near_matches.groupBy(key).count().where(F.col("count") > 1), key, "anti"
        )
    renamed = tables.grp.join(
        renames.select(*GROUP_KEY, "wanted_name"), GROUP_KEY, "left"
    )
    warehouse.write_table(
        "grp", renamed.withColumn("group_name", F.coalesce("wanted_name", "group_name"))
    )
    return renames.select(
        *GROUP_KEY,
        F.col("group_name").alias("old_name"),
        F.col("wanted_name").alias("new_name"),
    )


def fill_secondary_field(
    spark: SparkSession, source: Target, output: str | None = None
) -> DataFrame:
    """Enter the secondary units that hand-kept member lists imply; return the added values.

    Run it after the field is created and before the groups are first refilled, so that regular
    visitors keep their place on the lists. Units that the field does not offer are left out, and
    running again adds nothing.
    """
    warehouse = open_warehouse(spark, source, output)
    tables = warehouse.tables()
    field_options = (
        lookup_join(
            tables.custom_field_option,
            get_first_secondary_fields(tables),
            FIELD_KEY,
            "semi",
        )
        .groupBy(*FIELD_KEY, "option_value")
        .agg(F.min("option_id").alias("option_id"))
    )
    inferred_units = (
        infer_secondary_units(tables).select(*PERSON_KEY, "option_value").distinct()
    )
    new_values = materialize(
        lookup_join(
            inferred_units, field_options, ["tenant_id", "option_value"]
        ).select(*PERSON_KEY, "field_id", "option_id", "option_value")
    )
    warehouse.add_rows("custom_field_value", new_values)
    return new_values
