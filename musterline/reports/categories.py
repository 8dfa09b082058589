"""Reports on the group category hierarchy and attendance aggregated over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import CATEGORY_KEY, GROUP_KEY, MEETING_KEY
from musterline.operators.hierarchy import find_ancestors, resolve_root_paths
from musterline.operators.joins import sum_by_key, lookup_join
from musterline.operators.registers import (
    PERSON_IN_BLOCK,
    unpack_by_person,
    merge_registers,
    build_presence_registers,
)
from musterline.sources.scratch import materialize
from musterline.sources.tables import Source, open_tables


def category_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's full path and whether it is 'rooted', 'orphaned' or 'looped'.

    An orphaned chain ends at an unknown parent. A looped chain contains a cycle and has no path.
    """
    return resolve_root_paths(open_tables(spark, source).grp_category)


def category_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct attendees and groups that met per category and day, including subcategories.

    People are pre-aggregated by the set of categories they attended each day. Only those counts
    are propagated to ancestors, so attendance records do not fan out with the hierarchy's depth.
    """
    tables = open_tables(spark, source)
    groups = tables.grp.select(*GROUP_KEY, "category_id").where(
        F.col("category_id").isNotNull()
    )
    presence = materialize(
        merge_registers(
            build_presence_registers(tables.attendance, groups),
            *MEETING_KEY,
            "category_id",
        )
    )
    attendees = (
        unpack_by_person(presence, "meet_date", "category_id")
        .groupBy(*PERSON_IN_BLOCK, "meet_date")
        .agg(F.sort_array(F.collect_list("category_id")).alias("categories"))
    )
    meetings = presence.select(
        *MEETING_KEY, F.array("category_id").alias("categories")
    ).distinct()
    category_set_key = ["tenant_id", "categories"]
    counts = materialize(
        sum_by_key(
            [*category_set_key, "meet_date"],
            attendees.select(
                *category_set_key, "meet_date", F.lit(1).alias("attenders")
            ),
            meetings.select(
                *category_set_key, "meet_date", F.lit(1).alias("groups_met")
            ),
        )
    )
    exploded_sets = (
        counts.select(category_set_key)
        .distinct()
        .withColumn("category_id", F.explode("categories"))
    )
    ancestors = lookup_join(
        exploded_sets, find_ancestors(tables.grp_category, groups), CATEGORY_KEY
    )
    ancestor_lookup = materialize(
        ancestors.selectExpr(*category_set_key, "ancestor_id AS category_id").distinct()
    )
    ancestor_counts = lookup_join(
        counts, ancestor_lookup, category_set_key, salts=2
    ).drop("categories")
    return sum_by_key([*CATEGORY_KEY, "meet_date"], ancestor_counts)
