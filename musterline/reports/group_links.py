"""Attendance overlap between groups, which causes double counting if headcounts are summed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.keys import DAY_KEY, GROUP_KEY, MEETING_KEY, PERSON_KEY
from musterline.operators.components import connected_components
from musterline.operators.joins import lookup_join
from musterline.operators.registers import (
    BLOCK,
    PERSON_IN_BLOCK,
    repartition_by_block,
    merge_registers,
    person_block,
    person_bitset,
    count_distinct_bitsets,
    unpack_registers,
)
from musterline.operators.rollup import build_rollup_presence
from musterline.sources.scratch import materialize
from musterline.sources.tables import Source, Tables, open_tables

GROUPS_PER_TILE = 128


def _materialize_meeting_presence(tables: Tables) -> DataFrame:
    """Materialize the ``present`` bitset per meeting and block, since it is read several times."""
    return materialize(
        merge_registers(build_rollup_presence(tables), *MEETING_KEY).drop(
            "marked", "absent"
        )
    )


def group_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pairs of roll-up groups attended by the same person on the same day.

    ``double_visits`` counts these person-days, and ``overlap`` divides that by the person-days in
    either group (the Jaccard index).
    """
    presence = _materialize_meeting_presence(open_tables(spark, source))
    pair_key = ["tenant_id", "group_a", "group_b"]
    overlaps = count_distinct_bitsets(
        _compute_shared_days(presence),
        pair_key,
        people=(person_block(), person_bitset()),
        shared_days=(F.col("day_block"), F.col("days")),
    ).withColumnRenamed("shared_days_with_repeats", "double_visits")
    visit_counts = presence.groupBy(GROUP_KEY).agg(bitsets.total("present"))
    for side in "ab":
        join_key = ["tenant_id", f"group_{side}"]
        overlaps = lookup_join(
            overlaps, visit_counts.toDF(*join_key, f"visits_{side}"), join_key, salts=2
        )
    union_size = F.col("visits_a") + F.col("visits_b") - F.col("double_visits")
    overlap_ratio = (F.col("double_visits") / union_size).alias("overlap")
    return overlaps.select(
        *pair_key, "double_visits", "people", "shared_days", overlap_ratio
    )


def _compute_shared_days(presence: DataFrame) -> DataFrame:
    """Return a bitset of the ``days`` both groups were attended, per person, pair and 64-day block.

    Group pairs require a self-join, so its cost is kept low. Only days on which a person attended
    multiple groups are included, these are packed into bitsets before the join, and people with
    many groups have them split into tiles that are compared in separate tasks.
    """
    # A person in both the current register and an earlier one that day attended multiple groups.
    day_window = Window.partitionBy(*BLOCK, "meet_date").orderBy("group_id")
    preceding_present = F.bit_or("present").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    multi_group_presence = (
        repartition_by_block(presence)
        .withColumn("earlier", preceding_present)
        .withColumn(
            "twice",
            F.bit_or(bitsets.intersection("present", "earlier")).over(full_day_window),
        )
        .withColumn("twice", bitsets.intersection("twice", "present"))
    )
    epoch_day = F.unix_date("meet_date")
    group_rank = F.row_number().over(
        Window.partitionBy(*PERSON_IN_BLOCK, "day_block").orderBy("group_id")
    )
    day_bitsets = materialize(
        unpack_registers(multi_group_presence, "twice")
        .groupBy(
            *PERSON_IN_BLOCK,
            bitsets.block_index(epoch_day).alias("day_block"),
            "group_id",
        )
        .agg(F.bit_or(bitsets.bit_mask(epoch_day)).alias("days"))
        .withColumn("tile", F.floor((group_rank - 1) / GROUPS_PER_TILE))
    )
    join_key = [*PERSON_KEY, "day_block", "tile"]
    left = day_bitsets.select(*join_key, "group_id", "days").toDF(
        *join_key, "group_a", "days_a"
    )
    right = (
        day_bitsets.withColumn("tile", F.explode(F.sequence(F.lit(0), "tile")))
        .select(*join_key, "group_id", "days")
        .toDF(*join_key, "group_b", "days_b")
    )
    return (
        left.join(right.hint("merge"), join_key)
        .withColumn("days", bitsets.intersection("days_a", "days_b"))
        .where((F.col("group_a") < F.col("group_b")) & (F.col("days") != 0))
    )


def linked_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster each day's roll-up groups into connected components by shared attenders.

    Groups are linked, transitively, by anyone present in both. Clusters share no attenders, so
    their counts can safely be summed. ``cluster_id`` is the lowest group id in the cluster.
    """
    presence = _materialize_meeting_presence(open_tables(spark, source))
    # Link each of a person's groups to their lowest group id to avoid generating all pairs.
    min_group_id = F.min("group_id").over(
        Window.partitionBy(*DAY_KEY, "person_block", "person_id")
    )
    edges = unpack_registers(
        repartition_by_block(presence, "meet_date"), "present"
    ).select(*DAY_KEY, F.col("group_id").alias("node"), min_group_id.alias("neighbour"))
    components = materialize(connected_components(edges, DAY_KEY)).toDF(
        *MEETING_KEY, "cluster_id"
    )
    clustered = lookup_join(presence, components, MEETING_KEY, "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "group_id")
    )
    cluster_key = [*DAY_KEY, "cluster_id"]
    group_id = F.col("group_id")
    cluster_sizes = count_distinct_bitsets(
        clustered,
        cluster_key,
        cluster_groups=(bitsets.block_index(group_id), bitsets.bit_mask(group_id)),
        cluster_attenders=(F.col("person_block"), F.col("present")),
    )
    meetings = clustered.select(*MEETING_KEY, "cluster_id").distinct()
    return lookup_join(meetings, cluster_sizes, cluster_key, salts=2).select(
        *MEETING_KEY, "cluster_id", "cluster_groups", "cluster_attenders"
    )
