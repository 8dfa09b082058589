"""Upward traversal of the category hierarchy, which may have any depth and contain cycles.

Both traversals use pointer jumping: each pass self-joins the jump table, multiplying the
distance covered. The number of passes is logarithmic in the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.keys import CATEGORY_KEY
from musterline.operators.joins import lookup_join
from musterline.sources.scratch import materialize

JUMPS_PER_PASS = 6
PATH_SEPARATOR = " > "


def _join_target_category(
    df: DataFrame, pointer_col: str, targets: DataFrame
) -> DataFrame:
    """Add a ``target`` struct holding the row of ``targets`` referenced by ``pointer_col``."""
    lookup = targets.select(
        "tenant_id", F.col("category_id").alias("_to"), F.struct("*").alias("target")
    )
    # Rows with a null pointer join on their own id to avoid skew on a null join key.
    keyed = df.withColumn("_to", F.coalesce(pointer_col, "category_id"))
    return (
        lookup_join(keyed, lookup, ["tenant_id", "_to"], "left", salts=2)
        .withColumn("target", F.when(F.col(pointer_col).isNotNull(), F.col("target")))
        .drop("_to")
    )


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each path with the path in ``extensions`` that starts at its ``next_id``."""
    has_target = F.col("target").isNotNull()
    orphaned_if_unmatched = F.col("orphaned") | F.col("next_id").isNotNull()
    return _join_target_category(paths, "next_id", extensions).select(
        *CATEGORY_KEY,
        "target.next_id",
        F.coalesce("target.top_id", "top_id").alias("top_id"),
        (F.col("depth") + F.coalesce(F.col("target.depth") + 1, F.lit(0))).alias(
            "depth"
        ),
        F.concat_ws(PATH_SEPARATOR, "target.path", "path").alias("path"),
        F.when(has_target, F.col("target.orphaned"))
        .otherwise(orphaned_if_unmatched)
        .alias("orphaned"),
    )


def resolve_root_paths(categories: DataFrame) -> DataFrame:
    """Resolve each category's ``tree_state`` and, unless ``looped``, its root, depth and path."""
    paths = categories.select(
        *CATEGORY_KEY,
        F.col("parent_id").alias("next_id"),
        F.col("category_id").alias("top_id"),
        F.lit(0).alias("depth"),
        F.coalesce("category_name", F.lit("")).alias("path"),
        F.lit(False).alias("orphaned"),
    )
    is_resolved = F.col("next_id").isNull()
    max_path_length = 1
    while True:
        extended_paths = paths
        for _ in range(JUMPS_PER_PASS - 1):
            extended_paths = _extend_paths(extended_paths, paths)
        paths = materialize(extended_paths)
        max_path_length *= JUMPS_PER_PASS
        # An unresolved acyclic path has ancestors at every smaller depth. If no resolved path
        # is close to the maximum length, all unresolved paths must lead into a cycle.
        if paths.where(is_resolved & (F.col("depth") >= max_path_length - 2)).isEmpty():
            break
    state = (
        F.when(~is_resolved, "looped")
        .when(F.col("orphaned"), "orphaned")
        .otherwise("rooted")
    )
    return paths.select(
        *CATEGORY_KEY,
        state.alias("tree_state"),
        F.when(is_resolved, F.col("top_id")).alias("top_id"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
        F.when(is_resolved, F.col("path")).alias("category_path"),
    )


def _with_ancestor_jumps(pairs: DataFrame, jumps: DataFrame) -> DataFrame:
    """Add ``stops``: the current ancestor, then the one reached by each jump (null past the root)."""
    pairs = pairs.withColumn("stops", F.array("ancestor_id"))
    next_ancestor = F.col("target.ancestor_id")
    for _ in range(JUMPS_PER_PASS - 1):
        pairs = _join_target_category(pairs, "ancestor_id", jumps).select(
            *CATEGORY_KEY,
            next_ancestor,
            F.concat("stops", F.array(next_ancestor)).alias("stops"),
        )
    return pairs


def find_ancestors(categories: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return one row per category in ``start_nodes`` and ``ancestor_id``, including itself.

    Unknown categories are excluded from both sides of the pair.
    """
    jumps = categories.select(*CATEGORY_KEY, F.col("parent_id").alias("ancestor_id"))
    pairs = (
        start_nodes.select(CATEGORY_KEY)
        .distinct()
        .withColumn("ancestor_id", F.col("category_id"))
    )
    max_path_length = 1
    while True:
        ancestors = _with_ancestor_jumps(pairs, jumps).select(
            *CATEGORY_KEY, F.explode("stops").alias("ancestor_id")
        )
        pairs = materialize(ancestors.dropna().distinct())
        max_path_length *= JUMPS_PER_PASS
        # A path with fewer distinct categories than the maximum has ended or completed a cycle.
        if (
            pairs.groupBy(CATEGORY_KEY)
            .count()
            .where(F.col("count") == max_path_length)
            .isEmpty()
        ):
            break
        jumps = materialize(
            _with_ancestor_jumps(jumps, jumps).select(jumps.columns).dropna()
        )
    known_categories = categories.select(
        "tenant_id", F.col("category_id").alias("ancestor_id")
    )
    return lookup_join(
        pairs, known_categories, ["tenant_id", "ancestor_id"], "semi", salts=2
    )
