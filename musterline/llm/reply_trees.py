"""Depth-first ordering of reply trees that may be too wide or deep for a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.llm.frames import stored
from musterline.llm.shipping import ship_library
from musterline.operators.joins import union_all
from musterline.operators.numbering import with_row_numbers

NODES_PER_BLOCK = 1 << 13


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build each tree's Euler tour as a linked list: step ``2n`` enters node n, ``2n + 1`` exits it.

    ``before`` is the predecessor of each ``step``, or null if the step enters a root.
    """
    children = replies.where("parent IS NOT NULL")
    ranked = stored(with_row_numbers(children, "rank", ["parent"], ["node"]))
    previous_siblings = ranked.selectExpr("parent", "rank + 1 AS rank", "node AS elder")
    last_children = children.groupBy(F.col("parent").alias("node")).agg(
        F.max("node").alias("youngest")
    )
    return union_all(
        replies.where("parent IS NULL").selectExpr("2 * node AS step"),
        ranked.join(previous_siblings, ["parent", "rank"], "left").selectExpr(
            "2 * node AS step", "ifnull(2 * elder + 1, 2 * parent) AS before"
        ),
        replies.join(last_children, "node", "left").selectExpr(
            "2 * node + 1 AS step", "ifnull(2 * youngest + 1, 2 * node) AS before"
        ),
    )


def _accumulate_block_segments(steps: pa.Table) -> pa.Table:
    """Count node entries and exits along the block-local tour segment ending at each step.

    A segment runs from ``first`` to ``step`` and is preceded by ``before``. Only segments that end
    by entering a node or have no successor in the block (``is_end``) are returned.
    """
    steps = steps.sort_by("step")
    step = steps["step"].to_numpy()
    prev_step = steps["before"].fill_null(-1).to_numpy()
    prev_index = np.where(np.isin(prev_step, step), step.searchsorted(prev_step), -1)
    first_index = np.arange(len(step))
    entered = 1 - step % 2
    exited = step % 2
    while len(pending := np.flatnonzero(prev_index >= 0)):
        predecessors = prev_index[pending]
        entered[pending] += entered[predecessors]
        exited[pending] += exited[predecessors]
        first_index[pending], prev_index[pending] = (
            first_index[predecessors],
            prev_index[predecessors],
        )
    is_end = ~np.isin(step, prev_step)
    segments = {
        "step": step,
        "before": steps["before"].take(first_index),
        "first": step[first_index],
        "entered": entered,
        "exited": exited,
        "is_end": is_end,
    }
    return pa.table(segments).filter(is_end | (step % 2 == 0))


def _extend_segments(segments: DataFrame, known_segments: DataFrame) -> DataFrame:
    """Merge each segment that does not start at a root with its predecessor in ``known_segments``."""
    predecessors = known_segments.select(
        F.col("step").alias("before"), F.struct("*").alias("earlier")
    )
    return segments.join(predecessors, "before").selectExpr(
        "step",
        "earlier.before",
        "earlier.first",
        "entered + earlier.entered AS entered",
        "exited + earlier.exited AS exited",
    )


def _pointer_jump_to_roots(segments: DataFrame) -> DataFrame:
    """Extend segments by pointer jumping until each starts at a root."""
    resolved = []
    while True:
        segments = stored(segments)
        resolved.append(segments.where("before IS NULL"))
        pending = segments.where("before IS NOT NULL")
        if pending.isEmpty():
            return union_all(*resolved)
        segments = _extend_segments(pending, union_all(pending, *resolved))


def depth_first_order(
    replies: DataFrame, nodes_per_block: int = NODES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` with its ``root``, zero-based preorder index (``place``) and ``depth``.

    ``replies`` has columns ``node`` (a non-negative long) and ``parent`` (null for a root). A node
    immediately precedes its descendants, and siblings are ordered by node id.

    The Euler tour is first traversed within blocks of ``nodes_per_block`` consecutive ids, which
    resolves most trees in one shuffle. Only the steps that cross block boundaries are then ranked
    using joins. No join key has more rows than there are steps in a block.
    """
    ship_library(replies.sparkSession)
    segments = stored(
        _build_euler_tour(replies)
        .withColumn("block", F.expr(f"step div {2 * nodes_per_block}"))
        .groupBy("block")
        .applyInArrow(
            _accumulate_block_segments,
            "step long, before long, first long, entered long, exited long, is_end boolean",
        )
    )
    end_segments = segments.where("is_end").drop("is_end")
    block_crossings = end_segments.join(
        end_segments.selectExpr("before AS step"), "step", "semi"
    )
    entry_segments = segments.where("step % 2 = 0").drop("is_end")
    return union_all(
        entry_segments.where("before IS NULL"),
        _extend_segments(entry_segments, _pointer_jump_to_roots(block_crossings)),
    ).selectExpr(
        "step div 2 AS node",
        "first div 2 AS root",
        "entered - 1 AS place",
        "entered - exited - 1 AS depth",
    )
