"""Segment people by attendance pattern using weighted k-means on a histogram.

Each person is a point in the unit square. Spark aggregates the points into a fixed grid, and
clustering runs on that histogram, whose size is independent of the number of people. Multiple
initializations therefore need no additional passes over the data.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.keys import DAY_KEY, PERSON_KEY
from musterline.operators.groups import get_rollup_groups
from musterline.operators.registers import (
    BLOCK,
    PERSON_IN_BLOCK,
    repartition_by_block,
    merge_registers,
    build_registers,
    unpack_registers,
    with_home_unit_members,
)
from musterline.sources.scratch import materialize
from musterline.sources.tables import Source, Tables, open_tables

NUM_INITIALIZATIONS = 12
MAX_ITERATIONS = 100
SHARE_COLUMNS = ("home_share", "away_share")

log = logging.getLogger(__name__)


def _attendance_shares(tables: Tables, min_days: int) -> DataFrame:
    registers = build_registers(
        tables.attendance, get_rollup_groups(tables, "group_name")
    )
    daily_registers = (
        repartition_by_block(
            with_home_unit_members(
                merge_registers(registers, *DAY_KEY, "group_name"), tables
            )
        )
        .groupBy(*BLOCK, "meet_date")
        .agg(
            *bitsets.union_aggregates("marked"),
            F.bit_or(bitsets.intersection("present", "residents")).alias("home"),
            F.bit_or(bitsets.difference("present", "residents")).alias("away"),
        )
    )
    return (
        unpack_registers(daily_registers, "marked", "home", "away")
        .groupBy(PERSON_IN_BLOCK)
        .agg(
            F.count("*").alias("days"),
            F.avg("home").alias("home_share"),
            F.avg("away").alias("away_share"),
        )
        .where(F.col("days") >= min_days)
        .join(tables.person.select(PERSON_KEY), PERSON_KEY)
        .select(*PERSON_KEY, *SHARE_COLUMNS)
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose ``num_clusters`` initial centroids with k-means++, or fewer if there are too few points."""
    indices, sampling_weights = [], weights
    while len(indices) < num_clusters and sampling_weights.any():
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        )
    return points[indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray, max_iterations: int
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm and return the inertia and labels, numbered in ascending centroid order."""
    labels = None
    for _ in range(max_iterations):
        new_labels = _squared_distances(points, centroids).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
        for label in np.unique(labels):
            in_cluster = labels == label
            centroids[label] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
    else:
        log.warning(
            "a start of the clustering has not settled in %d iterations", max_iterations
        )
    inertia = weights @ ((points - centroids[labels]) ** 2).sum(axis=1)
    centroid_ranks = np.lexsort(centroids.T[::-1]).argsort()
    return inertia, centroid_ranks[labels]


def weighted_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    num_clusters: int,
    max_iterations: int = MAX_ITERATIONS,
) -> np.ndarray:
    """Return labels from the best of several seeded runs, numbered in ascending centroid order."""
    rng = np.random.default_rng(0)
    initializations = (
        _init_kmeans_plus_plus(points, weights, num_clusters, rng)
        for _ in range(NUM_INITIALIZATIONS)
    )
    runs = (
        _run_lloyd(points, weights, centroids, max_iterations)
        for centroids in initializations
    )
    return min(runs, key=lambda run: run[0])[1]


def cluster_attendance_patterns(
    spark: SparkSession,
    source: Source,
    segments: int = 4,
    min_days: int = 4,
    grid_steps: int = 100,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign an attendance ``segment`` to each known person with at least ``min_days`` marked days.

    ``home_share`` is the fraction of those days on which they attended their own unit's groups, and
    ``away_share`` the fraction on which they attended any other rollup group. All tenants are
    clustered together, and segments are numbered by ascending mean home share.

    Shares are binned at a resolution of ``1 / grid_steps``, and people in the same grid cell get the
    same segment. A run that does not converge within ``max_iterations`` logs a warning and is used
    as is.
    """
    shares = materialize(_attendance_shares(open_tables(spark, source), min_days))
    home_bin, away_bin = (
        F.floor(F.col(name) * grid_steps).cast("int") for name in SHARE_COLUMNS
    )
    cell_id = home_bin * (grid_steps + 1) + away_bin
    histogram = (
        shares.groupBy(cell_id).agg(F.count("*"), *map(F.avg, SHARE_COLUMNS)).collect()
    )
    segment_by_cell = np.zeros((grid_steps + 1) ** 2, dtype=int)
    if histogram:
        cells = np.array(sorted(histogram))
        segment_by_cell[cells[:, 0].astype(int)] = weighted_kmeans(
            cells[:, 2:], cells[:, 1], segments, max_iterations
        )
    segment_lookup = F.from_json(F.lit(str(segment_by_cell.tolist())), "array<int>")
    return shares.withColumn("segment", segment_lookup[cell_id])
