"""SparkSession builder with default settings tuned for musterline jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by very large tenants, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid a sort when runtime stats show the small side fits a task.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The multi-step jobs compile several hundred classes, and later steps reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Share one class loader across sessions so streaming queries also reuse those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings affect only performance, never results.

    Leave ``master`` unset under ``spark-submit``, which also supplies cluster sizing and
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName("musterline").config(map=SETTINGS)
    if settings:
        builder = builder.config(map=dict(settings))
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
