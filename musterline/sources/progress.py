"""State table that tracks the completed steps for each tenant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.keys import TENANT_KEY
from musterline.sources.store import TableStore

TABLE = "tenant_progress"

# The tenant's unit-level history has been merged into its groups.
BACKPORTED = "backport"
# The tenant's unit marks are now derived rather than entered manually.
ROLLED_UP = "rollup"
# The stored per-day fingerprints match the inputs of the tenant's unit marks and headcounts.
DAYS_KNOWN = "days_known"
# The tenant's groups were deleted, so unit marks and headcounts are its only remaining history.
TORN_DOWN = "torn_down"


def has_step(step: str) -> Column:
    """Return a predicate that checks whether a tenant's ``steps`` contains ``step``."""
    return F.array_contains("steps", step)


def _listed(steps: Sequence[str]) -> Column:
    return F.array(*map(F.lit, steps)).cast("array<string>")


def read_progress(store: TableStore) -> DataFrame:
    """Return the completed ``steps`` of every tenant that a job has processed."""
    if TABLE in store:
        return store.read(TABLE)
    return store.spark.sql("SELECT 0L AS tenant_id, array('') AS steps WHERE false")


def of(store: TableStore, tenants: DataFrame) -> DataFrame:
    """Return each tenant's ``steps``, or an empty array if none. ``tenants`` must be distinct."""
    joined_df = tenants.select(TENANT_KEY).join(
        read_progress(store), TENANT_KEY, "left"
    )
    return joined_df.withColumn("steps", F.coalesce("steps", _listed([])))


def update(
    store: TableStore,
    tenants: DataFrame,
    done: Sequence[str] = (),
    undone: Sequence[str] = (),
) -> None:
    """Add the ``done`` steps and remove the ``undone`` steps. ``tenants`` must be distinct."""
    current_steps = F.coalesce("steps", _listed([]))
    updated_steps = F.array_union(
        F.array_except(current_steps, _listed(undone)), _listed(done)
    )
    selected_tenants = tenants.select("tenant_id", F.lit(True).alias("is_chosen"))
    steps = (
        F.when(F.col("is_chosen"), updated_steps)
        .otherwise(current_steps)
        .alias("steps")
    )
    store.write(
        TABLE,
        read_progress(store)
        .join(selected_tenants, TENANT_KEY, "full")
        .select("tenant_id", steps),
    )
