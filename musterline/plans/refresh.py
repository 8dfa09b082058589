"""Incremental refresh, intended to be run by a scheduler every few minutes."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.hashing import EMPTY_FINGERPRINT
from musterline.keys import TENANT_KEY
from musterline.operators import differences, fingerprints
from musterline.operators.joins import union_all
from musterline.operators.marks import to_sheets
from musterline.operators.scopes import Partitioning, Scope, Tenants
from musterline.plans import memberships, rollup
from musterline.plans.incremental import redo_changed_days
from musterline.sources.scratch import materialize
from musterline.sources.tables import Tables
from musterline.sources.warehouse import (
    GROUP_MARKS,
    UNIT_MARKS,
    Target,
    Warehouse,
    open_warehouse,
    get_stored_names,
)

REFRESH_LOG = "refresh_log"
BY_RUN_DATE = Partitioning("run_date", "run_date", "date")

log = logging.getLogger(__name__)


def _fingerprint_people_with_secondary_units(tables: Tables) -> DataFrame:
    return fingerprints.fingerprint_people(tables).where(
        F.col("scope") == "with_secondary"
    )


def _fingerprint_memberships(tables: Tables) -> DataFrame:
    return fingerprints.fingerprint_memberships(tables.membership)


def _deduplicate_table(name: str, df: DataFrame) -> DataFrame:
    is_attendance = name in (GROUP_MARKS, UNIT_MARKS)
    return to_sheets(df).drop("row_count") if is_attendance else df.distinct()


def _fingerprint_tables(
    warehouse: Warehouse, cache_table: str, tables: dict[str, DataFrame]
) -> DataFrame:
    """Return a fingerprint per tenant and table, caching the results in ``cache_table``.

    Deduplication requires a shuffle, so it only runs for tables whose checksums have changed.
    The cache does not track job success and stays valid even if the job fails.
    """
    checksums = differences.date_checksums(tables)
    cached_checksums = warehouse.notes.get(cache_table, {})
    if checksums != cached_checksums:
        unchanged = [
            name for name in tables if checksums[name] == cached_checksums.get(name)
        ]
        deduplicated = {
            name: _deduplicate_table(name, df)
            for name, df in tables.items()
            if name not in unchanged
        }
        fingerprint_dfs = (
            [fingerprints.fingerprint_each_set(TENANT_KEY, **deduplicated)]
            if deduplicated
            else []
        )
        if unchanged:
            fingerprint_dfs.append(
                warehouse.read(cache_table).where(F.col("set_name").isin(unchanged))
            )
        with warehouse.transaction():
            warehouse.write(cache_table, union_all(*fingerprint_dfs))
            warehouse.note(cache_table, checksums)
    return warehouse.read(cache_table)


@dataclass(frozen=True)
class _Job:
    """A recurring job, its default change-detection signal, and its input and output tables."""

    name: str
    run: Callable[[Warehouse, Tenants], None]
    signal: Callable[[Tables], DataFrame]
    reads: tuple[str, ...]
    writes: tuple[str, ...]
    rule_table: str

    @property
    def state_table(self) -> str:
        """Name of the table that stores each tenant's fingerprint from the last successful run."""
        return f"refresh_state_{self.name}"

    def inputs(self, warehouse: Warehouse) -> DataFrame:
        """Fingerprint all inputs per tenant, using the export for tables the job also writes."""
        tables = {}
        for name in get_stored_names(*self.reads):
            df = (
                warehouse.exported(name)
                if name in self.writes
                else warehouse.find(name)
            )
            if df is not None:
                tables[name] = df
        if (
            tenant_rules := getattr(warehouse.source.rules, self.rule_table)
        ) is not None:
            tables[self.rule_table] = tenant_rules
        table_fingerprints = _fingerprint_tables(
            warehouse, f"refresh_inputs_{self.name}", tables
        )
        return fingerprints.combine_fingerprints(TENANT_KEY, table_fingerprints)


JOBS = (
    _Job(
        name="members",
        run=memberships.refill_groups,
        signal=_fingerprint_people_with_secondary_units,
        reads=memberships.INPUT_TABLES,
        writes=("status_option", "membership"),
        rule_table="tenant_statuses",
    ),
    _Job(
        name="rollup",
        run=redo_changed_days,
        signal=_fingerprint_memberships,
        reads=rollup.READS,
        writes=(UNIT_MARKS, "unit_headcount"),
        rule_table="tenant_groups",
    ),
)


def refresh(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tenants: DataFrame | None = None,
    thorough: bool = False,
) -> DataFrame:
    """Rebuild memberships, then rerun the rollup, each only for tenants whose signal changed.

    The default signals are cheap: 'members' fingerprints people with a secondary unit, and 'rollup'
    fingerprints memberships. Other changes, such as a new attendance record, are not processed
    until a signal next changes. With ``thorough``, each job fingerprints all its input tables
    instead, at the cost of an attendance scan. In both modes, the rollup rewrites only changed days.

    ``tenants`` defaults to those that have units or people. Returns one row per tenant and job with
    a ``ran`` flag and a ``reason``; runs are also appended to ``refresh_log``.
    """
    input_tables = {*memberships.INPUT_TABLES, *(rollup.READS if thorough else ())}
    warehouse = open_warehouse(spark, source, output, input_tables)
    if tenants is None:
        tenants = union_all(
            *(warehouse.read(name).select(TENANT_KEY) for name in ("unit", "person"))
        )
    decisions = [
        _run_for_changed_tenants(warehouse, job, tenants, thorough, input_tables)
        for job in JOBS
    ]
    return (
        union_all(*decisions)
        .where("is_wanted")
        .select("tenant_id", "job", F.col("reason").isNotNull().alias("ran"), "reason")
    )


def _determine_run_reasons(
    tenants: DataFrame, current_fingerprints: DataFrame, state: DataFrame | None
) -> DataFrame:
    """Return each tenant's ``reason`` to run, if any, and the ``fingerprint`` to store on success."""
    state = current_fingerprints.where("false") if state is None else state
    combined = union_all(
        tenants.select("tenant_id", F.lit(True).alias("is_wanted")).distinct(),
        current_fingerprints.select("tenant_id", F.col("fingerprint").alias("current")),
        state.select("tenant_id", F.col("fingerprint").alias("stored")),
    )
    is_requested = F.max("is_wanted")
    stored = F.max("stored")
    current = F.when(
        is_requested, F.coalesce(F.max("current"), F.lit(EMPTY_FINGERPRINT))
    )
    reason = F.when(is_requested & stored.isNull(), "no_state").when(
        stored != current, "changed"
    )
    return combined.groupBy(TENANT_KEY).agg(
        is_requested.alias("is_wanted"),
        reason.alias("reason"),
        F.coalesce(current, stored).alias("fingerprint"),
    )


def _append_refresh_log(warehouse: Warehouse, pending_runs: DataFrame) -> None:
    now = datetime.now(timezone.utc)
    entries = pending_runs.withColumns(
        {"started_at": F.lit(now), "run_date": F.lit(now.date())}
    )
    run_key = entries.select("run_date", "started_at", "job").limit(1)
    warehouse.replace(REFRESH_LOG, entries, Scope(run_key, BY_RUN_DATE))


def _run_for_changed_tenants(
    warehouse: Warehouse,
    job: _Job,
    tenants: DataFrame,
    thorough: bool,
    synced_tables: set[str],
) -> DataFrame:
    current_fingerprints = (
        job.inputs(warehouse) if thorough else job.signal(warehouse.tables())
    )
    decisions = materialize(
        _determine_run_reasons(
            tenants, current_fingerprints, warehouse.find(job.state_table)
        )
    )
    decisions = decisions.withColumn("job", F.lit(job.name))
    pending_runs = decisions.where(F.col("reason").isNotNull()).drop("is_wanted")
    reason_counts = dict(pending_runs.groupBy("reason").count().collect())
    if not reason_counts:
        log.info("%s: nothing has changed", job.name)
        return decisions
    if unsynced_tables := set(job.reads) - synced_tables:
        warehouse.take_up_export(unsynced_tables)
    # Commit the new rows and their fingerprints atomically, so an interrupted job is retried.
    with warehouse.transaction():
        warehouse.write(
            job.state_table, decisions.select("tenant_id", "fingerprint").dropna()
        )
        _append_refresh_log(warehouse, pending_runs)
        job.run(warehouse, Tenants(pending_runs))
    log.info("%s: regenerated tenants, by reason: %s", job.name, reason_counts)
    return decisions
