"""Fingerprints for detecting changes in a job's inputs since its last run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.functions.hashing import set_fingerprint
from musterline.keys import (
    DAY_KEY,
    GROUP_KEY,
    MEETING_KEY,
    PERSON_KEY,
    TENANT_KEY,
    UNIT_LEVEL,
)
from musterline.operators.groups import get_rollup_groups
from musterline.operators.joins import lookup_join, union_all
from musterline.operators.registers import (
    BLOCK,
    BITSET_COLUMNS,
    merge_registers,
    pack,
    build_rosters,
)
from musterline.operators.rollup import build_rollup_registers
from musterline.operators.secondary import get_choices_of_secondary_options
from musterline.sources.tables import Tables

PERSON_FINGERPRINT_COLUMNS = ["person_id", "unit_id", "status_id", "option_value"]
MEMBERSHIP_FINGERPRINT_COLUMNS = ["person_id", "group_id", "status_id", "created_at"]


def _fingerprint_aggregates(columns: list[str], condition: Column) -> list[Column]:
    return [
        F.count_if(condition).alias("entries"),
        set_fingerprint(columns, condition).alias("fingerprint"),
    ]


def fingerprint_people(tables: Tables) -> DataFrame:
    """Fingerprint the person attributes that determine memberships, per tenant and scope.

    ``with_secondary`` covers people who selected a secondary unit; ``all`` covers everyone.
    """
    choices = (
        get_choices_of_secondary_options(tables)
        .select(*PERSON_KEY, "option_value")
        .distinct()
    )
    entries = tables.person.join(
        choices.withColumn("picked", F.lit(True)), PERSON_KEY, "left"
    )
    scopes = {"with_secondary": F.col("picked"), "all": F.lit(True)}
    summaries = [
        F.struct(
            F.lit(scope).alias("scope"),
            *_fingerprint_aggregates(PERSON_FINGERPRINT_COLUMNS, condition),
        )
        for scope, condition in scopes.items()
    ]
    return (
        entries.groupBy(TENANT_KEY)
        .agg(F.array(*summaries).alias("scopes"))
        .select("tenant_id", F.inline("scopes"))
    )


def fingerprint_memberships(membership: DataFrame) -> DataFrame:
    """Fingerprint each tenant's distinct group memberships."""
    in_group = F.col("group_id") != UNIT_LEVEL
    return (
        membership.distinct()
        .groupBy(TENANT_KEY)
        .agg(*_fingerprint_aggregates(MEMBERSHIP_FINGERPRINT_COLUMNS, in_group))
    )


def fingerprint_registers(registers: DataFrame) -> DataFrame:
    """Count ``marks`` and fingerprint the merged meeting registers per tenant and day."""
    return (
        merge_registers(registers, *MEETING_KEY)
        .groupBy(DAY_KEY)
        .agg(
            bitsets.total("marked").alias("marks"),
            set_fingerprint(["group_id", "person_block", *BITSET_COLUMNS]).alias(
                "fingerprint"
            ),
        )
    )


def fingerprint_daily_marks(attendance: DataFrame) -> DataFrame:
    """Apply ``fingerprint_registers`` to all group-level marks."""
    return fingerprint_registers(
        pack(attendance.where(F.col("group_id") != UNIT_LEVEL))
    )


def fingerprint_rollup_inputs(tables: Tables) -> DataFrame:
    """Fingerprint the inputs to unit marks and unit headcounts per tenant and day.

    These are the marks in roll-up groups, the attenders' units, and the headcounts used for extras.
    """
    unit_rosters = build_rosters(tables.person, "unit_id").withColumnsRenamed(
        {name: f"_{name}" for name in BLOCK}
    )
    attenders = bitsets.intersection("present", "roster")
    join_conditions = [
        *(F.col(name) == F.col(f"_{name}") for name in BLOCK),
        attenders != 0,
    ]
    marks = merge_registers(build_rollup_registers(tables), *MEETING_KEY).join(
        unit_rosters, join_conditions, "left"
    )
    contributes_extras = (
        F.col("is_attendance_group") | tables.rules.extras_of_all_groups
    )
    extras_groups = (
        get_rollup_groups(tables).where(contributes_extras).select(GROUP_KEY)
    )
    return fingerprint_sets(
        DAY_KEY,
        marks=marks.select(
            *MEETING_KEY,
            "person_block",
            *BITSET_COLUMNS,
            "unit_id",
            attenders.alias("of_unit"),
        ),
        headcounts=lookup_join(
            tables.group_headcount, extras_groups, GROUP_KEY, "semi"
        ).distinct(),
    )


def fingerprint_each_set(keys: list[str], **sets: DataFrame) -> DataFrame:
    """Compute an ``of_set`` fingerprint per ``keys`` and ``set_name``. Rows must be distinct."""
    fingerprints = [
        df.groupBy(keys)
        .agg(set_fingerprint(sorted(df.columns)).alias("of_set"))
        .withColumn("set_name", F.lit(name))
        for name, df in sets.items()
    ]
    return union_all(*fingerprints)


def combine_fingerprints(keys: list[str], fingerprints: DataFrame) -> DataFrame:
    """Combine the output of ``fingerprint_each_set`` into one fingerprint per ``keys``."""
    return fingerprints.groupBy(keys).agg(
        set_fingerprint(["set_name", "of_set"]).alias("fingerprint")
    )


def fingerprint_sets(keys: list[str], **sets: DataFrame) -> DataFrame:
    """Compute one fingerprint per ``keys`` across named sets. Each set must be deduplicated."""
    return combine_fingerprints(keys, fingerprint_each_set(keys, **sets))
