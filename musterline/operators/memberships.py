"""Derive attendance group memberships and their statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.keys import (
    GROUP_KEY,
    MEMBER_KEY,
    PERSON_KEY,
    STATUS_KEY,
    TENANT_KEY,
    UNIT_KEY,
)
from musterline.operators.groups import (
    attendance_groups,
    filter_to_attendance_groups,
    get_units_with_group_names,
    exclude_attendance_groups,
)
from musterline.operators.joins import fits_broadcast, lookup_join
from musterline.operators.secondary import (
    get_secondary_group_names,
    find_unselected_units,
)
from musterline.operators.statuses import (
    get_member_statuses,
    map_person_to_member_statuses,
    get_statuses_requiring_unit,
    with_member_status,
)
from musterline.sources.tables import Tables

# Target people per salt bucket. Groups are replicated per bucket, so this bounds the shuffle size.
PEOPLE_PER_PART = 32


def _get_people_in_recording_units(tables: Tables) -> DataFrame:
    people = tables.person.select(*PERSON_KEY, "unit_id", "status_id", "created_at")
    units = (
        get_units_with_group_names(tables)
        .where(F.col("recording_days") > 0)
        .select(*UNIT_KEY, F.col("group_name").alias("home_group_name"))
    )
    return lookup_join(people, units, UNIT_KEY)


def get_eligible_people(tables: Tables) -> DataFrame:
    """Return people whose unit records attendance and whose status requires a unit."""
    statuses = get_statuses_requiring_unit(tables).select(STATUS_KEY)
    eligible = lookup_join(
        _get_people_in_recording_units(tables), statuses, STATUS_KEY, "semi"
    )
    return eligible.select(*PERSON_KEY, "unit_id")


def _join_tenant_groups(
    people: DataFrame, groups: DataFrame, all_people: DataFrame
) -> DataFrame:
    """Cross join people and groups within each tenant, spreading large tenants across partitions.

    The partition count is fixed because adaptive query execution cannot predict the join fan-out.
    """
    num_partitions = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if fits_broadcast(groups):
        return people.repartition(num_partitions, *PERSON_KEY).join(
            F.broadcast(groups), TENANT_KEY
        )
    num_salts = F.least(
        F.ceil(F.count("*") / PEOPLE_PER_PART), F.lit(4 * num_partitions)
    ).alias("parts")
    salts_per_tenant = all_people.groupBy(TENANT_KEY).agg(num_salts)
    people, groups = (
        lookup_join(df, salts_per_tenant, TENANT_KEY)
        .withColumn("part", F.expr(salt_expr))
        .drop("parts")
        .repartition(num_partitions, "tenant_id", "part")
        for df, salt_expr in (
            (people, "pmod(xxhash64(person_id), parts)"),
            (groups, "explode(sequence(0, parts - 1))"),
        )
    )
    return people.join(groups.hint("shuffle_hash"), ["tenant_id", "part"])


def build_attendance_memberships(tables: Tables) -> DataFrame:
    """Build one membership, with ``status_label``, per eligible person and attendance group.

    People may attend any of their tenant's meetings, so they are added to all its attendance groups;
    the status tells the attendance taker where they are expected. Person attributes are joined
    first so that the cross product of people and groups is never shuffled.
    """
    secondary_names = F.collect_list("group_name").alias("secondary_names")
    people = lookup_join(
        _get_people_in_recording_units(tables),
        map_person_to_member_statuses(tables),
        STATUS_KEY,
    )
    people = people.join(
        get_secondary_group_names(tables).groupBy(PERSON_KEY).agg(secondary_names),
        PERSON_KEY,
        "left",
    )
    group_name = F.col("group_name")
    is_expected = (group_name == F.col("home_group_name")) | F.array_contains(
        "secondary_names", group_name
    )
    status_id = F.when(is_expected, F.col("home_status_id")).otherwise(
        F.col("other_status_id")
    )
    label = F.when(is_expected, F.col("home_label")).otherwise(
        tables.rules.other_status
    )
    return _join_tenant_groups(
        people, attendance_groups(tables, "group_name"), tables.person
    ).select(
        *MEMBER_KEY,
        status_id.alias("status_id"),
        label.alias("status_label"),
        "created_at",
    )


def rebuild_memberships(tables: Tables) -> DataFrame:
    """Return ``membership`` with attendance group rows rebuilt and ``status_label`` on every row."""
    manual_memberships = exclude_attendance_groups(tables, tables.membership).distinct()
    return build_attendance_memberships(tables).unionByName(
        with_member_status(tables, manual_memberships)
    )


def get_latest_member_statuses(tables: Tables) -> DataFrame:
    """Return the ``status_label`` from the latest stored record of each attendance group member."""
    latest = (
        filter_to_attendance_groups(tables, tables.membership)
        .groupBy(MEMBER_KEY)
        .agg(F.max(F.struct("created_at", "status_id"))["status_id"].alias("status_id"))
    )
    return with_member_status(tables, latest).select(*MEMBER_KEY, "status_label")


def infer_secondary_units(tables: Tables) -> DataFrame:
    """Infer secondary units from regular group memberships, with the ``option_value`` to select."""
    is_other = F.col("status_label") == tables.rules.other_status
    other_statuses = get_member_statuses(tables).where(is_other).select(STATUS_KEY)
    members = tables.membership.select(*MEMBER_KEY, "status_id")
    regular_members = lookup_join(members, other_statuses, STATUS_KEY, "anti")
    attendance_members = lookup_join(
        regular_members, attendance_groups(tables, "group_name"), GROUP_KEY
    )
    person_groups = attendance_members.select(*PERSON_KEY, "group_name").distinct()
    return find_unselected_units(tables, person_groups, tables.person).select(
        *PERSON_KEY, "unit_id", F.col("unit_name").alias("option_value")
    )
