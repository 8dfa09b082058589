"""Per-tenant checksums for detecting changes to people or memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.text import format_timestamp_ntz
from musterline.keys import PERSON_KEY, TENANT_KEY, UNIT_LEVEL
from musterline.operators import fingerprints
from musterline.operators.digest import ordered_md5
from musterline.operators.secondary import get_choices_of_secondary_options
from musterline.sources.tables import Source, open_tables


def people_fingerprint(spark: SparkSession, source: Source) -> DataFrame:
    """A fingerprint of people's units, statuses and secondary units that ignores row order.

    Scope 'with_secondary' covers the people who have a secondary unit, and 'all' covers everyone.
    """
    return fingerprints.fingerprint_people(open_tables(spark, source))


def membership_fingerprint(spark: SparkSession, source: Source) -> DataFrame:
    """Return a fingerprint of each tenant's group memberships, ignoring row order and duplicates."""
    return fingerprints.fingerprint_memberships(open_tables(spark, source).membership)


def _fill_missing_tenants(df: DataFrame, digests: DataFrame) -> DataFrame:
    return (
        df.select(TENANT_KEY)
        .distinct()
        .join(digests, TENANT_KEY, "left")
        .fillna({"entries": 0})
    )


def people_ordered_digest(spark: SparkSession, source: Source) -> DataFrame:
    """Reproduce the MD5 that a tenant's source database computes over people with a secondary unit.

    Use it to reconcile an export with that database. To match the source, the person ID is used as
    the separator between an entry's unit, status and secondary unit rather than as a value.
    """
    tables = open_tables(spark, source)
    df = (
        get_choices_of_secondary_options(tables)
        .distinct()
        .join(tables.person, PERSON_KEY)
    )
    columns = [
        F.col(name).cast("string") for name in fingerprints.PERSON_FINGERPRINT_COLUMNS
    ]
    entry = F.call_function("concat_ws", *columns)
    return _fill_missing_tenants(
        tables.person, ordered_md5(df, entry, ["person_id", "option_id"])
    )


def membership_ordered_digest(spark: SparkSession, source: Source) -> DataFrame:
    """Reproduce the MD5 that a tenant's source database computes over group memberships, oldest first."""
    membership = open_tables(spark, source).membership
    df = membership.where(F.col("group_id") != UNIT_LEVEL).distinct()
    id_columns = ["person_id", "group_id", "status_id"]
    entry = F.concat_ws("#", *id_columns, format_timestamp_ntz(F.col("created_at")))
    return _fill_missing_tenants(
        membership, ordered_md5(df, entry, ["created_at", *id_columns])
    )
