"""Helpers that restrict a job to part of a table, by tenant or by key and partition."""

from __future__ import annotations

import functools
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import PERSON_KEY, TENANT_KEY
from musterline.operators.joins import try_broadcast_join, lookup_join
from musterline.sources.scratch import materialize

# Maximum number of tenants in a pushed-down IN filter; larger selections use a join.
TENANTS_IN_FILTER = 1000
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Tenants:
    """A tenant selection, built from ids or a DataFrame with ``tenant_id``. None selects all."""

    def __init__(self, selection: DataFrame | Sequence[int] | None = None):
        self.is_all = selection is None
        self._table = None
        if isinstance(selection, DataFrame):
            tenant_ids_df = selection.select(TENANT_KEY).dropna().distinct()
            selection = [
                row.tenant_id for row in tenant_ids_df.take(TENANTS_IN_FILTER + 1)
            ]
            if len(selection) > TENANTS_IN_FILTER:
                self._table = materialize(tenant_ids_df)
        self.is_empty = not self.is_all and not selection
        self._listed = ", ".join(f"{int(tenant_id)}L" for tenant_id in selection or ())

    @classmethod
    def of(cls, selection: TenantChoice) -> Tenants:
        """Coerce a job's ``tenants`` argument to a ``Tenants`` instance."""
        return selection if isinstance(selection, cls) else cls(selection)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the selected tenant ids as a DataFrame. Not meaningful when ``is_all`` is true."""
        if self._table is not None:
            return self._table
        ids_sql = (
            f"explode(array_distinct(CAST(array({self._listed}) AS array<bigint>)))"
        )
        return spark.sql(f"SELECT {ids_sql} AS tenant_id")

    def near(self, df: DataFrame) -> DataFrame:
        """Filter to the selected tenants if no join is needed; otherwise return all rows."""
        return (
            df
            if self.is_all or self._table is not None
            else df.where(self._is_listed())
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to the selected tenants."""
        if self._table is None:
            return self.near(df)
        return lookup_join(df, self._table, TENANT_KEY, "semi").select(df.columns)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to the selected tenants."""
        if self._table is None:
            return df.where(F.lit(False) if self.is_all else ~self._is_listed())
        return lookup_join(df, self._table, TENANT_KEY, "anti").select(df.columns)

    def _is_listed(self) -> Column:
        predicate = f"tenant_id IS NOT NULL AND tenant_id IN ({self._listed})"
        return F.expr(predicate if self._listed else "false")


ALL_TENANTS = Tenants()
TenantChoice = Tenants | DataFrame | Sequence[int] | None


class Partitioning(NamedTuple):
    """A partitioning scheme that maps rows to a bounded number of partition values."""

    column: str
    expression: str
    type: str

    def value(self) -> Column:
        """Return each row's partition value as a string."""
        return F.coalesce(F.expr(self.expression).cast("string"), F.lit(NULL_PARTITION))

    def among(self, values: Collection[str]) -> Column:
        """Return a predicate for the given partitions that can be pushed down to the scan."""
        literals = [
            f"CAST('{value}' AS {self.type})"
            for value in sorted(values)
            if value != NULL_PARTITION
        ]
        is_null = F.isnull(F.expr(self.expression))
        in_values = F.expr(
            f"{self.expression} IN ({', '.join(literals)})" if literals else "false"
        )
        return is_null | in_values if NULL_PARTITION in values else ~is_null & in_values


BY_DATE = Partitioning("meet_date", "meet_date", "date")
BY_TENANT = Partitioning(
    "tenant_bucket", "pmod(xxhash64(bigint(tenant_id)), 32)", "bigint"
)


class Scope:
    """The rows matching a set of distinct ``keys``, such as the days that have changed.

    ``keys`` is read several times, and its columns must determine the partition.
    """

    def __init__(self, keys: DataFrame, partitioning: Partitioning):
        self.keys, self.by = keys, partitioning

    @functools.cached_property
    def partitions(self) -> list[str]:
        """The distinct partition values of the keys."""
        return [
            row[0] for row in self.keys.select(self.by.value()).distinct().collect()
        ]

    def near(self, df: DataFrame) -> DataFrame:
        """Return all rows in the scope's partitions."""
        return df.where(self.by.among(self.partitions))

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the scope's keys."""
        return self._joined(df, "semi")

    def beside(self, df: DataFrame) -> DataFrame:
        """Return the rows in the scope's partitions that do not match its keys."""
        return self._joined(df, "anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        df, join_keys = self.near(df), self.keys.columns
        if (
            join_keys != PERSON_KEY
            or (joined := try_broadcast_join(df, self.keys, join_keys, how)) is None
        ):
            joined = lookup_join(df, self.keys, join_keys, how)
        return joined.select(df.columns)
