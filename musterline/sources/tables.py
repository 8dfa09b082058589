"""Lazy access to the twelve input tables and the rules used to interpret them."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.errors import ExportValidationError
from musterline.operators.joins import union_all
from musterline.operators.scopes import Tenants
from musterline.rules import DEFAULT_RULES, Rules
from musterline.sources import files
from musterline.sources.schemas import (
    SCHEMAS,
    MISSING_COLUMN_SENTINELS,
    find_schema_mismatches,
    with_sentinel_defaults,
)


class Tables:
    """Exposes each table as an attribute (``tables.person``) or by name (``tables["person"]``).

    ``loader`` returns the DataFrame for a table name, or None if there is no such table. It is
    called lazily and its results are cached. ``Tables(frames.get)`` wraps a dict of DataFrames,
    and ``Tables(spark.table)`` wraps a catalog.
    """

    def __init__(
        self, loader: Callable[[str], DataFrame | None], rules: Rules = DEFAULT_RULES
    ):
        self.find = functools.cache(loader)
        self.rules = rules
        self.whole = self

    def __contains__(self, name: str) -> bool:
        return self.find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise ExportValidationError(f"table {name} is missing")
        return self.find(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def read_afresh(self) -> None:
        """Clear the table cache so the next access picks up newly added files."""
        self.find.cache_clear()

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self.find(name),
            self.rules,
        )

    def of_tenants(self, tenants: Tenants) -> Tables:
        """Filter all tables to ``tenants``. The unfiltered tables remain available as ``whole``."""
        if tenants.is_all:
            return self
        filtered = Tables(
            lambda name: tenants.inside(self[name]) if name in self else None,
            self.rules,
        )
        filtered.whole = self.whole
        return filtered

    def check_required_values(self, *names: str) -> None:
        """Raise if a named table is missing or has nulls in a non-nullable column.

        For valid tables, Parquet statistics answer this check without scanning rows.
        """
        violation_dfs = []
        for name in names:
            null_checks = [
                f"{field.name} IS NULL" for field in SCHEMAS[name] if not field.nullable
            ]
            violation_dfs.append(
                self[name]
                .where(" OR ".join(null_checks))
                .select(F.lit(name).alias("name"))
            )
        if invalid_tables := sorted(
            row.name for row in union_all(*violation_dfs).distinct().collect()
        ):
            raise ExportValidationError(
                f"nulls in required columns of {', '.join(invalid_tables)}"
            )


class Export(Tables):
    """A folder in which each table is a Parquet file or folder called ``<table>.parquet``.

    Each table's columns and types are validated on first access, because just applying the declared
    schema would silently read a missing column as nulls.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(self._read, rules)
        self.spark = spark
        self.folder = folder

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str) -> DataFrame | None:
        if not files.exists(self.spark, self.location(name)):
            return None
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))
        # Schema inference also finds partition columns but runs a job, so try the footer first.
        if find_schema_mismatches(name, files.read_footer_schema(df)):
            if mismatches := find_schema_mismatches(
                name, self.spark.read.parquet(self.location(name)).schema
            ):
                raise ExportValidationError("; ".join(mismatches))
        # Spark moves partition columns to the end, so restore the declared column order.
        return (
            df if df.columns == SCHEMAS[name].names else df.select(SCHEMAS[name].names)
        )

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table as a streaming source that picks up new files in its folder.

        The stream fails if a file is missing a declared column. ``extra_columns`` are additional
        columns to select, such as fields of ``_metadata``.
        """
        column_names = self[name].columns
        reader = self.spark.readStream.schema(with_sentinel_defaults(SCHEMAS[name]))
        # By default, Spark skips files more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so the path can be either a single file or a folder.
        df = reader.parquet(f"{self.folder}/{{{name}}}.parquet")
        missing_column_checks = " ".join(
            f"WHEN {field.name} = {MISSING_COLUMN_SENTINELS[field.dataType]} "
            f"THEN raise_error('{name}.{field.name} is missing in a new file')"
            for field in SCHEMAS[name]
        )
        declared_columns = [
            F.col(column).alias(column, metadata={"declared": True})
            for column in column_names
        ]
        return df.where(f"CASE {missing_column_checks} ELSE true END").select(
            *declared_columns, *extra_columns
        )


# Report input: an export folder path or a ``Tables`` instance.
Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve ``source`` to a ``Tables`` instance."""
    return source if isinstance(source, Tables) else Export(spark, source)
