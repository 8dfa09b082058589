"""Helpers for building small exports and comparing results. All names and numbers are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from musterline.sources.schemas import SCHEMAS
from musterline.statements import load_partial_statement, with_shared_ctes

SUNDAY = date(2026, 2, 1)


def week(offset: int) -> date:
    """Return the Sunday ``offset`` weeks after ``SUNDAY``."""
    return SUNDAY + timedelta(weeks=offset)


class Sample:
    """Builder for a test export. Each added row is assigned to the current ``tenant``."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self.tenant = 1

    def add(self, table: str, first, *rest) -> Sample:
        values = (first, self.tenant, *rest)
        self.rows[table].append(dict(zip(SCHEMAS[table].names, values, strict=True)))
        return self

    def unit(self, unit_id, name, days=1):
        return self.add("unit", unit_id, name, days)

    def category(self, category_id, name, parent_id=None):
        return self.add("grp_category", category_id, name, parent_id)

    def group(self, group_id, name, days=1, archived=0, category=None):
        return self.add("grp", group_id, name, category, archived, None, "no", 0, days)

    def status(self, status_id, kind, label, rank=0, require_unit=1):
        return self.add("status_option", status_id, kind, label, rank, 0, require_unit)

    def field(self, field_id, name="Secondary Units", rank=0):
        return self.add("custom_field", field_id, name, rank, "select", 1, None)

    def option(self, option_id, field_id, value, rank=0):
        return self.add("custom_field_option", option_id, field_id, value, rank)

    def person(
        self,
        person_id,
        unit_id=None,
        status_id=None,
        first="Ann",
        last="Lee",
        created=None,
    ):
        return self.add("person", person_id, first, last, unit_id, status_id, created)

    def value(self, person_id, field_id, option_id):
        return self.add("custom_field_value", person_id, field_id, option_id)

    def member(self, person_id, group_id, status_id=None, created=None):
        return self.add("membership", person_id, group_id, status_id, created)

    def mark(
        self, person_id, group_id, present=1, meet_date=SUNDAY, checkin=None, saved=None
    ):
        saved = saved or datetime.combine(meet_date, time(12))
        return self.add(
            "attendance", person_id, group_id, meet_date, present, checkin, saved
        )

    def group_count(self, group_id, headcount, meet_date=SUNDAY):
        return self.add("group_headcount", group_id, meet_date, headcount)

    def unit_count(self, unit_id, headcount, meet_date=SUNDAY):
        return self.add("unit_headcount", unit_id, meet_date, headcount)

    def write(self, folder: Path, file_stem: str = "rows") -> str:
        """Write ``<file_stem>.parquet`` to each table's directory and return the export path."""
        for table, rows in self.rows.items():
            write_rows(folder, table, rows, file_stem)
        return str(folder)


def write_rows(folder: Path, table: str, rows: list[dict], file_stem: str) -> None:
    """Write the rows as one Parquet file in the table's directory."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SCHEMAS[table].toNullable())
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{file_stem}.parquet"
    )


EARLY, LATE = 1, 2
EARLY_GROUP, LATE_GROUP = 11, 12
REGULAR = 21
ANN, BEN = 101, 102


def make_two_service_sample() -> Sample:
    """Build a sample with two units and their attendance groups, with Ann in Early and Ben in Late."""
    sample = (
        Sample()
        .unit(EARLY, "Early")
        .unit(LATE, "Late")
        .status(REGULAR, "person", "Regular")
    )
    sample.group(EARLY_GROUP, "Early Attendance").group(LATE_GROUP, "Late Attendance")
    return sample.person(ANN, EARLY, REGULAR).person(BEN, LATE, REGULAR, first="Ben")


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, optionally selecting only ``columns``."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def to_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(
        to_multiset(data, *columns).elements(),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the tables of an export."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            table_path = Path(folder, f"{table}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def run_statement(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement that may reference the shared CTEs."""
    return run_sql(folder, with_shared_ctes(statement))


def run_partial_statement(folder: str, subpackage: str, name: str) -> pa.Table:
    """Load the named partial SQL statement and run it against an export."""
    return run_sql(folder, load_partial_statement(subpackage, name))


def assert_same_table(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at(table: str) -> Iterator[None]:
    """Simulate a crash right after ``table``'s files are written, and assert that the block raises."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        if f"/table={table}/" in path:
            raise OSError("stopped for the test")

    with mock.patch.object(DataFrameWriter, "parquet", write_then_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def plans_of_writes(table: str) -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written to ``table`` inside the block."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path, *args, **kwargs):
        if f"/table={table}/" in path:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
