"""The warehouse that jobs operate on: their output tables overlaid on a read-only export.

Tables that no job has modified are read directly from the current export. When a job first modifies
a table, a snapshot of the export's version is stored too. Every later job starts by syncing the
export's inserts, updates and deletes since then, so it sees both current data and earlier results.
"""

from __future__ import annotations

import copy
import logging
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.errors import JobPreconditionError
from musterline.keys import (
    CATEGORY_KEY,
    FIELD_KEY,
    GROUP_KEY,
    MARK_KEY,
    OPTION_KEY,
    PERSON_KEY,
    STATUS_KEY,
    UNIT_KEY,
    UNIT_LEVEL,
)
from musterline.operators import differences
from musterline.operators.joins import union_all
from musterline.operators.scopes import (
    ALL_TENANTS,
    BY_DATE,
    BY_TENANT,
    Partitioning,
    Scope,
    Tenants,
)
from musterline.sources import progress
from musterline.sources.schemas import SCHEMAS
from musterline.sources.scratch import materialize, new_scratch_folder
from musterline.sources.store import TableStore, rebalance_by_partition
from musterline.sources.tables import Source, Tables, open_tables

# The attendance table is stored as two tables, so that the recurring roll-up can overwrite the
# unit marks without touching the group marks.
GROUP_MARKS = "attendance_of_groups"
UNIT_MARKS = "attendance_of_units"

# Metadata key for the latest date of the stored group marks. Later marks are read from the export.
STORED_UNTIL = "group_marks_stored_until"
# Metadata key for the checksums of the export's tables as of the last sync.
CHECKSUMS = "export_checksums"

# Merge keys that match an exported row to a stored row. Other tables match on all columns.
_KEYS_WITH_NEW_IDS = {
    "grp_category": CATEGORY_KEY,
    "grp": GROUP_KEY,
    "status_option": STATUS_KEY,
    "custom_field": FIELD_KEY,
    "custom_field_option": OPTION_KEY,
}
_KEYS = {
    **_KEYS_WITH_NEW_IDS,
    "unit": UNIT_KEY,
    "person": PERSON_KEY,
    GROUP_MARKS: MARK_KEY,
    UNIT_MARKS: MARK_KEY,
}

log = logging.getLogger(__name__)


def get_stored_names(*tables: str) -> list[str]:
    """Return the physical table names for any of the twelve core tables."""
    split_tables = {"attendance": (GROUP_MARKS, UNIT_MARKS)}
    return [name for table in tables for name in split_tables.get(table, (table,))]


_EXPORT_SYNCED_TABLES = get_stored_names(*SCHEMAS)


def _filter_marks_by_level(attendance: DataFrame, name: str) -> DataFrame:
    group_id = F.col("group_id")
    is_group_mark = (group_id != UNIT_LEVEL) | group_id.isNull()
    return attendance.where(
        is_group_mark if name == GROUP_MARKS else group_id == UNIT_LEVEL
    )


def _export_snapshot_name(name: str) -> str:
    return f"{name}_as_exported"


class Warehouse(TableStore):
    """An output folder overlaid on ``source`` that keeps the twelve core tables in sync with it."""

    def __init__(self, spark: SparkSession, folder: str, source: Tables):
        super().__init__(spark, folder)
        self.source = source

    def tables(self, tenants: Tenants = ALL_TENANTS) -> Tables:
        """Return a snapshot of the core tables, isolated from later writes."""
        return Tables(copy.copy(self)._declared_columns, self.source.rules).of_tenants(
            tenants
        )

    def find(self, name: str) -> DataFrame | None:
        if name == "attendance" and (GROUP_MARKS in self or UNIT_MARKS in self):
            # The literal lets the optimizer prune this union branch when filtering for group marks.
            unit_level = F.lit(UNIT_LEVEL).cast("bigint")
            unit_marks = self.read(UNIT_MARKS).withColumn("group_id", unit_level)
            return self.read(GROUP_MARKS).unionByName(unit_marks)
        if name not in self:
            return self.exported(name)
        newer_marks = self._later_marks() if name == GROUP_MARKS else None
        return (
            super().find(name)
            if newer_marks is None
            else super().find(name).unionByName(newer_marks)
        )

    def exported(self, name: str) -> DataFrame | None:
        """Return the source's version of a table or of one level of ``attendance``, or None."""
        if name in (GROUP_MARKS, UNIT_MARKS):
            return (
                _filter_marks_by_level(self.source.attendance, name)
                if "attendance" in self.source
                else None
            )
        return self.source.find(name) if name in SCHEMAS else None

    def write(self, name: str, df: DataFrame) -> None:
        with self._replacing_whole(name):
            super().write(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        with self.transaction():
            self._take_over(name)
            super().append(name, df)

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning,
        values: Collection[str],
    ) -> None:
        with self.transaction():
            self._take_over(name)
            super().write_partitions(name, df, partitioning, values)

    def copy(self, name: str, copy_name: str) -> None:
        with self.transaction():
            if name not in self:
                self._remember_export(name)
                super().copy(_export_snapshot_name(name), copy_name)
                return
            super().copy(name, copy_name)
            newer_marks = self._later_marks() if name == GROUP_MARKS else None
            if newer_marks is not None and not newer_marks.isEmpty():
                self.append(copy_name, newer_marks)

    def restore(self, name: str, copy_name: str, tenants: Tenants) -> None:
        """Restore the given tenants' rows from a copy. A full restore reuses the copy's files."""
        if tenants.is_all:
            with self._replacing_whole(name):
                super().copy(copy_name, name)
        else:
            self.replace_tenants(name, tenants.inside(self.read(copy_name)), tenants)

    def write_table(self, name: str, df: DataFrame) -> None:
        """Overwrite a core table, using the column order of its schema."""
        df = df.select(SCHEMAS[name].names)
        with self.transaction():
            for stored_name in get_stored_names(name):
                self.write(
                    stored_name,
                    (
                        df
                        if stored_name == name
                        else _filter_marks_by_level(df, stored_name)
                    ),
                )

    def drop_table(self, name: str) -> None:
        """Drop the stored version of a core table, so that reads fall back to the source."""
        with self.transaction():
            for stored_name in get_stored_names(name):
                self.drop(stored_name)
                self.drop(_export_snapshot_name(stored_name))
                self._just_seen.discard(stored_name)

    def add_rows(self, name: str, df: DataFrame) -> None:
        """Append to a core table, dropping columns that are not in its schema."""
        if name not in self or not df.isEmpty():
            self.append(
                name,
                df.select(
                    [column for column in SCHEMAS[name].names if column in df.columns]
                ),
            )

    def replace_tenants(self, name: str, df: DataFrame, tenants: Tenants) -> None:
        """Replace all of the given tenants' rows in a table with ``df``."""
        stored_df = None if tenants.is_all else self.find(name)
        if stored_df is None:
            self.write(name, df)
        elif name == "membership" and name in self:
            # The only large table that recurring jobs overwrite per tenant.
            self.replace(name, df, Scope(tenants.as_table(self.spark), BY_TENANT))
        elif name in (GROUP_MARKS, UNIT_MARKS) and self.can_extend(name):
            self._replace_marks(name, df, tenants)
        else:
            self.write(name, union_all(tenants.outside(stored_df), df))

    def remove_tenants(self, name: str, tenants: Tenants) -> None:
        """Delete the given tenants' rows from a job-created table, if it exists."""
        if tenants.is_all:
            self.drop(name)
        elif name.startswith((GROUP_MARKS, UNIT_MARKS)) and self.can_extend(name):
            self.rewrite_without(name, tenants)
        elif name in self:
            self.write(name, tenants.outside(self.read(name)))

    def take_up_export(
        self, tables: Iterable[str], dates: Collection[str] | None = None
    ) -> None:
        """Sync the export's changes into any of ``tables`` that jobs have written.

        Only changed tables are written. For tables with a date column, only the changed dates are
        written, optionally limited to ``dates``. New and updated rows are upserted by key. Unit-level
        changes made after a tenant's roll-up are ignored, as the next roll-up would overwrite them.
        """
        self.source.read_afresh()
        self._just_seen.clear()
        with self.transaction():
            changed_by_table, checksums = self._compare_with_export(tables, dates)
            for name, changed_dates in changed_by_table.items():
                self._take_up(name, changed_dates)
            if checksums:
                self.note(CHECKSUMS, checksums)

    def tables_to_read(self) -> Tables:
        """Return ``tables`` for a read-only caller, which cannot sync the export.

        Accessing a stored table logs a warning if its export has changed since the last job.
        """
        snapshot, tables = copy.copy(self), self.tables()

        def find_and_warn_if_stale(name: str) -> DataFrame | None:
            if snapshot._compare_with_export([name], None)[0]:
                log.warning(
                    "%s lacks changes of the export; run take_up_export or any job",
                    name,
                )
            return tables.find(name)

        return Tables(find_and_warn_if_stale, tables.rules)

    def _load_last_commit(self) -> None:
        super()._load_last_commit()
        # Tables whose export this job has already snapshotted, so that copies can reuse the files.
        self._just_seen: set[str] = set()

    @contextmanager
    def _replacing_whole(self, name: str) -> Iterator[None]:
        with self.transaction():
            needs_snapshot = name == GROUP_MARKS or name not in self
            yield
            if needs_snapshot and name in _EXPORT_SYNCED_TABLES:
                self._remember_export(name)
            if name == GROUP_MARKS:
                self._note_last_stored_date()

    def _remember_export(self, name: str) -> None:
        if name in self._just_seen:
            return
        if (export_df := self.exported(name)) is not None:
            self.write(_export_snapshot_name(name), export_df)
        elif name in self:
            super().copy(name, _export_snapshot_name(name))
        else:
            raise JobPreconditionError(
                f"there is no table {name} in {self.folder} or its export"
            )
        checksums = self.notes.get(CHECKSUMS, {})
        self.note(
            CHECKSUMS,
            {table: by_date for table, by_date in checksums.items() if table != name},
        )
        self._just_seen.add(name)

    def _take_over(self, name: str) -> None:
        if name not in self and self.exported(name) is not None:
            if name == GROUP_MARKS:
                self.write(name, self.read(name))
            else:
                self.copy(name, name)

    def _replace_marks(self, name: str, df: DataFrame, tenants: Tenants) -> None:
        """Write the tenants' marks to a separate folder, so their next job rewrites only that one."""
        newer_marks = self._later_marks() if name == GROUP_MARKS else None
        with self.transaction():
            self.rewrite_without(name, tenants)
            self.append(name, df)
            if newer_marks is not None and not newer_marks.isEmpty():
                self.append(name, tenants.outside(newer_marks))
                self.append(_export_snapshot_name(name), newer_marks)
            if name == GROUP_MARKS:
                self._note_last_stored_date()

    def _note_last_stored_date(self) -> None:
        marks = (
            super()
            .find(GROUP_MARKS)
            .unionByName(self.read(_export_snapshot_name(GROUP_MARKS)))
        )
        self.note(STORED_UNTIL, marks.agg(F.max("meet_date").cast("string")).first()[0])

    def _is_later(self) -> str:
        cutoff_date = self.notes[STORED_UNTIL]
        return "meet_date IS NOT NULL" + (
            f" AND meet_date > DATE '{cutoff_date}'" if cutoff_date else ""
        )

    def _later_marks(self) -> DataFrame | None:
        marks = self.exported(GROUP_MARKS)
        return None if marks is None else marks.where(self._is_later())

    def _compare_with_export(
        self, tables: Iterable[str], dates: Collection[str] | None
    ) -> tuple[dict[str, list[str]], dict[str, dict[str, str]]]:
        """Return the changed dates per stored table and the checksums to save after syncing."""
        stored_names = [name for name in get_stored_names(*tables) if name in self]
        exports = {
            name: df for name in stored_names if (df := self.exported(name)) is not None
        }
        checksums = dict(self.notes.get(CHECKSUMS, {}))
        if not exports:
            return {}, checksums
        if GROUP_MARKS in exports:
            exports[GROUP_MARKS] = exports[GROUP_MARKS].where(
                f"NOT ({self._is_later()})"
            )
        for name, df in exports.items():
            if dates is not None and "meet_date" in df.columns:
                exports[name] = df.where(BY_DATE.among(dates))
        snapshots_to_hash = [
            _export_snapshot_name(name) for name in exports if name not in checksums
        ]
        computed = differences.date_checksums(
            {**exports, **{table: self.read(table) for table in snapshots_to_hash}}
        )
        changed_by_table = {}
        for name in exports:
            old, new = (
                checksums.get(name, computed.get(_export_snapshot_name(name))),
                computed[name],
            )
            if dates is not None and "meet_date" in exports[name].columns:
                new = {
                    **{
                        day: checksum
                        for day, checksum in old.items()
                        if day not in dates
                    },
                    **new,
                }
            if changed_dates := [
                day for day in {*old, *new} if old.get(day) != new.get(day)
            ]:
                changed_by_table[name] = changed_dates
            checksums[name] = new
        return changed_by_table, checksums

    def _take_up(self, name: str, dates: list[str]) -> None:
        versions = (
            self.read(_export_snapshot_name(name)),
            self.exported(name),
            super().find(name),
        )
        has_dates = dates != [differences.UNDATED_PARTITION]
        snapshot_df, export_df, stored_df = (
            df.where(BY_DATE.among(dates)) if has_dates else df for df in versions
        )
        changes = differences.changed_rows(snapshot_df, export_df)
        if name in (GROUP_MARKS, UNIT_MARKS):
            changes = changes.sortWithinPartitions("meet_date", *GROUP_KEY, "person_id")
        changes = exported_changes = materialize(changes)
        if name in (UNIT_MARKS, "unit_headcount"):
            rolled_up = progress.read_progress(self).where(
                progress.has_step(progress.ROLLED_UP)
            )
            changes = Tenants(rolled_up).outside(changes)
        merge_key = _KEYS.get(name, export_df.columns)
        if name in _KEYS_WITH_NEW_IDS:
            if conflict := differences.find_key_conflicts(
                stored_df, changes, merge_key
            ).first():
                raise JobPreconditionError(
                    f"the export now gives another row of {name} the id of {conflict}; if the "
                    "application has loaded the written tables, run adopt_export"
                )

        def rewrite(
            table: str, incoming_df: DataFrame, *unchanged_dfs: DataFrame
        ) -> None:
            if has_dates:
                merged_df = union_all(
                    *unchanged_dfs, rebalance_by_partition(incoming_df, BY_DATE)
                )
                self.write_partitions(table, merged_df, BY_DATE, dates)
            else:
                self.write(table, union_all(*unchanged_dfs, incoming_df))

        if (
            self.can_extend(_export_snapshot_name(name))
            and exported_changes.where("copies = 0").isEmpty()
        ):
            self.append(
                _export_snapshot_name(name), differences.added_rows(exported_changes)
            )
        else:
            rewrite(_export_snapshot_name(name), export_df)
        if not changes.isEmpty():
            unchanged_df, outdated_df = differences.split_by_changes(
                stored_df, changes, merge_key
            )
            if self.can_extend(name) and outdated_df.isEmpty():
                self.append(name, differences.added_rows(changes))
            else:
                rewrite(name, differences.added_rows(changes), unchanged_df)

    def _declared_columns(self, name: str) -> DataFrame | None:
        df = self.find(name)
        return None if df is None else df.select(SCHEMAS[name].names)


# The target of a job: an open warehouse, or a source from which to open one.
Target = Source | Warehouse


def open_warehouse(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    reads: Iterable[str] = tuple(SCHEMAS),
) -> Warehouse:
    """Open the warehouse in ``output`` on top of a source and sync the tables listed in ``reads``.

    Without an output folder, the job is a dry run: it does all its work in a scratch folder that
    is deleted when the application ends.
    """
    if not isinstance(source, Warehouse):
        source = Warehouse(
            spark, output or new_scratch_folder(spark), open_tables(spark, source)
        )
    elif output is not None:
        raise ValueError("an open warehouse already has its output folder")
    if not source.in_transaction:
        source.take_up_export(reads)
    return source
