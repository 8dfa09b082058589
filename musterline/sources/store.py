"""Parquet table store with atomic multi-table commits.

Plain Parquet cannot overwrite a table that is being read, or two tables atomically. Every write
therefore goes to a new folder, ``table=<name>/attempt=<token>``, and a small commit file, written
last, maps each table and overwritten partition to its folder. Reads are plain scans. An aborted
job leaves only unreferenced folders behind, and files are never overwritten or deleted.
"""

from __future__ import annotations

import bisect
import dataclasses
import functools
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.errors import ConcurrentWriteError, JobPreconditionError
from musterline.operators.joins import union_all
from musterline.operators.scopes import Partitioning, Scope, Tenants
from musterline.sources import files

PARALLEL_WRITES = 8
OPEN_SCANS = 64
# Once a table has this many folders, compacting it is preferable to appending.
FOLDERS_PER_TABLE = 16


@dataclasses.dataclass(frozen=True)
class _TableEntry:
    """A table's entry in the commit file. Mapped ``partitions`` override the base ``folders``."""

    types: Mapping[str, str]
    folders: Sequence[str] = ()
    by: Sequence[str] = ()
    partitions: dict[str, str] = dataclasses.field(default_factory=dict)


def rebalance_by_partition(df: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Rebalance rows by partition value. Adaptive execution still splits skewed partitions."""
    keyed_df = df.withColumn("_partition", F.expr(partitioning.expression))
    return keyed_df.hint("rebalance", "_partition").drop("_partition")


def _open(
    spark: SparkSession,
    root: str,
    types: tuple[tuple[str, str], ...],
    folders: tuple[str, ...],
) -> DataFrame:
    return (
        spark.read.schema(", ".join(f"`{name}` {dtype}" for name, dtype in types))
        .option("basePath", root)
        .parquet(*(f"{root}/{folder}" for folder in folders))
        .select(*dict(types))
    )


class TableStore:
    """Transactional store of named tables and the progress ``notes`` committed with them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._pool: ThreadPoolExecutor | None = None
        # Written folders are immutable, so their file listings can be cached.
        self._open = functools.lru_cache(OPEN_SCANS)(
            functools.partial(_open, spark, self.folder)
        )
        self._load_last_commit()

    def __contains__(self, name: str) -> bool:
        return name in self._listings

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data folders."""
        entry = self._listings[name]
        return [
            f"{self.folder}/{path}"
            for path in (*entry.folders, *entry.partitions.values())
        ]

    def unlisted_folders(self) -> list[str]:
        """Return unreferenced folders from earlier versions and from aborted or running jobs."""
        root = files.qualify_path(self.spark, self.folder)
        table_folders = (
            folder for name in self._listings for folder in self.folders(name)
        )
        referenced = {
            root + folder.removeprefix(self.folder) for folder in table_folders
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        candidates = []
        for folder in files.glob_paths(self.spark, f"{root}/table=*/attempt=*"):
            has_live_partitions = folder in referenced_parents
            candidates += (
                files.glob_paths(self.spark, f"{folder}/*=*")
                if has_live_partitions
                else [folder]
            )
        return sorted(set(candidates) - referenced)

    def find(self, name: str) -> DataFrame | None:
        """Return a snapshot of a table, unaffected by later writes, or None if it is missing."""
        return self._rows(self._listings[name]) if name in self else None

    def read(self, name: str) -> DataFrame:
        """Like ``find``, but raise ``JobPreconditionError`` if the table does not exist."""
        df = self.find(name)
        if df is None:
            raise JobPreconditionError(f"there is no table {name} in {self.folder}")
        return df

    def read_near(self, name: str, scope: Scope) -> DataFrame:
        """Read the partitions in ``scope``, pruning other partition folders before file listing."""
        entry = self._listings.get(name)
        if entry is None or tuple(entry.by) != scope.by:
            return scope.near(self.read(name))
        partition_paths = {
            value: entry.partitions[value]
            for value in scope.partitions
            if value in entry.partitions
        }
        folders = entry.folders if len(partition_paths) < len(scope.partitions) else ()
        return scope.near(
            self._rows(_TableEntry(entry.types, folders, entry.by, partition_paths))
        )

    def write(self, name: str, df: DataFrame) -> None:
        """Create or overwrite a table with ``df``."""
        with self.transaction():
            folder = self._start(name, files.create_writer(df).parquet)
            self._list(name, _TableEntry(dict(df.dtypes), [folder]))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, filling missing columns with nulls."""
        entry = self._listings.get(name)
        if entry is None or entry.partitions:
            existing_df = self.find(name)
            self.write(name, df if existing_df is None else union_all(existing_df, df))
            return
        df = self._with_stored_types(entry, df)
        with self.transaction():
            folders = [
                *entry.folders,
                self._start(name, files.create_writer(df).parquet),
            ]
            self._list(name, _TableEntry(dict(df.dtypes), folders))

    def can_extend(self, name: str) -> bool:
        """Return whether a table is unpartitioned and has room to append without a rewrite."""
        entry = self._listings.get(name)
        return (
            bool(entry)
            and not entry.partitions
            and len(entry.folders) < FOLDERS_PER_TABLE
        )

    def rewrite_without(self, name: str, tenants: Tenants) -> None:
        """Delete the tenants' rows from an unpartitioned table, rewriting only affected folders."""
        types = self._listings[name].types
        folders = self._listings[name].folders
        df = union_all(
            *(
                self._scan(types, [path]).withColumn("_in", F.lit(path))
                for path in folders
            )
        )
        affected_folders = [
            row[0] for row in tenants.inside(df).select("_in").distinct().collect()
        ]
        if affected_folders:
            with self.transaction():
                self._list(
                    name,
                    _TableEntry(
                        types,
                        [path for path in folders if path not in affected_folders],
                    ),
                )
                self.append(name, tenants.outside(self._scan(types, affected_folders)))

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning,
        values: Collection[str],
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other partitions untouched."""
        entry = self._listings.get(name, _TableEntry(dict(df.dtypes)))
        if entry.partitions and tuple(entry.by) != partitioning:
            raise ValueError(f"table {name} is partitioned by {entry.by[0]}")
        df = self._with_stored_types(entry, df)

        def write_files(folder: str) -> None:
            keyed_df = df.withColumn(
                partitioning.column, F.expr(partitioning.expression)
            )
            files.create_writer(keyed_df).partitionBy(partitioning.column).parquet(
                folder
            )
            files.make_folders(
                self.spark,
                folder,
                [f"{partitioning.column}={value}" for value in values],
            )

        with self.transaction():
            folder = self._start(name, write_files) if values else None
            partitions = entry.partitions | {
                value: f"{folder}/{partitioning.column}={value}" for value in values
            }
            self._list(
                name,
                _TableEntry(dict(df.dtypes), entry.folders, partitioning, partitions),
            )

    def replace(self, name: str, df: DataFrame, scope: Scope) -> None:
        """Replace the rows in ``scope`` with ``df``, rewriting only the affected partitions."""
        if name not in self and self.find(name) is None:
            # Sort by partition value so later updates can skip data using Parquet statistics.
            self.write(name, df.sortWithinPartitions(F.expr(scope.by.expression)))
        elif scope.partitions:
            retained_df = scope.beside(self.read_near(name, scope))
            merged_df = rebalance_by_partition(union_all(retained_df, df), scope.by)
            self.write_partitions(name, merged_df, scope.by, scope.partitions)

    def copy(self, name: str, target_name: str) -> None:
        """Create a shallow clone of a table. Data files are immutable, so the clone shares them."""
        with self.transaction():
            self._list(target_name, self._listings[name])

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its data files."""
        with self.transaction():
            self._listings = {
                table: entry for table, entry in self._listings.items() if table != name
            }

    def note(self, name: str, value: Any) -> None:
        """Store a small JSON value, such as job progress, in the commit metadata."""
        with self.transaction():
            self.notes = {**self.notes, name: value}

    @property
    def in_transaction(self) -> bool:
        """Whether a transaction is open."""
        return self._pool is not None

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically, or roll back if the block or a write fails.

        Writes run concurrently; reading a table waits for its pending writes. A nested transaction
        joins the outer one, and changes made outside a transaction are committed immediately.
        """
        if self.in_transaction:
            yield
            return
        initial_state = self._listings, self.notes
        try:
            with ThreadPoolExecutor(PARALLEL_WRITES) as self._pool:
                yield
                for future in self._writes.values():
                    future.result()
            if (self._listings, self.notes) != initial_state:
                self._commit()
        except BaseException:
            self._load_last_commit()
            raise
        finally:
            self._pool = None

    def _list(self, name: str, entry: _TableEntry) -> None:
        self._listings = {**self._listings, name: entry}

    def _start(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Submit an asynchronous write to a new table folder and return its relative path."""
        folder = f"table={name}/attempt={uuid.uuid4().hex}"
        thread_target = inheritable_thread_target(self.spark)(write_fn)
        self._writes[folder] = self._pool.submit(
            thread_target, f"{self.folder}/{folder}"
        )
        return folder

    def _with_stored_types(self, entry: _TableEntry, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema, keeping wider types. Older files are upcast on read."""
        if df.dtypes == list(entry.types.items()):
            return df
        return union_all(self._scan(entry.types, ()), df)

    def _rows(self, entry: _TableEntry) -> DataFrame:
        if not entry.partitions:
            return self._scan(entry.types, entry.folders)
        partitions_df = self._scan(entry.types, entry.partitions.values())
        if not entry.folders:
            return partitions_df
        is_overwritten = Partitioning(*entry.by).among(entry.partitions)
        return (
            self._scan(entry.types, entry.folders)
            .where(~is_overwritten)
            .union(partitions_df)
        )

    def _scan(self, types: Mapping[str, str], folders: Collection[str]) -> DataFrame:
        if not folders:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in types.items()
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        for pending_folder, future in self._writes.items():
            if any(path.startswith(pending_folder) for path in folders):
                future.result()
        return self._open(tuple(types.items()), tuple(folders))

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:012d}.json"

    def _load_last_commit(self) -> None:
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        # Versions are contiguous, so exponential search finds the latest without listing files.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        self.version = bisect.bisect(range(1, upper_bound), False, key=is_missing)
        commit_path = self._commit_file(self.version)
        commit = (
            json.loads(files.read_text(self.spark, commit_path)) if self.version else {}
        )
        self.notes: dict[str, Any] = commit.get("notes", {})
        self._listings = {
            name: _TableEntry(**entry)
            for name, entry in commit.get("tables", {}).items()
        }
        self._writes: dict[str, Future] = {}

    def _commit(self) -> None:
        tables = {
            name: dataclasses.asdict(entry) for name, entry in self._listings.items()
        }
        commit_json = json.dumps({"notes": self.notes, "tables": tables})
        if not files.create_text(
            self.spark, self._commit_file(self.version + 1), commit_json
        ):
            raise ConcurrentWriteError(f"{self.folder} was changed while this job ran")
        self.version += 1
        self._writes = {}
