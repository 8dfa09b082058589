"""Base classes for streaming jobs that write to stored tables."""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from musterline.keys import DAY_KEY
from musterline.operators.joins import union_all
from musterline.operators.scopes import BY_DATE, Scope, Tenants
from musterline.sources.scratch import (
    materialize,
    new_scratch_folder,
    temporary_scratch,
)
from musterline.sources.store import TableStore
from musterline.sources.tables import Export, Tables
from musterline.sources.warehouse import Warehouse

# The input of a stream: an export's folder path, the export itself, or a warehouse backed by one.
StreamSource = str | Export | Warehouse


class LiveJob(ABC):
    """A job that streams the files of an export, with its checkpoint in ``<output>/<name>``.

    Restarting with the same output folder resumes from the checkpoint. Static tables come from the
    warehouse in ``output`` as of job startup, so the job sees any groups that an installation has
    created there.
    """

    name: str

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        output: str | None = None,
        files_per_batch: int | None = None,
    ):
        if isinstance(source, Warehouse):
            source, output = source.source, output or source.folder
        self.spark = spark
        self.export = source if isinstance(source, Export) else Export(spark, source)
        self.warehouse = Warehouse(
            spark, output or new_scratch_folder(spark), self.export
        )
        self.tables = self.warehouse.tables_to_read()
        self.folder = f"{self.warehouse.folder}/{self.name}"
        self.files_per_batch = files_per_batch

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the stateless streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the tables. The same batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def arriving(self, table: str, *columns: str) -> DataFrame:
        """Read an export table as a stream, with extra ``columns`` such as ``_metadata``."""
        return self.export.stream(table, self.files_per_batch, columns)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else ``availableNow``."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with temporary_scratch(self.spark):
                self.apply(batch_df)

        return (
            self.changes()
            .writeStream.option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(process_batch)
            .trigger(**{"processingTime": every} if every else {"availableNow": True})
            .start()
        )

    def run(self, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate and return the result."""
        self.start(every).awaitTermination()
        return self.result()


class LiveTable(LiveJob):
    """A streaming job that maintains its own output table."""

    @functools.cached_property
    def store(self) -> TableStore:
        """The store for the output table, located next to the checkpoint."""
        return TableStore(self.spark, self.folder)

    def result(self) -> DataFrame:
        return self.store.read(self.name)


class StatefulLiveTable(LiveTable):
    """A live table that cannot be updated from its own rows, such as a table of distinct counts.

    Compacted state is stored in a second table, the ledger. Each micro-batch is merged with the
    state of the affected keys, and their results are recomputed. Only the partitions of those keys
    are read and written, and both tables are committed in one transaction.
    """

    LEDGER = "ledger"
    key = DAY_KEY
    partitioning = BY_DATE

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Compact state rows. Duplicate input rows must not change the result."""

    @abstractmethod
    def derive(self, state_df: DataFrame, tables: Tables) -> DataFrame:
        """Compute the results for a set of keys from their full state and their tenants' tables."""

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch into state rows."""
        return self.combine(batch_df)

    def apply(self, batch_df: DataFrame) -> None:
        store, tables = self.store, self.tables
        state_df = materialize(self.condense(batch_df))
        scope = Scope(state_df.select(self.key).distinct(), self.partitioning)
        if self.LEDGER in store:
            tables = tables.of_tenants(Tenants(state_df))
            previous_state_df = scope.inside(store.read_near(self.LEDGER, scope))
            state_df = materialize(self.combine(union_all(state_df, previous_state_df)))
        with store.transaction():
            store.replace(self.LEDGER, state_df, scope)
            store.replace(self.name, self.derive(state_df, tables), scope)
