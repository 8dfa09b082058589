"""Jobs that transfer tables between a warehouse and the application's exports.

Jobs pick up export changes automatically. If the application loads the output of ``write_export``,
its next export includes the jobs' results, and ``adopt_export`` avoids storing them twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.operators.joins import sum_by_key
from musterline.sources.schemas import SCHEMAS
from musterline.sources.tables import Export, Source, Tables, open_tables
from musterline.sources.warehouse import Target, open_warehouse


def _count_table_rows(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    row_count = F.lit(1).alias("row_count")
    tagged_dfs = (
        tables[name].select(F.lit(name).alias("table_name"), row_count)
        for name in table_names
    )
    return sum_by_key(["table_name"], *tagged_dfs)


def read_table(
    spark: SparkSession, source: Target, table: str, output: str | None = None
) -> DataFrame:
    """Read the current rows of any table in an output folder, such as a log or quarantine table."""
    return open_warehouse(spark, source, output, reads=()).read(table)


def unlisted_folders(
    spark: SparkSession, source: Target, output: str | None = None
) -> DataFrame:
    """List orphaned folders that no table references; safe to delete while no job is running."""
    folders = open_warehouse(spark, source, output, reads=()).unlisted_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def write_export(
    spark: SparkSession,
    source: Source,
    folder: str,
    tables: Sequence[str] = tuple(SCHEMAS),
) -> DataFrame:
    """Export tables as plain Parquet to a ``folder`` with no existing export; return row counts."""
    source_tables = open_tables(spark, source)
    export = Export(spark, folder)
    for name in tables:
        source_tables[name].to(SCHEMAS[name].toNullable()).write.parquet(
            export.location(name)
        )
    return _count_table_rows(export, tables)


def take_up_export(
    spark: SparkSession, source: Target, output: str | None = None
) -> DataFrame:
    """Sync export changes into the warehouse tables, as jobs do on startup; return row counts."""
    return _count_table_rows(
        open_warehouse(spark, source, output).tables(), tuple(SCHEMAS)
    )


def adopt_export(
    spark: SparkSession,
    source: Target,
    output: str | None = None,
    tables: Sequence[str] = tuple(SCHEMAS),
) -> DataFrame:
    """Switch the given tables back to being read from the export; return their row counts.

    No data is moved. Progress, fingerprints, backups and safety copies are preserved.
    """
    warehouse = open_warehouse(spark, source, output, reads=())
    warehouse.source.check_required_values(*tables)
    with warehouse.transaction():
        for name in tables:
            warehouse.drop_table(name)
    return _count_table_rows(warehouse.tables(), tables)
