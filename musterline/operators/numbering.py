"""Assign row numbers and new ids without a single-partition sort.

Rows are range-partitioned on the full sort key, so large inputs are spread across many partitions.
Each partition is numbered independently, and a small table of row counts provides the offsets.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.errors import JobPreconditionError
from musterline.operators.joins import union_all
from musterline.sources.schemas import SCHEMAS
from musterline.sources.scratch import materialize
from musterline.sources.tables import Tables

MAX_ID = 2**63 - 1
# If new ids would exceed MAX_ID, split the id space into this many equal ranges to find a free one.
NUM_ID_RANGES = 2**16


def _range_partition_and_sort(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Sort rows, adding the partition id ``_range`` and a per-partition sequence ``_serial``."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range bounds are sampled, so materialize to give all downstream steps the same partitioning.
    return materialize(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    partition_by: list[str],
    order_by: list[Column | str],
) -> DataFrame:
    """Number rows from 1 per ``partition_by`` key, like ``row_number``. Keys must be non-null."""
    partitioned = _range_partition_and_sort(df, [*partition_by, *order_by])
    offset_key = [*partition_by, "_range"]
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(partition_by).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(offset_key)
        .agg(F.count("*").alias("_size"), F.max("_serial").alias("_last"))
        .select(*offset_key, (cumulative_count - F.col("_last")).alias("_shift"))
    )
    row_number = F.col("_serial") + F.col("_shift")
    return partitioned.join(offsets, offset_key).select(
        *df.columns, row_number.alias(output_col)
    )


def get_used_ids(tables: Tables, id_col: str) -> DataFrame:
    """Return all primary and foreign key values for ``id_col`` across the tables, as ``id``.

    Dangling references are included: reusing such an id would link orphaned rows to the new row.
    """
    column_names = {id_col, "parent_id"} if id_col == "category_id" else {id_col}
    return union_all(
        *(
            tables[table].select(F.col(name).alias("id"))
            for table, schema in SCHEMAS.items()
            for name in schema.names
            if name in column_names and table in tables
        )
    )


def _find_free_id_range_start(used_ids: DataFrame, num_ids: int) -> int:
    """Find the start of ``num_ids`` consecutive unused positive ids, above the max if possible."""
    max_used_id = max(used_ids.agg(F.max("id")).first()[0] or 0, 0)
    if max_used_id + num_ids <= MAX_ID:
        return max_used_id + 1
    range_size = (MAX_ID + 1) // NUM_ID_RANGES
    used_ranges = (
        used_ids.where("id > 0").select(F.expr(f"id div {range_size}")).distinct()
    )
    free_ranges = set(range(1, NUM_ID_RANGES)) - {
        row[0] for row in used_ranges.collect()
    }
    if not free_ranges:
        raise JobPreconditionError(f"there is no room for {num_ids} new ids")
    return max(free_ranges) * range_size


def with_new_ids(
    df: DataFrame, id_col: str, tables: Tables, order_by: list[Column | str]
) -> DataFrame:
    """Add ``id_col`` with consecutive ids unused in ``tables``, assigned in ``order_by`` order."""
    partitioned = _range_partition_and_sort(df, order_by)
    partition_stats = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .collect()
    )
    partition_stats.sort()
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    if partition_stats:
        sizes = [row.size for row in partition_stats]
        start_id = _find_free_id_range_start(
            get_used_ids(tables.whole, id_col), sum(sizes)
        )
        for row, first_id in zip(
            partition_stats, itertools.accumulate(sizes, initial=start_id)
        ):
            offsets[row["_range"]] = first_id - row.first_serial
    new_id = F.col("_serial") + F.lit(offsets)[F.col("_range")]
    return partitioned.select(new_id.alias(id_col), *df.columns)
