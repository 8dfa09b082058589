"""Detect changes between two snapshots of a table and apply them to a third version."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.keys import DAY_KEY
from musterline.operators.joins import (
    fits_broadcast,
    filter_bloom_matches,
    lookup_join,
    exclude_bloom_matches,
    union_all,
)
from musterline.operators.scopes import BY_DATE
from musterline.sources.scratch import materialize

UNDATED_PARTITION = "all"


def _row_hash(columns: list[str]) -> Column:
    return F.expr(
        f"xxhash64({', '.join(f'isnull({name}), {name}' for name in columns)})"
    )


def date_checksums(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, str]]:
    """Compute a checksum per date for each table, or a single checksum for an undated table.

    All tables are read in one job, and no input rows are shuffled.
    """
    dated_hashes, undated_hashes = [], []
    for table_name, df in tables.items():
        is_dated = "meet_date" in df.columns
        meet_date = F.col("meet_date") if is_dated else F.lit(None).cast("date")
        hashes = df.select(F.lit(table_name), meet_date, _row_hash(df.columns))
        (dated_hashes if is_dated else undated_hashes).append(
            hashes.toDF("name", "meet_date", "hash")
        )
    # Dated tables are large, so it is faster to aggregate each one directly from its own scan.
    hash_dfs = (
        [*dated_hashes, union_all(*undated_hashes)] if undated_hashes else dated_hashes
    )
    # Duplicate rows cancel out in the XOR but not in the sum.
    checksum = F.expr("concat_ws(' ', count(*), bit_xor(hash), sum(hash >> 38))").alias(
        "checksum"
    )
    checksums = union_all(
        *(hash_df.groupBy("name", "meet_date").agg(checksum) for hash_df in hash_dfs)
    )
    result = {table_name: {} for table_name in tables}
    for table_name, meet_date, value in checksums.select(
        "name", BY_DATE.value(), "checksum"
    ).collect():
        result[table_name][
            (
                meet_date
                if "meet_date" in tables[table_name].columns
                else UNDATED_PARTITION
            )
        ] = value
    return result


def filter_changed_partitions(
    snapshots: DataFrame, columns: list[str], partition_cols: list[str]
) -> DataFrame:
    """Prune partitions whose ``columns`` are identical in the old and new (``is_new``) snapshots.

    Partitions are compared by checksum, so no input rows are shuffled. Changed partitions keep all
    their rows, as do any unchanged ones that are Bloom filter false positives.
    """
    sign = F.when(F.col("is_new"), 1).otherwise(-1).alias("sign")
    has_changed = F.expr(
        "sum(sign) != 0 OR bit_xor(hash) != 0 OR sum(sign * (hash >> 38)) != 0"
    )
    hashes = snapshots.select(*partition_cols, sign, _row_hash(columns).alias("hash"))
    changed_partitions = (
        hashes.groupBy(partition_cols)
        .agg(has_changed.alias("differs"))
        .where("differs")
    )
    return filter_bloom_matches(
        snapshots, materialize(changed_partitions), partition_cols
    )


def changed_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return rows found in only one snapshot, with their count in the new snapshot as ``copies``.

    For large tables, only the tenant or tenant-day partitions whose checksums differ are shuffled.
    """
    snapshots = union_all(old_df, new_df.withColumn("is_new", F.lit(True)))
    partition_cols = [name for name in DAY_KEY if name in new_df.columns]
    if partition_cols and not fits_broadcast(old_df):
        snapshots = filter_changed_partitions(snapshots, new_df.columns, partition_cols)
    return (
        snapshots.groupBy(new_df.columns)
        .agg(F.count("is_new").alias("copies"), F.count("*").alias("rows"))
        .where("copies = 0 OR copies = rows")
        .drop("rows")
    )


def added_rows(changes: DataFrame) -> DataFrame:
    """Return rows found only in the new snapshot, preserving duplicates."""
    copy_index = F.expr("explode(sequence(1, copies))")
    return changes.where("copies > 0").withColumn("copies", copy_index).drop("copies")


def split_by_changes(
    df: DataFrame, changes: DataFrame, key_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into unchanged and changed rows by a null-safe match to ``changes`` on ``key_cols``.

    Only the tenant or tenant-day partitions present in both inputs are shuffled.
    """
    keys = changes.select(
        *(F.col(name).cast(df.schema[name].dataType).alias(name) for name in key_cols)
    )
    partition_cols = [name for name in DAY_KEY if name in key_cols]
    unaffected_dfs = []
    if partition_cols and not fits_broadcast(keys):
        shared_partitions = materialize(
            filter_bloom_matches(
                df.select(partition_cols), keys, partition_cols
            ).distinct()
        )
        unaffected_dfs = [exclude_bloom_matches(df, shared_partitions, partition_cols)]
        df, keys = (
            filter_bloom_matches(side, shared_partitions, partition_cols)
            for side in (df, keys)
        )
    join_key = F.struct(*key_cols).alias("_key")
    changed_keys = keys.select(join_key).distinct()
    unchanged_df, changed_df = (
        lookup_join(
            df.select("*", join_key), changed_keys, ["_key"], how, salts=2
        ).drop("_key")
        for how in ("anti", "semi")
    )
    return union_all(unchanged_df, *unaffected_dfs), changed_df


def find_key_conflicts(
    df: DataFrame, changes: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return rows of ``df`` whose key was newly inserted in the new snapshot with different values."""
    inserts = changes.where("copies > 0").join(
        changes.where("copies = 0"), key_cols, "anti"
    )
    key_matches = df.join(inserts, key_cols, "semi").select(df.columns)
    return key_matches.subtract(inserts.select(df.columns))
