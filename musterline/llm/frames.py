"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.operators.joins import fits_broadcast, filter_bloom_matches
from musterline.sources.scratch import new_scratch_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of keys to salt, largest first. No other key can hold a significant share of rows.
HOT_KEYS = 10_000
ROWS_PER_SALT = 1000
MAX_SALTS = 1 << 16


class SkewSpec(NamedTuple):
    """Columns used to salt a skewed join.

    ``size`` is the lookup column holding each key's row count. ``spread_by`` is the input column
    that distinguishes rows with the same key and is hashed to assign their salt.
    """

    size: str
    spread_by: str


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def text_digest(text: Column) -> Column:
    """Return a 16-byte MD5 digest that can be shuffled instead of the full text."""
    return F.unhex(F.md5(text))


def never_null(value: Column) -> Column:
    """Encode ``value`` as a null-safe string join key, so that null matches null."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage, so they survive executor loss."""
    scratch_path = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(scratch_path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    skew: SkewSpec,
    hint: str | None = None,
) -> DataFrame:
    """Join ``rows`` (inner, left, semi or anti) to a lookup with unique keys, salting hot keys.

    Each key gets one salt per ``ROWS_PER_SALT`` rows, so the lookup grows only slightly. Salt
    counts are broadcast for at most ``HOT_KEYS`` keys; rows with any other key use salt 0.
    Inaccurate sizes affect task balance but not the result.
    """
    salt_col = unique_column_name(rows, "_salt")
    key_size = F.col(skew.size)
    num_salts = F.greatest(
        F.least(F.ceil(key_size / ROWS_PER_SALT), F.lit(MAX_SALTS)), F.lit(1)
    )
    hot_keys = (
        lookup.where(key_size > ROWS_PER_SALT)
        .orderBy(key_size.desc(), *on)
        .limit(HOT_KEYS)
    )
    salted_rows = rows.join(
        F.broadcast(hot_keys.select(*on, num_salts.alias(salt_col))), on, "left"
    ).withColumn(
        salt_col,
        F.coalesce(F.pmod(F.xxhash64(skew.spread_by), F.col(salt_col)), F.lit(0)),
    )
    salted_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(
        salted_lookup.hint(hint) if hint else salted_lookup, [*on, salt_col], how
    ).drop(salt_col)


def _shuffle_hash_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str, skew: SkewSpec | None
) -> DataFrame:
    if skew is None:
        return rows.join(lookup.hint("shuffle_hash"), on, how)
    return salted_join(rows, lookup, on, how, skew, "shuffle_hash")


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    skew: SkewSpec | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow, materialized lookup table with one row per key.

    Broadcasts the lookup if it fits Spark's broadcast threshold. Otherwise uses a shuffle hash join
    to avoid sorting ``rows``, which may contain full texts. Hot keys are salted if ``skew`` is set.
    Both sides are plain shuffles, so adaptive query execution can split any remaining skewed
    partitions.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    return _shuffle_hash_join(rows, lookup, on, how, skew)


def pick(
    rows: DataFrame, lookup: DataFrame, on: list[str], skew: SkewSpec | None = None
) -> DataFrame:
    """Inner join ``rows`` to a lookup table, like ``attach``, when few rows are expected to match.

    A Bloom filter drops most unmatched rows before the shuffle.
    """
    return _shuffle_hash_join(
        filter_bloom_matches(rows, lookup, on), lookup, on, "inner", skew
    )


def replicate_rows(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to ``copy_counts``, preserving all columns.

    ``copy_counts`` has one row per row of ``docs``, with a non-null ``key`` and the number of
    ``copies`` to emit. Rows with the same key are treated as interchangeable.
    """
    key_col, quotient_col, remainder_col = (
        unique_column_name(docs, name) for name in ("_key", "_share", "_rest")
    )
    copies_per_key = stored(
        copy_counts.groupBy(F.col("key").alias(key_col))
        .agg(
            F.expr("sum(copies) div count(*)").alias(quotient_col),
            F.expr("sum(copies) % count(*)").alias(remainder_col),
        )
        .where(F.col(quotient_col) + F.col(remainder_col) > 0)
    )

    def join_copy_counts(count_col: str) -> DataFrame:
        lookup = copies_per_key.where(F.col(count_col) > 0).select(key_col, count_col)
        return attach(docs.withColumn(key_col, key), lookup, [key_col])

    def explode_copies(rows: DataFrame, count_col: str) -> DataFrame:
        return rows.withColumn(
            count_col, F.explode(F.sequence(F.lit(1), count_col))
        ).drop(key_col, count_col)

    replicated = explode_copies(join_copy_counts(quotient_col), quotient_col)
    if copies_per_key.where(F.col(remainder_col) > 0).isEmpty():
        return replicated
    return replicated.union(
        explode_copies(
            join_copy_counts(remainder_col).dropDuplicates([key_col]), remainder_col
        )
    )
