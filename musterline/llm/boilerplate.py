"""Detect and remove boilerplate lines that a site repeats across its pages.

A line is boilerplate for a host if the fraction of that host's pages containing it exceeds a
threshold, so the same line can be a footer on one host and content on another. Lines are split on
line feeds and compared after trimming whitespace; blank lines are always kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.arrays import lengths_to_offsets, expand_counts
from musterline.llm.frames import (
    WHITE_SPACE,
    SkewSpec,
    attach,
    never_null,
    stored,
    text_digest,
    unique_column_name,
)
from musterline.llm.shipping import ship_library
from musterline.operators.joins import fits_broadcast

MAX_RATIO = 0.01
MIN_PAGES = 4


def url_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _hash_host(host: Column | str) -> Column:
    return F.xxhash64(never_null(F.col(host) if isinstance(host, str) else host))


def _hash_lines(site_hash: Column, text: Column) -> Column:
    """Hash each trimmed line together with its site. Blank lines map to null."""

    def hash_line(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(trimmed != "", F.xxhash64(site_hash, trimmed))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), hash_line)


def find_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies_once: bool = False,
) -> DataFrame:
    """Return boilerplate as ``site`` and ``line`` hashes with ``pages`` and ``site_pages`` counts.

    A line must also appear on at least ``min_pages`` pages, so small hosts do not lose all content.
    A line is counted once per page, and pages without text count towards their host's total. With
    ``count_copies_once``, a host's pages with identical text count as one, so a heavily duplicated
    page is not removed as boilerplate. By default, duplicate rows count as separate pages. Null is
    a regular host, lines at exactly ``max_ratio`` are not flagged, and empty input yields no rows.

    Only hashes are shuffled, after map-side aggregation, so skewed hosts or lines cannot overload a task.
    """
    site_hash = _hash_host(host)
    line_hashes = F.array_distinct(
        F.array_compact(_hash_lines(site_hash, F.col("text")))
    )
    page_lines = pages.select(
        site_hash.alias("site"), line_hashes.alias("lines"), "text"
    )
    if count_copies_once:
        page_lines = stored(
            page_lines.withColumn("text", text_digest(F.col("text"))).distinct()
        )
    site_totals = stored(
        page_lines.groupBy("site").agg(F.count("*").alias("site_pages"))
    )
    frequent_lines = (
        page_lines.select("site", F.explode_outer("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("line").alias("pages"))
        .where(F.col("pages") >= max(min_pages, 1))
    )
    line_stats = attach(
        frequent_lines, site_totals, ["site"], skew=SkewSpec("site_pages", "line")
    )
    return stored(
        line_stats.where(F.col("pages") / F.col("site_pages") > max_ratio).hint(
            "rebalance"
        )
    )


def _boilerplate_positions(line_hashes: Column, boilerplate: DataFrame) -> Column:
    """Return the positions of boilerplate lines. The table must be small enough to broadcast."""
    ship_library(boilerplate.sparkSession)
    sorted_hashes = np.sort(boilerplate.select("line").toArrow()["line"].to_numpy())
    broadcast = boilerplate.sparkSession.sparkContext.broadcast(sorted_hashes)

    @F.arrow_udf("array<int>")
    def find_positions(hash_lists: pa.Array) -> pa.Array:
        flat = hash_lists.flatten()
        lengths = hash_lists.value_lengths().to_numpy()
        values = flat.fill_null(0).to_numpy()
        is_match = broadcast.value.searchsorted(
            values, "right"
        ) > broadcast.value.searchsorted(values)
        is_match &= np.asarray(flat.is_valid())
        row_indices, positions = expand_counts(lengths)
        offsets = lengths_to_offsets(
            np.bincount(row_indices[is_match], minlength=len(hash_lists))
        )
        return pa.ListArray.from_arrays(offsets, positions[is_match].astype(np.int32))

    # The UDF is deterministic; the flag only stops downstream filters from re-evaluating it.
    return find_positions.asNondeterministic()(line_hashes)


def _join_boilerplate_positions(
    pages: DataFrame, site_hash: Column, boilerplate: DataFrame, output_col: str
) -> DataFrame:
    """Add boilerplate line positions by joining to a table of any size. Shuffles the texts once."""
    key_col = unique_column_name(pages, "_page")
    page_key = F.struct(
        site_hash.alias("site"), text_digest(F.col("text")).alias("digest")
    )
    lines = pages.select(
        page_key.alias(key_col),
        F.posexplode(_hash_lines(site_hash, F.col("text"))).alias("place", "line"),
    ).withColumn("site", F.col(key_col)["site"])
    matches = attach(
        lines, boilerplate, ["site", "line"], "semi", SkewSpec("pages", key_col)
    )
    positions = stored(
        matches.groupBy(key_col).agg(
            F.sort_array(F.collect_set("place")).alias(output_col)
        )
    )
    annotated = attach(
        pages.withColumn(key_col, page_key), positions, [key_col], "left"
    ).drop(key_col)
    return annotated.withColumn(output_col, F.coalesce(output_col, F.array()))


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda pos: lines[pos]), "\n"
        )

    # Pass the split text as a function argument so it is evaluated once rather than once per line.
    cleaned_text = F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    return F.when(F.size(positions) == 0, text).otherwise(cleaned_text)


def drop_boilerplate_lines(
    pages: DataFrame,
    boilerplate: DataFrame,
    host: Column | str = "source",
    report_as: str | None = None,
) -> DataFrame:
    """Remove each host's boilerplate from ``text``, preserving all rows and columns of ``pages``.

    Null text stays null, and text that is entirely boilerplate becomes empty. ``report_as`` names an
    output column for the zero-based positions of the dropped lines. Texts are not shuffled as long as
    ``boilerplate``, the output of ``find_boilerplate``, is within Spark's broadcast threshold.
    """
    site_hash = _hash_host(host)
    positions_col = unique_column_name(pages, "_places")
    if fits_broadcast(boilerplate):
        line_hashes = _hash_lines(site_hash, F.col("text"))
        annotated = pages.withColumn(
            positions_col, _boilerplate_positions(line_hashes, boilerplate)
        )
    else:
        annotated = _join_boilerplate_positions(
            pages, site_hash, boilerplate, positions_col
        )
    cleaned = annotated.withColumn(
        "text", _remove_lines_at(F.col("text"), F.col(positions_col))
    )
    if report_as is not None:
        cleaned = cleaned.withColumn(report_as, F.col(positions_col))
    return cleaned.drop(positions_col)
