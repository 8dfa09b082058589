"""Mix sources by target weight, meeting exact token totals without splitting documents.

Each source is repeated for as many full passes as its target allows. To fill the remainder, a
knapsack over a histogram of exact document lengths chooses how many documents of each length get
an extra copy, and a seeded ordering selects them. The solver task therefore only needs a source's
histogram, never its documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.frames import (
    SkewSpec,
    attach,
    doc_id,
    never_null,
    stored,
    replicate_rows,
    text_digest,
    sanitize_text,
    word_count,
)
from musterline.llm.knapsack import fit_budget
from musterline.llm.shipping import ship_library
from musterline.operators.numbering import with_row_numbers

MAX_REPEATS = 3


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source", F.lit(0).alias("all")).distinct()
    ranked = with_row_numbers(
        sources, "place", ["all"], [F.col("source").asc_nulls_last()]
    )
    weight = F.lit([float(value) for value in cycle])[(F.col("place") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def _allocate_budget(
    sources: DataFrame, budget: float | None, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any shortfall from capped sources."""
    capacity = F.col("source_size") * max_repeats
    weight = F.col("weight")
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (capacity <= weight * tokens_per_weight)
        corpus_size, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * tokens_per_weight)
            )
        total_budget = corpus_size if budget is None else budget
        tokens_per_weight = max(
            tokens_per_weight, (total_budget - capped_tokens) / uncapped_weight
        )
        prev_num_capped = num_capped


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute the number of full ``passes`` and ``extra`` documents for each source and size."""

    def fit_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        source_key, _, _, source_size, target = (
            column[0].as_py() for column in table.columns
        )
        sizes = table["size"].to_numpy()
        counts = table["count"].to_numpy()
        passes, remainder = (
            divmod(round(target), source_size) if source_size else (0, 0)
        )
        is_nonempty = sizes > 0
        extra = np.zeros_like(counts)
        if remainder:
            rng = np.random.default_rng([seed % 2**64, zlib.crc32(source_key.encode())])
            extra[is_nonempty] = fit_budget(
                sizes[is_nonempty], counts[is_nonempty], remainder, rng
            )
        return table.append_column("passes", [passes * is_nonempty]).append_column(
            "extra", [extra]
        )

    ship_library(histogram.sparkSession)
    input_schema = "pool string, size long, count long, source_size long, target double"
    return (
        histogram.select("pool", "size", "count", "source_size", "target")
        .groupBy("pool")
        .applyInArrow(fit_source_quotas, f"{input_schema}, passes long, extra long")
    )


def _row_key() -> Column:
    return F.struct(
        doc_id(), F.col("source"), text_digest(sanitize_text()).alias("digest")
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None,
    max_repeats: int,
    seed: int,
    size: Column | None,
) -> DataFrame:
    source_key = never_null(F.col("source")).alias("pool")
    size = (
        word_count(sanitize_text())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    doc_sizes = stored(
        docs.select(
            _row_key().alias("key"),
            source_key,
            size.alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    histogram = stored(doc_sizes.groupBy("pool", "size").count())
    weight = F.greatest(F.max("weight").cast("double"), F.lit(0.0)).alias("weight")
    sources = stored(
        histogram.groupBy("pool")
        .agg(F.expr("sum(size * count)").alias("source_size"))
        .join(weights.groupBy(source_key).agg(weight), "pool", "left")
        .fillna(0.0, "weight")
    )
    targets = _allocate_budget(sources, budget, max_repeats)
    quotas = stored(_compute_quotas(attach(histogram, targets, ["pool"]), seed))
    with_sort_key = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    ranked = with_row_numbers(with_sort_key, "rank", ["pool", "size"], ["draw", "row"])
    copies = F.col("passes") + (F.col("rank") <= F.col("extra")).cast("long")
    with_quotas = attach(
        ranked, quotas, ["pool", "size"], skew=SkewSpec("count", "row")
    )
    return with_quotas.withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the mix's copy count for each row of ``docs`` (``doc_id``, ``source``, ``text``).

    ``weights`` maps each ``source`` to a ``weight``. Null is treated as a regular source, and
    sources without a positive weight are excluded. ``budget`` is the total size of the mix and
    defaults to the corpus size. ``size`` is a document's token count and defaults to its word
    count. Each row gets at most ``max_repeats`` copies, rows of size 0 get none, and duplicate rows
    are planned individually.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (tokens the
    row contributes), ``source`` and ``copies``. Results are deterministic for a given seed,
    regardless of partitioning. Null text has size 0, other columns are ignored, and empty input
    returns no rows.
    """
    return _build_mix_plan(docs, weights, budget, max_repeats, seed, size).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "key.source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Build the mixed corpus by replicating the rows of ``docs`` according to ``plan_mix``."""
    return replicate_rows(
        docs,
        _row_key(),
        _build_mix_plan(docs, weights, budget, max_repeats, seed, size),
    )
