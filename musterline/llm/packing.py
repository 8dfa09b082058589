"""Bin-pack documents into training sequences, minimizing sequence count without extra splits.

Pieces of equal length are interchangeable, so packing is planned for the whole corpus from the
length histogram: dominance reduction first, then best-fit decreasing for the remainder. Each piece
is mapped to a slot in the plan by its rank among pieces of the same length. Partition boundaries
add no padding, and the result is independent of partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.llm.arrays import to_binary_array, lengths_to_offsets, expand_counts
from musterline.llm.bin_plan import best_fit_decreasing, reduce_by_dominance
from musterline.llm.frames import doc_id, stored, sanitize_text
from musterline.llm.shipping import ship_library
from musterline.llm.tokens import encode_batches, broadcast_tokenizer
from musterline.operators.numbering import with_row_numbers

CAPACITY = 2048

# A slot is one run of equal-length pieces, repeated in every sequence that shares a packing pattern.
_SLOT_COLUMN_NAMES = (
    "slot_length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "times",
    "base",
)
_SLOT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _SLOT_COLUMN_NAMES), ("dominant", pa.bool_())]
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id``, and split only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Every piece after a document's first has ``capacity``
    tokens. Null or empty text yields one piece containing the end id, and duplicate rows yield
    duplicate pieces. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    ship_library(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_offsets in encode_batches(batches, tokenizer, end_id):
            full_pieces, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            row_idx, piece_idx = expand_counts(full_pieces + 1)
            lengths = np.where(piece_idx == 0, remainder[row_idx] + 1, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[row_idx],
                    "length": lengths,
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), sanitize_text()).mapInArrow(split_documents, schema)


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    return histogram


def _plan_slots(histogram: np.ndarray) -> pa.Table:
    """Build the slot table: at most 3 * capacity patterns of up to sqrt(2 * capacity) runs each."""
    dominant_patterns, remaining = reduce_by_dominance(histogram)
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern_idx, (runs, num_sequences) in enumerate(
        [*dominant_patterns, *best_fit_decreasing(remaining)]
    ):
        offset = 0
        for length, count in runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += count * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    sequence_id,
                    num_sequences,
                    offset,
                    pattern_idx < len(dominant_patterns),
                )
            )
            offset += count * length
        sequence_id += num_sequences
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_SCHEMA.names, slot)) for slot in slots], _SLOT_SCHEMA
    )


def assign_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to every row (``doc_id``, ``piece``, ``length``).

    Pieces are contiguous from offset 0. ``dominant`` flags sequences fixed by dominance reduction.
    These three columns overwrite any with the same name, and all others are passed through.
    ``seed`` determines how pieces of equal length are assigned to positions.
    """
    keyed_df = stored(
        pieces.select(
            F.struct("*").alias("given"),
            F.col("length").cast("long").alias("length"),
            F.xxhash64(F.lit(seed), "doc_id", "piece").alias("draw"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    slots = pieces.sparkSession.createDataFrame(
        _plan_slots(_length_histogram(keyed_df, capacity))
    )
    ranked_df = with_row_numbers(keyed_df, "rank", ["length"], ["draw", "row"])
    join_condition = F.expr(
        "length = slot_length AND rank BETWEEN first_rank AND last_rank"
    )
    # Assign round-robin so adjacent ranks, such as duplicate documents, go to different sequences.
    assigned_piece = (
        F.col("given")
        .withField(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) % times")
        )
        .withField("offset", F.expr("base + ((rank - first_rank) div times) * length"))
        .withField("dominant", F.col("dominant"))
    )
    return (
        ranked_df.join(F.broadcast(slots), join_condition)
        .select(assigned_piece.alias("it"))
        .select("it.*")
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    pieces = F.col("pieces")
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
            F.aggregate(
                pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )
