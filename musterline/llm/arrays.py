"""Vectorized NumPy and Arrow helpers for processing texts in batches rather than word by word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def chunk_ranges(
    sizes: np.ndarray, max_size: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, length) row ranges of bounded size. An oversized row gets its own range."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, side="right")
        )
        length = min(max(stop - start, 1), max_rows)
        yield start, length
        start += length


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
    max_rows: int = 4096,
) -> Iterator[pa.RecordBatch]:
    """Slice batches by row count and the byte size of ``column`` to bound a task's memory use."""
    for batch in batches:
        for start, length in chunk_ranges(
            byte_lengths(batch[column]), max_bytes, max_rows
        ):
            yield batch.slice(start, length)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy()


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n string or binary values and their n + 1 offsets."""
    _, offset_buffer, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and the zero-based position of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with SplitMix64."""
    bits = values.astype(np.uint64)
    bits += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        bits ^= bits >> np.uint64(shift)
        bits *= multiplier
    bits ^= bits >> np.uint64(31)
    return bits


class TextSegments(NamedTuple):
    """Dictionary-encoded, non-empty segments of a batch of texts, such as words or lines, in order.

    Values that depend only on the segment are computed once per ``vocabulary`` entry.
    """

    vocabulary: pa.Array
    entry: np.ndarray
    row: np.ndarray
    rows: int

    @classmethod
    def of(cls, lists: pa.ListArray) -> TextSegments:
        """Build segments from one list of strings per text, dropping empty strings."""
        flat = lists.flatten()
        non_empty = byte_lengths(flat) > 0
        encoded = flat.filter(non_empty).dictionary_encode()
        row_indices = np.repeat(
            np.arange(len(lists)), lists.value_lengths().to_numpy()
        )[non_empty]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), row_indices, len(lists)
        )

    def where(self, vocabulary_mask: pa.Array) -> TextSegments:
        """Filter segments with a boolean mask over the vocabulary."""
        segment_mask = vocabulary_mask.to_numpy(zero_copy_only=False)[self.entry]
        return self._replace(entry=self.entry[segment_mask], row=self.row[segment_mask])

    def distinct(self) -> tuple[TextSegments, np.ndarray]:
        """Return each text's distinct segments and their occurrence counts."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs, counts = np.unique(
            self.row * vocab_size + self.entry, return_counts=True
        )
        return self._replace(entry=pairs % vocab_size, row=pairs // vocab_size), counts

    def count(self) -> np.ndarray:
        """Return the number of segments per text."""
        return np.bincount(self.row, minlength=self.rows)

    def total(self, entry_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, one integer per vocabulary entry, over each text's segments."""
        values = np.asarray(entry_values, dtype=np.float64)[self.entry]
        return np.bincount(self.row, values, self.rows).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each segment that is deterministic across tasks."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64)[
            self.entry
        ]


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace. Texts must not be null."""
    return TextSegments.of(pc.ascii_split_whitespace(texts))


def window_hashes(
    hashes: np.ndarray, row: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each sliding window of ``width`` segments within a text."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + num_windows]
    starts = np.flatnonzero(row[:num_windows] == row[width - 1 :])
    return starts, mix64(combined[starts])
