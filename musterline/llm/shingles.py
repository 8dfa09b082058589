"""Build weighted word-shingle sets and compare them by exact weighted Jaccard within tiles."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from musterline.llm.arrays import (
    expand_counts,
    mix64,
    slice_batches,
    window_hashes,
    split_words,
)
from musterline.llm.dart_minhash import WeightedSets


def shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's shingles of ``shingle_size`` lowercase words, weighted by frequency.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words = split_words(texts)
    words = words._replace(vocabulary=pc.utf8_lower(words.vocabulary))
    word_counts = words.count()
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    row, position = expand_counts(padded_counts)
    hashes = np.zeros(len(row), np.uint64)
    hashes[position < word_counts[row]] = words.hashes()
    starts, shingles = window_hashes(hashes, row, shingle_size)
    row = row[starts]
    codes = pa.array(shingles + mix64(row)).dictionary_encode().indices.to_numpy()
    # Dictionary codes follow first appearance, which keeps each text's shingles contiguous.
    frequencies = np.bincount(codes)
    unique_indices = np.empty(len(frequencies), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return WeightedSets(
        row[unique_indices], shingles[unique_indices], frequencies, len(texts)
    )


class _ShingledText(NamedTuple):
    tile: int
    node: int
    is_anchor: bool
    shingles: np.ndarray
    weights: np.ndarray


def _iter_shingled_texts(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[_ShingledText]:
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], shingle_size)
        offsets = np.searchsorted(sets.row, np.arange(1, sets.rows))
        metadata = (batch[name].to_pylist() for name in ("tile", "node", "is_anchor"))
        yield from map(
            _ShingledText,
            *metadata,
            np.split(sets.element, offsets),
            np.split(sets.weight, offsets),
        )


class _AnchorIndex:
    """An inverted index of a tile's anchors, which all its other texts are compared against."""

    def __init__(self, texts: list[_ShingledText]):
        shingles = np.concatenate([text.shingles for text in texts])
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        self._weights = np.concatenate([text.weights for text in texts])[order]
        self._owner = expand_counts(np.array([len(text.shingles) for text in texts]))[
            0
        ][order]
        self._totals = np.bincount(self._owner, self._weights)
        self._group = np.array([text.node for text in texts])

    def link(self, text: _ShingledText, threshold: float) -> list[int]:
        """Return one node from each anchor group similar to ``text``, and merge those groups."""
        starts = self._shingles.searchsorted(text.shingles)
        query_indices, offsets = expand_counts(
            self._shingles.searchsorted(text.shingles, "right") - starts
        )
        matches = starts[query_indices] + offsets
        min_weights = np.minimum(self._weights[matches], text.weights[query_indices])
        overlap = np.bincount(self._owner[matches], min_weights, len(self._totals))
        is_similar = (
            overlap / (self._totals + text.weights.sum() - overlap) >= threshold
        )
        groups = sorted(set(self._group[is_similar].tolist()))
        if len(groups) > 1:
            self._group[np.isin(self._group, groups)] = groups[0]
        return groups


def find_links_in_tiles(
    tiles: DataFrame, texts: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Compare each tile's anchors with its other texts by exact weighted Jaccard similarity.

    ``tiles`` has columns ``tile``, ``node`` and ``is_anchor``, and ``texts`` has each node's
    ``text``. The returned (``node``, ``neighbour``) edges connect similar texts, with no more edges
    per tile than texts. Each task keeps one tile's anchors in memory and streams the other texts.
    """

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile_texts in itertools.groupby(
            _iter_shingled_texts(batches, shingle_size), lambda text: text.tile
        ):
            anchors = None
            for is_anchor, group in itertools.groupby(
                tile_texts, lambda text: text.is_anchor
            ):
                if is_anchor:
                    anchors = _AnchorIndex(list(group))
                elif anchors is not None:
                    yield from (
                        (text.node, neighbour)
                        for text in group
                        for neighbour in anchors.link(text, threshold)
                    )

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while chunk := list(itertools.islice(edges, 1 << 16)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)], ["node", "neighbour"]
            )

    return (
        texts.join(tiles.hint("shuffle_hash"), "node")
        .select("tile", "node", "is_anchor", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "is_anchor", ascending=[True, False])
        .mapInArrow(iter_edge_batches, "node long, neighbour long")
    )
