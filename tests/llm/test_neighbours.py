"""Tests for nearest-neighbour search, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from musterline.llm import dimension_scan, neighbours
from musterline.llm.queries import nearest_embeddings, read_table
from tests.llm.support import make_df
from tests.support import to_sorted_rows

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def brute_force_neighbours(ids, vectors, query_ids, k=10):
    vectors = np.array(vectors, np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[ids.index(query_id)]) ** 2).sum(axis=1))
        nearest = sorted(
            (dist, vec_id)
            for dist, vec_id in zip(distances.tolist(), ids)
            if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, dist)
            for rank, (dist, vec_id) in enumerate(nearest, 1)
        ]
    return rows


def recall(actual, expected):
    neighbour_sets = [
        {(query_id, vec_id, dist) for query_id, _, vec_id, dist in rows}
        for rows in (actual, expected)
    ]
    return len(neighbour_sets[0] & neighbour_sets[1]) / len(expected)


def test_scan_prunes_most_candidates_in_first_block_and_keeps_neighbours():
    rng = np.random.default_rng(0)
    centroids = np.pad(rng.normal(0, 6, (20, 8)), ((0, 0), (120, 0)))
    vectors = centroids[rng.integers(20, size=2000)] + rng.normal(0, 0.5, (2000, 128))
    distances = np.sqrt(((vectors[:30, None] - vectors) ** 2).sum(axis=2))
    bounds = np.sort(distances)[:, 10]
    blocks = dimension_scan.column_blocks(
        vectors @ dimension_scan.random_rotation(128, rng)
    )

    def prune_candidates(candidate_blocks):
        query_blocks = [block[:30] for block in candidate_blocks]
        return dimension_scan.prune_candidate_pairs(
            query_blocks, candidate_blocks, bounds, dimension_scan.TOLERANCE
        )

    query_indices, candidate_indices = prune_candidates(blocks)
    assert (
        distances[query_indices, candidate_indices]
        <= bounds[query_indices] * (1 + 1e-6)
    ).all()
    assert len(query_indices) >= 0.99 * 330
    first_block_only = [blocks[0], *(np.zeros_like(block) for block in blocks[1:])]
    assert len(prune_candidates(first_block_only)[0]) < 0.1 * distances.size


def test_splits_oversized_inverted_list_and_breaks_ties_by_lowest_id(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 1)
    monkeypatch.setattr(neighbours, "BLOCKS_PER_TILE", 2)
    vectors = np.random.default_rng(1).normal(size=(900, 20))
    vectors[::3] = vectors[0]
    ids = list(range(900))
    vectors_df = make_df(spark, zip(ids, vectors.tolist()), VECTOR_SCHEMA)
    index = neighbours.build_index(vectors_df)
    block_sizes = [
        size for (size,) in to_sorted_rows(index.blocks.selectExpr("size(ids)"))
    ]
    assert sum(block_sizes) == 900 and max(block_sizes) < 100
    assert to_sorted_rows(index.blocks.selectExpr("sum(length(originals))")) == [
        (900 * 20 * 4,)
    ]
    neighbours_df = neighbours.search(
        index, vectors_df.where("vec_id % 4 = 0"), probes=30, tolerance=math.inf
    )
    assert to_sorted_rows(neighbours_df) == brute_force_neighbours(
        ids, vectors, ids[::4]
    )


def test_skips_invalid_rows_and_finds_all_candidates_in_small_index(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [0, 1]),
        (2, [0, 1]),
        (2, [9, 9]),
        (3, [1, 0]),
        (4, [3e38, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    vectors_df = make_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])],
        VECTOR_SCHEMA,
    )
    index = neighbours.build_index(vectors_df, lists=4)
    actual = to_sorted_rows(neighbours.search(index, vectors_df, probes=1))
    assert actual == brute_force_neighbours(
        [1, 2, 3, 4], [[1, 0], [0, 1], [1, 0], [3e38, 0]], [1, 2, 3, 4]
    )


def test_preserves_double_precision_distances(spark):
    step = 2.0**-40
    rows = [(n, [1 + n * n * step, 3.0]) for n in range(6)]
    float64_schema = VECTOR_SCHEMA.set(1, pa.field("embedding", pa.list_(pa.float64())))
    vectors_df = make_df(spark, rows, float64_schema)
    neighbours_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.where("vec_id = 2"), k=3
    )
    assert to_sorted_rows(neighbours_df) == [
        (2, 1, 1, 3 * step),
        (2, 2, 0, 4 * step),
        (2, 3, 3, 5 * step),
    ]


@pytest.mark.parametrize(
    ("value", "width"), [(0.1, 4), (0.0, 4), (1e39, 8), (1e-44, 8)]
)
def test_downcast_keeps_float64_on_float32_overflow_or_underflow(value, width):
    vectors = np.array([[1.0, value]])
    assert (
        dimension_scan.downcast_vectors(vectors, dimension_scan.ROUNDING).itemsize
        == width
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "single"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    assert neighbours.search(neighbours.build_index(vectors_df), vectors_df).isEmpty()


def test_recall_on_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    table = read_table(spark, corpus_dir, "embeddings").toArrow()
    ids = table["vec_id"].to_pylist()
    expected = brute_force_neighbours(
        ids, table["embedding"].to_pylist(), [i for i in ids if i % 100 == 0]
    )
    actual = to_sorted_rows(nearest_embeddings(spark, corpus_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
