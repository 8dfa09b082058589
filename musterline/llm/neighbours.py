"""Approximate nearest neighbour search by Euclidean distance, on an IVF index of rotated vectors.

Each vector is assigned to the inverted list of its nearest centroid. Lists are sharded into blocks
of bounded size, so a skewed list is spread across many tasks. A query first scans a few nearby
blocks to get an upper bound on its k-th neighbour distance. It then scans all probed lists with the
adaptive dimension scan, which prunes most candidates early. The remaining distances are computed
exactly and tighten the bound after each block.
Queries are deduplicated by vector to avoid all-pairs comparisons within a group of duplicates.

A row is skipped if its ``vec_id`` is null, or if its ``embedding`` is null, is all zeros, has a
null or non-finite component, or does not have the most common length.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.llm import dimension_scan as scan
from musterline.llm.frames import attach, stored
from musterline.llm.shipping import ship_library

FIT_SAMPLE_SIZE = 20_000
TUNING_QUERIES = 100
TARGET_RECALL = 0.97
INITIAL_PROBES = 3
# Number of vector components per index block, and in a task's largest array.
BLOCK_COMPONENTS = 1 << 15
MAX_WORKING_ELEMENTS = 1 << 22
# A tile has this many blocks, and as many queries as those blocks have rows. Blocks and queries are
# shuffled once per tile they belong to, so larger tiles reduce shuffle volume.
BLOCKS_PER_TILE = 32

_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "list": pa.int64(),
    }
)
_MATCH_SCHEMA = "query_id long, vec_id long, score double, list long"


@dataclasses.dataclass(frozen=True)
class VectorIndex:
    """IVF index. ``blocks`` has a row per ``list`` and ``shard``; ``lists`` has shard counts."""

    centroids: np.ndarray
    rotation: np.ndarray
    lists: DataFrame
    blocks: DataFrame


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("vector")
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    ).where(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimensions)
    )


def _sample_by_hash(df: DataFrame, num_rows: int, size: int, key: Column) -> DataFrame:
    """Sample at most ``size`` distinct rows out of ``num_rows``, by the hash of ``key``."""
    unit_hash = F.pmod(F.xxhash64(key), F.lit(1 << 52)) / (1 << 52)
    return (
        df.where(unit_hash < 1.5 * size / max(num_rows, 1))
        .distinct()
        .orderBy(unit_hash)
        .limit(size)
    )


def _nearest_lists(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest centroids, nearest first."""
    chunk_size = max(MAX_WORKING_ELEMENTS // len(centroids), 1)
    results = []
    for chunk in np.split(vectors, range(chunk_size, len(vectors), chunk_size)):
        distances = scan.squared_distance_lower_bounds(chunk, centroids)
        if count == 1:
            results.append(distances.argmin(axis=1)[:, None])
        else:
            results.append(distances.argsort(axis=1, kind="stable")[:, :count].copy())
    return np.concatenate(results)


def _fit_centroids(
    sample: np.ndarray, lists: int, rng: np.random.Generator
) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(10):
        labels = _nearest_lists(sample, centroids, 1)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.array(
            [np.bincount(labels, column, len(centroids)) for column in sample.T]
        ).T
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _with_nearest_lists(df: DataFrame, centroids: np.ndarray, count: int) -> DataFrame:
    """Add a ``lists`` column with the ``count`` inverted lists nearest to each row's ``vector``."""
    centroids_bc, count = df.sparkSession.sparkContext.broadcast(centroids), min(
        count, len(centroids)
    )

    @F.arrow_udf("array<long>")
    def nearest_lists_udf(vectors: pa.Array) -> pa.Array:
        lists = _nearest_lists(
            _to_matrix(vectors, centroids_bc.value.shape[1]), centroids_bc.value, count
        )
        return pa.ListArray.from_arrays(
            np.arange(len(lists) + 1) * count, lists.ravel()
        )

    return df.withColumn("lists", nearest_lists_udf("vector"))


def _count_partitions_per_list(
    df: DataFrame, dimensions: int, name: str, blocks: int = 1
) -> DataFrame:
    """Count the partitions of ``blocks`` blocks each list needs (at most one row per centroid)."""
    rows_per_partition = max(BLOCK_COMPONENTS // dimensions, 64) * blocks
    return stored(
        df.groupBy("list").agg(F.ceil(F.count("*") / rows_per_partition).alias(name))
    )


def build_index(
    vectors: DataFrame,
    lists: int | None = None,
    sample_size: int = FIT_SAMPLE_SIZE,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid row of ``vectors`` (``vec_id``, ``embedding``).

    Only centroid fitting uses a sample, of at most ``sample_size`` distinct vectors. ``lists``
    defaults to the square root of the row count, capped at one list per 16 sampled vectors.
    Blocks are stored in single precision wherever that does not affect the reported distances.
    """
    ship_library(vectors.sparkSession)
    valid_df = _select_valid_vectors(vectors)
    rng = np.random.default_rng(seed)
    dimension_counts = valid_df.groupBy(F.size("vector").alias("dimensions")).count()
    dimensions, num_rows = dimension_counts.orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    valid_df = valid_df.where(F.size("vector") == dimensions)
    sample_df = _sample_by_hash(
        valid_df.select("vector"),
        num_rows,
        sample_size,
        F.struct(F.lit(seed), "vector"),
    )
    sample = _to_matrix(sample_df.toArrow()["vector"], dimensions)
    centroids = _fit_centroids(
        sample, lists or max(min(math.isqrt(num_rows), len(sample) // 16), 1), rng
    )
    rotation = scan.random_rotation(dimensions, rng)

    def build_block(group: pa.Table) -> pa.Table:
        originals = _to_matrix(group["vector"], dimensions)
        rotated = scan.downcast_vectors(originals @ rotation, scan.ROUNDING)
        return pa.table(
            {
                "list": group["list"][:1],
                "shard": group["shard"][:1],
                "ids": [group["vec_id"].to_numpy()],
                "columns": [[block.tobytes() for block in scan.column_blocks(rotated)]],
                "originals": [scan.downcast_vectors(originals).tobytes()],
            }
        )

    assigned_df = stored(
        _with_nearest_lists(valid_df, centroids, 1).selectExpr(
            "vec_id", "vector", "lists[0] list"
        )
    )
    shard_counts = _count_partitions_per_list(assigned_df, dimensions, "shards")
    blocks = (
        assigned_df.join(F.broadcast(shard_counts), "list")
        .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")))
        .groupBy("list", "shard")
        .applyInArrow(
            build_block,
            "list long, shard long, ids array<long>, columns array<binary>, originals binary",
        )
    )
    return VectorIndex(centroids, rotation, shard_counts, stored(blocks))


def _unpack_column_blocks(
    buffers: list[bytes], num_rows: int, dimensions: int
) -> list[np.ndarray]:
    """Deserialize column blocks to float64, inferring the stored dtype from their byte size."""
    dtype = np.dtype(f"f{sum(map(len, buffers)) // (num_rows * dimensions)}")
    return [
        np.frombuffer(buf, dtype).astype(np.float64).reshape(num_rows, -1)
        for buf in buffers
    ]


def _scan_blocks(
    blocks: Iterable[pa.RecordBatch],
    queries: pa.Table,
    rotation: np.ndarray,
    k: int,
    tolerance: float,
) -> pa.Table:
    """Find each query's top ``k`` in ``blocks``, among candidates not pruned by its ``bound``."""
    dimensions = len(rotation)
    bounds = queries["bound"].to_numpy().copy()
    vectors = _to_matrix(queries["vector"], dimensions)
    rotated = scan.column_blocks(vectors @ rotation)
    top_k = scan.NeighbourMatches.nothing()
    for block in (row for batch in blocks for row in batch.to_struct_array()):
        ids = block["ids"].values.to_numpy()
        list_id = block["list"].as_py()
        columns = _unpack_column_blocks(block["columns"].as_py(), len(ids), dimensions)
        [originals] = _unpack_column_blocks(
            [block["originals"].as_py()], len(ids), dimensions
        )
        candidates = [top_k]
        chunk_size = max(MAX_WORKING_ELEMENTS // originals.size, 1)
        for chunk in np.split(
            np.arange(len(vectors)), range(chunk_size, len(vectors), chunk_size)
        ):
            query_columns = [column_block[chunk] for column_block in rotated]
            query_idx, row_idx = scan.prune_candidate_pairs(
                query_columns, columns, bounds[chunk], tolerance
            )
            distances = np.sqrt(
                np.square(vectors[chunk[query_idx]] - originals[row_idx]).sum(axis=1)
            )
            matches = scan.NeighbourMatches(
                chunk[query_idx],
                ids[row_idx],
                distances,
                np.full(len(row_idx), list_id),
            )
            candidates.append(matches.nearest(k))
        top_k = scan.NeighbourMatches(*map(np.concatenate, zip(*candidates))).nearest(k)
        is_kth = top_k.ranks() == k
        np.minimum.at(bounds, top_k.query[is_kth], top_k.score[is_kth])
    return pa.table(
        [queries["query_id"].to_numpy()[top_k.query], *top_k[1:]],
        schema=_MATCH_ARROW_SCHEMA,
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated_df = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score"), F.min_by("list", "score").alias("list")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated_df.withColumn("rank", rank).where(F.col("rank") <= k)


def _scan_lists(
    index: VectorIndex, queries: DataFrame, k: int, tolerance: float
) -> DataFrame:
    """Search each query's ``lists`` by cogrouping every query batch with every run of blocks."""
    probes = queries.select(
        "query_id", "vector", "bound", F.explode("lists").alias("list")
    )
    batch_counts = _count_partitions_per_list(
        probes, len(index.rotation), "batches", BLOCKS_PER_TILE
    )
    partition_counts = F.broadcast(batch_counts.join(index.lists, "list"))
    rotation_bc = queries.sparkSession.sparkContext.broadcast(index.rotation)
    tile_keys = ["list", "run", "batch"]
    blocks = (
        index.blocks.join(partition_counts, "list")
        .where("shard < shards")
        .withColumn("run", F.expr(f"shard div {BLOCKS_PER_TILE}"))
        .withColumn("batch", F.expr("explode(sequence(0, batches - 1))"))
    )
    probes = (
        probes.join(partition_counts, "list")
        .withColumn("batch", F.pmod(F.xxhash64("query_id"), F.col("batches")))
        .withColumn(
            "run", F.expr(f"explode(sequence(0, (shards - 1) div {BLOCKS_PER_TILE}))")
        )
    )

    def search_tile(tile_blocks: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if not len(tile_blocks) or not len(tile_queries):
            return _MATCH_ARROW_SCHEMA.empty_table()
        # The bounds depend on block order, so sort to keep task retries deterministic.
        return _scan_blocks(
            tile_blocks.sort_by("shard").to_batches(),
            tile_queries,
            rotation_bc.value,
            k,
            tolerance,
        )

    grouped_blocks = blocks.select(
        *tile_keys, "shard", "ids", "columns", "originals"
    ).groupBy(tile_keys)
    grouped_queries = probes.select(*tile_keys, "query_id", "vector", "bound").groupBy(
        tile_keys
    )
    return _rank_top_k(
        grouped_blocks.cogroup(grouped_queries).applyInArrow(
            search_tile, _MATCH_SCHEMA
        ),
        k,
    )


def _prepare_queries(index: VectorIndex, df: DataFrame) -> DataFrame:
    ship_library(df.sparkSession)
    valid_df = _select_valid_vectors(df).where(F.size("vector") == len(index.rotation))
    return valid_df.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("vector")
    )


def _distinct_vectors(queries: DataFrame) -> DataFrame:
    return stored(queries.groupBy("vector").agg(F.min("query_id").alias("query_id")))


def _brute_force_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a small table of queries in one pass over the index."""
    unbounded_queries = queries.append_column("bound", [np.full(len(queries), np.inf)])
    scan_args_bc = index.blocks.sparkSession.sparkContext.broadcast(
        (unbounded_queries, index.rotation)
    )

    def search_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _scan_blocks(blocks, *scan_args_bc.value, k, math.inf).to_batches()

    return _rank_top_k(index.blocks.mapInArrow(search_partition, _MATCH_SCHEMA), k)


def _recall_curve(
    index: VectorIndex, queries: DataFrame, k: int, sample_size: int
) -> np.ndarray:
    sample_df = _sample_by_hash(
        queries, queries.count(), sample_size, F.col("query_id")
    )
    sample = sample_df.toArrow().sort_by("query_id")
    ground_truth = (
        _brute_force_search(index, sample, k + 1).where("query_id != vec_id").toArrow()
    )
    num_lists = len(index.centroids)
    if not len(ground_truth):
        return np.ones(num_lists)
    probe_order = _nearest_lists(
        _to_matrix(sample["vector"], len(index.rotation)), index.centroids, num_lists
    )
    query_idx = (
        sample["query_id"].to_numpy().searchsorted(ground_truth["query_id"].to_numpy())
    )
    probe_ranks = probe_order.argsort(axis=1)[
        query_idx, ground_truth["list"].to_numpy()
    ]
    return np.cumsum(np.bincount(probe_ranks, minlength=num_lists)) / len(ground_truth)


def recall_by_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    sample_size: int = TUNING_QUERIES,
) -> np.ndarray:
    """Return the fraction of true neighbours in a query's n nearest lists, for n = 1, 2, ...

    Ground truth is computed by brute force over the whole index, for up to ``sample_size`` queries.
    """
    return _recall_curve(
        index, _distinct_vectors(_prepare_queries(index, queries)), k, sample_size
    )


def _search_index(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, tolerance: float
) -> DataFrame:
    """Compute initial bounds, scan the probed lists, and scan all lists if matches are too few."""
    routed_df = stored(_with_nearest_lists(queries, index.centroids, probes))
    first_shard_index = dataclasses.replace(
        index, lists=index.lists.selectExpr("list", "1L AS shards")
    )
    initial_columns = {
        "lists": F.slice("lists", 1, INITIAL_PROBES),
        "bound": F.lit(math.inf),
    }
    initial_matches = _scan_lists(
        first_shard_index, routed_df.withColumns(initial_columns), k, tolerance
    )
    bounds = stored(
        initial_matches.where(F.col("rank") == k).selectExpr(
            "query_id", "score AS bound"
        )
    )
    bounded_df = attach(routed_df, bounds, ["query_id"], "left").fillna(
        math.inf, "bound"
    )
    matches = stored(_scan_lists(index, bounded_df, k, tolerance))

    complete_ids = matches.where(F.col("rank") == k).select("query_id")
    incomplete_queries = attach(
        bounded_df.drop("lists"), complete_ids, ["query_id"], "anti"
    )
    if incomplete_queries.isEmpty():
        return matches
    fallback_queries = _with_nearest_lists(
        incomplete_queries, index.centroids, len(index.centroids)
    )
    fallback_matches = _scan_lists(index, fallback_queries, k, math.inf)
    return attach(matches, complete_ids, ["query_id"], "semi").unionByName(
        fallback_matches
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    probes: int | None = None,
    target_recall: float = TARGET_RECALL,
    tolerance: float = scan.TOLERANCE,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding``. ``score`` is the exact distance between the
    original vectors, and ties go to the smaller id. Results exclude the query's own id and contain
    any other id at most once, at its smallest distance. For a duplicate query id, the vector that
    sorts first is used. A query returns fewer than ``k`` rows only if the index has no more
    candidates. Other columns are ignored, and empty input returns no rows.

    ``probes`` is the number of lists to scan. It defaults to the smallest number that reaches
    ``target_recall`` in ``recall_by_probes``.
    """
    valid_queries = _prepare_queries(index, queries)
    distinct_queries = _distinct_vectors(valid_queries)
    if probes is None:
        recall_curve = _recall_curve(index, distinct_queries, k, TUNING_QUERIES)
        probes = int(recall_curve.searchsorted(target_recall)) + 1
    # Fetch one extra neighbour, because self-matches are filtered out below.
    grouped_matches = _search_index(
        index, distinct_queries, k + 1, probes, tolerance
    ).groupBy("query_id")
    matches_by_query = grouped_matches.agg(
        F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("found")
    )
    matches_by_vector = stored(
        matches_by_query.join(distinct_queries, "query_id").drop("query_id")
    )
    non_self_matches = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    return (
        attach(valid_queries, matches_by_vector, ["vector"])
        .select("query_id", F.posexplode(F.slice(non_self_matches, 1, k)))
        .selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")
    )
