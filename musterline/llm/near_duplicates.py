"""Cluster near-duplicate documents using DartMinHash LSH and exact similarity checks.

Two texts share an edge if the Jaccard similarity of their word shingles, weighted by count, meets a
threshold. Each connected component is a duplicate class. Texts are candidates if a signature band
hashes them to the same bucket, but buckets are never expanded into all pairs:

1. Exact duplicates are collapsed into one node, and only hashes are shuffled to build the buckets.
2. Each text is compared with the hub of each of its buckets (the member with the most collisions).
   This connects a near-duplicate group of any size in linear work.
3. Buckets that still span multiple classes are resolved exactly. Texts with too many shingles
   unique to their class are pruned, which eliminates those that only share a passage. The rest are
   compared in tiles of bounded size.

Every edge is therefore verified by an exact comparison, and an edge is missed only if no band
collides. The graph is contracted with joins until the remaining edges are known to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.arrays import slice_batches
from musterline.llm.dart_minhash import band_keys, compute_signatures
from musterline.llm.frames import (
    WORD_PATTERN,
    SkewSpec,
    attach,
    doc_id,
    pick,
    stored,
    replicate_rows,
    text_digest,
    sanitize_text,
)
from musterline.llm.shingles import find_links_in_tiles, shingle_sets
from musterline.llm.shipping import ship_library
from musterline.operators.components import connected_components

# Approximate maximum number of texts per side of a tile, regardless of how short they are.
TEXTS_PER_BLOCK = 256

# A single bucket or component may contain a large fraction of all nodes.
_NODE_SKEW = SkewSpec(size="size", spread_by="node")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, the LSH false negative rate is 6 in 100,000 pairs at the threshold and under
    one in a million at a similarity of 0.85. ``tile_shingles`` and ``spokes_per_tile`` only control
    how the work is partitioned.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    seed: int = 0
    tile_shingles: int = 200_000
    spokes_per_tile: int = 64


def _content_digest() -> Column:
    text = sanitize_text()
    return text_digest(F.when(text.rlike(WORD_PATTERN), text).otherwise("")).alias(
        "digest"
    )


def _tiebreak_hash() -> Column:
    """Return a non-null hash that distinguishes exact duplicates with different ids."""
    return F.xxhash64(doc_id())


def _group_size() -> Column:
    return F.count("*").alias("size")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, shingle ``weight``, ``buckets`` and ``row`` id."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_rows=256):
            shingles = shingle_sets(batch["text"], config.shingle_words)
            signatures = compute_signatures(
                shingles, config.bands * config.band_size, config.seed
            )
            bucket_keys = band_keys(signatures, config.bands)
            offsets = np.arange(len(bucket_keys) + 1) * config.bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "weight": shingles.totals().astype(np.int64),
                    "buckets": pa.ListArray.from_arrays(offsets, bucket_keys.ravel()),
                }
            )

    return (
        docs.select(doc_id(), _content_digest(), sanitize_text())
        .mapInArrow(
            sketch_partition,
            "doc_id long, digest binary, weight long, buckets array<long>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )


def _assign_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Return each non-hub ``node`` of a ``bucket`` with that bucket's ``hub`` and ``size``."""
    members = nodes.where("weight > 0").select(
        "node", F.explode("buckets").alias("bucket")
    )
    candidate_buckets = stored(
        members.groupBy("bucket").agg(_group_size()).where("size > 1")
    )
    members = stored(pick(members, candidate_buckets, ["bucket"], _NODE_SKEW))
    collisions = members.groupBy("node").agg(F.sum("size").alias("collisions"))
    hub = F.max(F.struct("collisions", "node"))["node"].alias("hub")
    hubs = stored(
        members.join(collisions, "node").groupBy("bucket").agg(hub, _group_size())
    )
    return attach(members.drop("size"), hubs, ["bucket"], skew=_NODE_SKEW).where(
        "node != hub"
    )


def _build_hub_tiles(spokes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles that compare each node once with each of its hubs, salting high-degree hubs."""
    pairs = spokes.groupBy("node", "hub").agg(F.max("size").alias("size"))
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / config.spokes_per_tile))
    endpoints = F.explode(F.create_map(F.lit(True), "hub", F.lit(False), "node"))
    tile = F.xxhash64("hub", salt).alias("tile")
    return pairs.select(tile, endpoints.alias("is_anchor", "node")).distinct()


def _find_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has an edge."""
    labels = connected_components(edges.withColumn("graph", F.lit(0)), ["graph"])
    return stored(labels.drop("graph"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node id if it has no edges."""
    joined = attach(rows, components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the ``lowest`` component id."""
    members = members.select("bucket", "node", "component")
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("component").alias("lowest"),
            F.max("component").alias("highest"),
            _group_size(),
        )
        .where("lowest < highest")
        .drop("highest")
    )
    return stored(
        attach(members, stored(unresolved_buckets), ["bucket"], skew=_NODE_SKEW).drop(
            "size"
        )
    )


def _filter_by_overlap_bound(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep each ``node`` whose overlap with another component could meet the threshold.

    ``shareable`` is an upper bound on that overlap. It excludes shingles that occur in all members
    of one component and in no other member, since those cannot be shared across components.
    """
    nodes = members.select("node", "component").distinct()
    component_sizes = stored(nodes.groupBy("component").agg(_group_size()))
    candidates = attach(nodes, component_sizes, ["component"], skew=_NODE_SKEW)

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = shingle_sets(batch["text"], config.shingle_words)
            rows = batch.select(["component", "size"]).take(shingles.row)
            rows = rows.append_column(
                "shingle", pa.array(shingles.element.view(np.int64))
            )
            yield rows.append_column("uses", pa.array(shingles.weight))

    is_exclusive = (F.min("component") == F.max("component")) & (
        F.count("*") == F.max("size")
    )
    owning_component = F.when(is_exclusive, F.min("component")).alias("component")
    exclusive_weights = (
        texts.join(candidates.hint("shuffle_hash"), "node")
        .select("component", "size", "text")
        .mapInArrow(
            explode_shingles, "component long, size long, shingle long, uses long"
        )
        .groupBy("shingle")
        .agg(owning_component, F.min("uses").alias("uses"), _group_size())
        .where("component IS NOT NULL")
        .groupBy("component")
        .agg(F.sum("uses").alias("own"), F.max("size").alias("size"))
    )
    with_weights = candidates.drop("size").join(texts.select("node", "weight"), "node")
    return (
        attach(
            with_weights, stored(exclusive_weights), ["component"], "left", _NODE_SKEW
        )
        .selectExpr("node", "weight", "weight - ifnull(own, 0) AS shareable")
        .where(F.col("shareable") / F.col("weight") >= config.similarity)
    )


def _filter_by_similarity_bound(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep candidates whose similarity upper bound meets the threshold.

    The bound uses the bucket's minimum text weight: any weight the other text has beyond
    ``shareable`` only increases the union. This prunes heavily edited copies of a template, so they
    are not compared with one another.
    """
    members = attach(members, candidates, ["node"])
    min_weights = stored(
        members.groupBy("bucket").agg(F.min("weight").alias("lightest"), _group_size())
    )
    upper_bound = F.expr("shareable / (weight + greatest(lightest - shareable, 0))")
    members = attach(members, min_weights, ["bucket"], skew=_NODE_SKEW)
    return members.where(upper_bound >= config.similarity)


def _build_cross_component_tiles(
    members: DataFrame, weights: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles covering all pairs of members that share a bucket but not a component.

    Components connected by shared buckets are grouped into an ``area``, so a text is shuffled once
    rather than once per band. The largest component in an area is never an anchor, which avoids
    comparing it with itself.
    """
    component_edges = members.selectExpr("component AS node", "lowest AS neighbour")
    areas = _find_components(component_edges).toDF("component", "area")
    nodes = stored(members.select("node", "component").distinct().join(weights, "node"))
    weight = F.sum(F.col("weight") + config.tile_shingles // TEXTS_PER_BLOCK).alias(
        "weight"
    )
    components = stored(
        nodes.groupBy("component").agg(weight, _group_size()).join(areas, "component")
    )
    anchor_weight = F.sum("weight") - F.max("weight")
    # A small anchor set is cheap to replicate, so keep its tiles small.
    column_weight = F.least(anchor_weight, F.lit(config.tile_shingles))
    grids = components.groupBy("area").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(anchor_weight / config.tile_shingles).alias("rows"),
        F.ceil(F.sum("weight") / column_weight).alias("columns"),
        F.count("*").alias("components"),
    )
    components_with_grid = attach(
        components, stored(grids), ["area"], skew=SkewSpec("components", "component")
    )
    nodes_with_grid = attach(
        nodes, components_with_grid.drop("weight"), ["component"], skew=_NODE_SKEW
    )
    anchors = nodes_with_grid.where("component != largest").selectExpr(
        "*", "pmod(xxhash64(node), rows) AS i", "explode(sequence(0, columns - 1)) AS j"
    )
    probes = nodes_with_grid.selectExpr(
        "*", "explode(sequence(0, rows - 1)) AS i", "pmod(xxhash64(node), columns) AS j"
    )
    tile = F.xxhash64("area", "i", "j").alias("tile")
    return anchors.select(tile, "node", F.lit(True).alias("is_anchor")).union(
        probes.select(tile, "node", F.lit(False))
    )


def _join_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``weight`` and ``text``, without shuffling its duplicates."""
    node_lookup = stored(nodes.select("origin", "digest", "node", "weight"))
    keyed_texts = docs.select(
        _tiebreak_hash().alias("origin"), _content_digest(), sanitize_text()
    )
    matched = pick(keyed_texts, node_lookup, ["origin", "digest"])
    return stored(matched.select("node", "weight", "text").dropDuplicates(["node"]))


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a near duplicate."""
    spokes = stored(_assign_bucket_hubs(nodes))
    hub_tiles = stored(_build_hub_tiles(spokes, config))
    texts = _join_node_texts(nodes.join(hub_tiles, "node", "semi"), docs)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return find_links_in_tiles(
            tiles, texts, config.shingle_words, config.similarity
        )

    components = _find_components(find_edges(hub_tiles))
    members = _filter_unresolved_buckets(
        _with_component(spokes.where("size > 2"), components)
    )
    if members.isEmpty():
        return components
    candidates = stored(_filter_by_overlap_bound(members, texts, config))
    members = _filter_unresolved_buckets(
        stored(_filter_by_similarity_bound(members, candidates, config))
    )
    if members.isEmpty():
        return components
    cross_component_edges = find_edges(
        _build_cross_component_tiles(members, candidates, config)
    )
    return _find_components(cross_component_edges.union(components))


def _assign_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    ship_library(docs.sparkSession)
    rows = stored(_compute_sketches(docs, config))
    nodes = stored(
        rows.groupBy("digest").agg(
            F.min("row").alias("node"),
            F.min(_tiebreak_hash()).alias("origin"),
            F.first("weight").alias("weight"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
        )
    )
    labels = _with_component(
        nodes.select("digest", "node", "copies"), _cluster_nodes(docs, nodes, config)
    )
    labelled = attach(rows, labels, ["digest"], skew=SkewSpec("copies", "row"))
    rows = stored(labelled.select("doc_id", "digest", "row", "component"))
    representative = F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "digest", "row")
    )
    classes = rows.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
        representative["row"].alias("first_row"),
    )
    with_classes = attach(
        rows, stored(classes), ["component"], skew=SkewSpec("class_size", "row")
    )
    return with_classes.withColumn("kept", F.col("row") == F.col("first_row"))


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate class.

    Returns ``doc_id``, ``class_id`` (the lowest ``doc_id`` in the class), ``class_size`` and
    ``kept``. Exactly one row per class is kept, even with duplicate rows or ids: the one with the
    lowest id, ordering nulls last. Matching ignores case and whitespace, and all texts with no
    words, including nulls, form one class. Texts are compared in full, other columns are ignored,
    and empty input returns no rows.
    """
    return _assign_duplicate_classes(docs, config).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per near-duplicate class, preserving all columns."""
    copy_counts = _assign_duplicate_classes(docs, config).select(
        F.struct("doc_id", "digest").alias("key"),
        F.col("kept").cast("long").alias("copies"),
    )
    return replicate_rows(docs, F.struct(doc_id(), _content_digest()), copy_counts)
