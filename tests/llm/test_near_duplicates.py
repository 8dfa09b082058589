"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from musterline.llm.dart_minhash import WeightedSets, compute_signatures
from musterline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from musterline.llm.queries import duplicate_classes, read_table
from tests.llm.support import (
    LONG_TEXT,
    make_df,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import to_multiset, to_sorted_rows


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = words(text.lower())
        shingles[doc_id] = Counter(
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_groups = set(map(tuple, inverted_index.values()))
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair for group in candidate_groups for pair in itertools.combinations(group, 2)
    }:
        overlap = (shingles[a] & shingles[b]).total()
        if labels[a] != labels[b] and 5 * overlap >= 4 * (
            shingles[a].total() + shingles[b].total() - overlap
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.random()}"
    return " ".join(tokens)


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 0.01), (3, 500), (40, 1), (20_000, 3)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    weights = rng.exponential(scale, (2, elements))
    hashes = np.tile(rng.integers(0, 2**64, elements, np.uint64), 2)
    sets = WeightedSets(np.repeat([0, 2], elements), hashes, weights.ravel(), 3)
    first_sig, empty_sig, second_sig = np.hstack(
        [compute_signatures(sets, 256, seed) for seed in range(16)]
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first_sig == second_sig).mean() == pytest.approx(expected, abs=0.03)
    assert np.isfinite(first_sig).all() and np.isinf(empty_sig).all()


def test_borderline_clusters_chains_and_shared_passages_match_brute_force(
    spark, at_scale
):
    rng = random.Random(5)
    passage = generate_text("passage", 90)
    texts = [
        apply_random_edits(generate_text("template", 150), rng.randint(1, 4), rng)
        for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(n, rng.randint(8, 60))}" for n in range(120)]
    texts += itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(text, 3, rng),
        initial=generate_text(0, 150),
    )
    texts += [
        generate_text("edge", 44),
        generate_text("edge", 54),
        generate_text("over", 44),
        generate_text("over", 55),
    ]
    texts += ["la " * 100, "la " * 110, "la " * 300, *texts[:30]]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    small_tile_config = SimilarityConfig(tile_shingles=3000, spokes_per_tile=8)
    clusters_df = near_duplicate_classes(
        make_df(spark, texts.items()), small_tile_config
    )
    assert dict(
        to_sorted_rows(clusters_df, "doc_id", "class_id")
    ) == brute_force_clusters(texts)


def test_corpus_clusters_match_brute_force(spark, medium_export):
    texts = dict(
        to_sorted_rows(read_table(spark, medium_export, "documents"), "doc_id", "text")
    )
    labels = brute_force_clusters(texts)
    cluster_sizes = Counter(labels.values())
    expected = sorted(
        (doc_id, label, cluster_sizes[label], doc_id == label)
        for doc_id, label in labels.items()
    )
    assert len(cluster_sizes) < len(set(texts.values()))
    assert to_sorted_rows(duplicate_classes(spark, medium_export)) == expected


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    duplicates = [
        (60, "ONE\n"),
        (None, "one"),
        (61, f"{LONG_TEXT} and more"),
        (62, generate_text("no id", 61)),
    ]
    docs_df = make_df(spark, [*make_edge_case_documents(), *duplicates])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (n,) for n in (-(2**63), 0, 3, 4, 5, 6, 7, 8, 50, 50, 62)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).isEmpty()
