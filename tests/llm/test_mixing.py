"""Tests for weighted source mixing, checked against exhaustive search and hand-computed cases."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from musterline.llm.knapsack import fit_budget
from musterline.llm.mixing import cyclic_weights, mix_sources, plan_mix
from musterline.llm.queries import source_mix
from tests.llm.support import make_df, make_edge_case_documents, generate_text, words
from tests.support import to_multiset, to_sorted_rows


def totals(plan_df):
    return to_sorted_rows(
        plan_df.groupBy("source", "source_size", "target").sum("taken")
    )


def test_fit_budget_minimizes_deviation_from_budget():
    rng = np.random.default_rng(7)
    for scale in (30, 300_000) * 40:
        lengths, counts = rng.choice(scale, 4, replace=False) + 1, rng.integers(1, 5, 4)
        budget = int(rng.integers(1, min(lengths @ counts, 2_000_000)))
        selected_counts = fit_budget(lengths, counts, budget, rng)
        choices = itertools.product(*(range(count + 1) for count in counts))
        assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
        assert abs(lengths @ selected_counts - budget) == min(
            abs(lengths @ choice - budget) for choice in choices
        )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(50, 20_000, 7)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(8))
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=1e-3)


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = make_df(
        spark,
        [(0, "", None, source) for source in ["b", None, "B", "", "😀", "\uffff", "b"]],
    )
    weights = dict(to_sorted_rows(cyclic_weights(docs_df)))
    assert weights == {"": 1, "B": 2, "b": 3, "\uffff": 1, "😀": 2, None: 3}


def test_small_source_shortfall_is_redistributed(spark, at_scale):
    rng = random.Random(9)
    doc_sizes = {
        "a": [10] * 50 + list(range(1, 41)),
        "b": [7, 60, 73],
        "c": [4, 6],
        "d": [0],
    }
    rows = [
        (rng.getrandbits(40), generate_text(n, n), None, source)
        for source in doc_sizes
        for n in doc_sizes[source]
    ]
    docs_df = make_df(spark, rows)
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df))
    assert totals(plan_df) == [
        ("a", 1320, 1020.0, 1020),
        ("b", 140, 420.0, 420),
        ("c", 10, 30.0, 30),
        ("d", 0, 0.0, 0),
    ]
    assert to_multiset(
        plan_mix(docs_df.repartition(5), cyclic_weights(docs_df))
    ) == to_multiset(plan_df)
    assert to_multiset(
        plan_mix(docs_df, cyclic_weights(docs_df), seed=1)
    ) != to_multiset(plan_df)


def test_mix_repeats_edge_case_rows_as_planned(spark):
    rows = [*make_edge_case_documents(), *[(70, "the same row", None, "a")] * 30]
    docs_df = make_df(spark, rows)
    weights_df = spark.sql(
        "SELECT * FROM VALUES ('a', 9), (NULL, 1), ('', -1) AS t(source, weight)"
    )
    plan_df = plan_mix(docs_df, weights_df, budget=340)
    assert to_multiset(plan_df, "doc_id", "size") == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    # After one full pass of 242 words, source 'a' can only fill the remaining 64 in multiples of 3.
    assert [row[2:] for row in totals(plan_df)][1:] == [
        (0.0, 0),
        (306.0, 305),
        (0.0, 0),
    ]
    mixed_df = mix_sources(docs_df, weights_df, budget=340)
    assert mixed_df.schema == docs_df.schema
    expected = Counter(
        (doc_id,)
        for doc_id, n in to_sorted_rows(plan_df, "doc_id", "copies")
        for _ in range(n)
    )
    assert to_multiset(mixed_df, "doc_id") == expected


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_df(spark, [])
    assert mix_sources(docs_df, cyclic_weights(docs_df)).isEmpty()


def test_every_corpus_source_meets_target_word_count(spark, medium_export):
    plan_df = source_mix(spark, medium_export)
    source_totals = totals(plan_df)
    assert sum(target for _, _, target, _ in source_totals) == pytest.approx(
        sum(row[1] for row in source_totals)
    )
    assert all(abs(actual - target) <= 0.5 for _, _, target, actual in source_totals)
    assert plan_df.where("taken > 3 * size").isEmpty()
