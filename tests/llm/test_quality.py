"""Tests for quality rule results, checked against brute force and hand-computed cases."""

import random
import re
from collections import Counter

import pytest

from musterline.llm import quality
from musterline.llm.queries import quality_verdicts, read_table
from tests.llm.support import make_df, make_edge_case_documents, generate_text, words
from tests.support import to_multiset, to_sorted_rows


def brute_force_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "#", "\n", "é\t", "<b> "]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(100, 400)]
    rows += make_edge_case_documents()
    actual = to_multiset(
        quality.measure_documents(make_df(spark, rows)),
        "doc_id",
        *list(quality.MEASUREMENTS)[:5],
    )
    assert actual == Counter(
        (row[0], *brute_force_quality_metrics(row[1])) for row in rows
    )


@pytest.fixture(scope="module")
def ledger(spark):
    bullets = [f"- {generate_text(n, 9)}" for n in range(10)]
    texts = [
        generate_text(0, 80),
        None,
        generate_text(2, 80).upper(),
        generate_text(3, 20).upper(),
        "\n".join(bullets),
        "...\n".join(bullets),
    ]
    return quality.build_quality_results(make_df(spark, enumerate(texts)))


def test_policies_filter_same_quality_results_differently(ledger):
    def get_accepted_ids(policy):
        return [
            doc_id
            for (doc_id,) in to_sorted_rows(
                quality.apply_policy(ledger, policy).where("kept"), "doc_id"
            )
        ]

    failure_masks = [
        mask for _, mask in to_sorted_rows(ledger, "doc_id", "failure_bits")
    ]
    assert failure_masks == [0, 1, 16, 17, 512, 1536]
    assert get_accepted_ids(quality.BASE_POLICY) == [0, 2, 4, 5]
    assert get_accepted_ids(quality.STANDARD_POLICY) == [0, 4]
    assert get_accepted_ids(quality.STRICT_POLICY) == [0]
    comparison_df = quality.compare_policies(
        ledger, quality.BASE_POLICY, quality.STANDARD_POLICY
    )
    assert to_sorted_rows(comparison_df) == [
        (False, False, 2, 20),
        (True, False, 2, 180),
        (True, True, 2, 180),
    ]


def test_ablation_recovers_documents_rejected_by_only_that_rule(ledger):
    assert to_sorted_rows(
        quality.compute_rule_ablations(ledger).where("failing_docs > 0").drop("bit")
    ) == [
        ("bullet_list", 2, 1, 100, 0, 1024),
        ("shouting", 2, 1, 80, 0, 1),
        ("teasers", 1, 1, 100, 512, 512),
        ("too_short", 2, 1, 0, 0, 16),
    ]


def test_new_rule_is_evaluated_from_stored_metrics_without_text(ledger):
    rules = [*quality.RULES, quality.QualityRule(62, "one_line", "n_lines = 1")]
    policy = quality.QualityPolicy(4, hard=quality.build_rule_mask(["one_line"], rules))
    with pytest.raises(Exception, match="needs a rule that the ledger does not hold"):
        quality.apply_policy(ledger, policy).collect()
    decisions_df = quality.apply_policy(quality.evaluate_rules(ledger, rules), policy)
    assert to_sorted_rows(decisions_df.where("kept"), "doc_id") == [(1,), (4,), (5,)]
    with pytest.raises(ValueError, match="bit of its own"):
        quality.evaluate_rules(ledger, [*rules, rules[0]])


def test_empty_input_returns_empty_quality_results(spark, output):
    results_df = quality.build_quality_results(make_df(spark, []), folder=output)
    assert (
        quality.apply_policy(results_df).isEmpty()
        and quality.compute_rule_ablations(results_df).isEmpty()
    )


def test_standard_policy_agrees_with_labels(spark, medium_export):
    decisions_df = quality_verdicts(spark, medium_export).where("NOT base_failed")
    labels_df = read_table(spark, medium_export, "labels")
    confusion_matrix = to_multiset(
        decisions_df.join(labels_df, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
