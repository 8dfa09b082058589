"""Quality filtering based on a per-document bitmask of rule failures.

The text is scanned once to compute metrics. Each rule is then evaluated once, and the results table
stores one bit per failed rule alongside the metrics. Policies, policy comparisons and ablations are
bitwise operations on that table, which is roughly a hundred times smaller than the corpus.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.arrays import (
    TextSegments,
    mix64,
    slice_batches,
    window_hashes,
    split_words,
)
from musterline.llm.frames import WORD_PATTERN, doc_id, stored, sanitize_text
from musterline.llm.shipping import ship_library

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three words that the text has more than once",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_broken_words": "words with a control or replacement character",
    "n_top_word": "uses of the most frequent word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_cut_lines": "lines that end in an ellipsis",
}
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """A check that sets ``bit`` (0 to 62) if ``fails_if``, a SQL predicate on metrics, is true."""

    bit: int
    name: str
    fails_if: str


# Never reassign a bit, so that persisted results stay valid. New rules must use new bits.
RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repetitive", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "symbol_heavy", "100 * n_symbols > 20 * n_words"),
    QualityRule(3, "few_letters", "100 * n_letter_words < 70 * n_words"),
    QualityRule(4, "shouting", "100 * n_upper_words > 50 * n_words"),
    QualityRule(5, "one_word_dominates", "100 * n_top_word > 30 * n_words"),
    QualityRule(6, "garbled", "100 * n_broken_words > 5 * n_words"),
    QualityRule(
        7, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule(8, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(9, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(10, "teasers", "100 * n_cut_lines > 30 * n_lines"),
    QualityRule(11, "too_long", "n_words > 100000"),
)


def build_rule_mask(names: Iterable[str], rules: Sequence[QualityRule] = RULES) -> int:
    """Return the bitmask of the named rules."""
    masks_by_name = {rule.name: 1 << rule.bit for rule in rules}
    return sum({masks_by_name[name] for name in names})


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a document that fails no ``hard`` rule and at most ``tolerance`` ``soft`` rules."""

    version: int
    hard: int
    soft: int = 0
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether ``failure_bits`` passes. Raises if a required rule was not evaluated."""
        required_mask = self.hard | self.soft
        passes = (failure_bits.bitwiseAND(self.hard) == 0) & (
            F.bit_count(failure_bits.bitwiseAND(self.soft)) <= self.tolerance
        )
        return F.when(
            F.col("evaluated_bits").bitwiseAND(required_mask) == required_mask, passes
        ).otherwise(
            F.raise_error(
                f"policy {self.version} needs a rule that the ledger does not hold"
            )
        )


_BASE_RULE_NAMES = ("too_short", "repetitive")
_JUNK_RULE_NAMES = (
    "symbol_heavy",
    "few_letters",
    "shouting",
    "one_word_dominates",
    "garbled",
)
_STYLE_RULE_NAMES = (
    "odd_word_length",
    "repeated_lines",
    "bullet_list",
    "teasers",
    "too_long",
)
BASE_POLICY = QualityPolicy(1, hard=build_rule_mask(_BASE_RULE_NAMES))
STANDARD_POLICY = QualityPolicy(
    2,
    hard=build_rule_mask(_BASE_RULE_NAMES + _JUNK_RULE_NAMES),
    soft=build_rule_mask(_STYLE_RULE_NAMES),
    tolerance=1,
)
STRICT_POLICY = QualityPolicy(
    3, hard=build_rule_mask(_BASE_RULE_NAMES + _JUNK_RULE_NAMES + _STYLE_RULE_NAMES)
)


def _count_repeated_words(words: TextSegments) -> np.ndarray:
    starts, ngram_hashes = window_hashes(
        mix64(words.entry + (words.row << 32)), words.row, REPEAT_WINDOW
    )
    ngram_ids = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.row), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(words.row[is_repeated], minlength=words.rows)


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_matching(segments: TextSegments, pattern: str) -> np.ndarray:
        return segments.total(pc.match_substring_regex(segments.vocabulary, pattern))

    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        lines = TextSegments.of(pc.split_pattern(batch["text"], "\n"))
        lines = lines.where(pc.match_substring_regex(lines.vocabulary, WORD_PATTERN))
        distinct_words, word_counts = words.distinct()
        top_word_count = np.zeros(words.rows, np.int64)
        np.maximum.at(top_word_count, distinct_words.row, word_counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.count(),
                "word_chars": words.total(pc.utf8_length(words.vocabulary)),
                "n_symbols": words.total(
                    pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
                ),
                "n_dup_lines": lines.count() - lines.distinct()[0].count(),
                "n_repeat_words": _count_repeated_words(words),
                "n_lines": lines.count(),
                "n_letter_words": count_matching(words, r"\pL"),
                "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
                "n_broken_words": count_matching(words, r"[\p{Cc}\x{FFFD}]"),
                "n_top_word": top_word_count,
                "n_bullet_lines": count_matching(lines, r"^\s*[-*•‣◦]\s"),
                "n_cut_lines": count_matching(lines, r"(\.\.\.|…)\s*$"),
            }
        )


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``MEASUREMENTS`` of each row's full ``text`` (all 0 if null)."""
    schema = ", ".join(f"{name} long" for name in ("doc_id", *MEASUREMENTS))
    ship_library(docs.sparkSession)
    return docs.select(doc_id(), sanitize_text()).mapInArrow(_measure_batches, schema)


def evaluate_rules(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Set ``failure_bits`` for the rules that failed and ``evaluated_bits`` for all that were run.

    ``metrics_df`` may be an earlier results table, so a new rule or threshold needs no text scan.
    """
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    failure_masks = (
        F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return metrics_df.withColumns(
        {
            "failure_bits": functools.reduce(
                lambda acc, x: acc.bitwiseOR(x), failure_masks, F.lit(0).cast("long")
            ),
            "evaluated_bits": F.lit(sum(1 << bit for bit in bits)).cast("long"),
        }
    )


def build_quality_results(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, folder: str | None = None
) -> DataFrame:
    """Compute metrics and evaluate rules for ``docs`` (``doc_id``, ``text``) without a shuffle.

    Results are written to ``folder`` as Parquet if given, or else persisted for this application
    only. Null or empty text has no words, so it fails only ``too_short``. Duplicate rows are kept,
    long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    results_df = evaluate_rules(measure_documents(docs), rules)
    if folder is None:
        return stored(results_df)
    results_df.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def apply_policy(
    results_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return results_df.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def _aggregate_failure_patterns(results_df: DataFrame) -> DataFrame:
    return results_df.groupBy("failure_bits", "evaluated_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def compute_rule_ablations(
    results_df: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Compute each rule's impact under a policy from a single aggregation of the results.

    ``failing_docs`` counts documents that fail the rule. ``regained_docs`` and ``regained_words``
    count what would be recovered by dropping only this rule. ``always_with`` and ``ever_with`` are
    bitmasks of the other rules failed by all and by any of its failing documents, respectively.
    """
    rule_structs = [
        F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.bit).alias("bit"))
        for rule in rules
    ]
    failure_bits = F.col("failure_bits")
    rule_mask = F.expr("shiftleft(1L, bit)")
    fails_rule = failure_bits.bitwiseAND(rule_mask) != 0
    other_failures = failure_bits.bitwiseAND(F.bitwise_not(rule_mask))
    is_regained = policy.keeps(other_failures) & ~policy.keeps(failure_bits)
    return (
        _aggregate_failure_patterns(results_df)
        .select("*", F.inline(F.array(*rule_structs)))
        .groupBy("rule", "bit")
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("failing_docs"),
            F.sum(F.when(is_regained, F.col("docs")).otherwise(0)).alias(
                "regained_docs"
            ),
            F.sum(F.when(is_regained, F.col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            F.coalesce(F.bit_and(F.when(fails_rule, other_failures)), F.lit(0)).alias(
                "always_with"
            ),
            F.coalesce(F.bit_or(F.when(fails_rule, other_failures)), F.lit(0)).alias(
                "ever_with"
            ),
        )
    )


def compare_policies(
    results_df: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count ``docs`` and ``words`` for each combination of ``kept_before`` and ``kept_after``."""
    failure_bits = F.col("failure_bits")
    return (
        _aggregate_failure_patterns(results_df)
        .groupBy(
            old_policy.keeps(failure_bits).alias("kept_before"),
            new_policy.keeps(failure_bits).alias("kept_after"),
        )
        .agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
    )
