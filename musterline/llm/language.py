"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 bits. For each bit, a binary classifier over hashed
character n-grams separates the +1 languages from the -1 languages. A text is assigned the language
whose codeword is closest to the classifier margins, using the loss-weighted decoding of Escalera,
Pujol and Radeva, "On the decoding process in ternary error-correcting output codes" (2010): each
bit is weighted by its classifier's accuracy on that language. Decoding tolerates a few bit errors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    TextSegments,
    lengths_to_offsets,
    byte_lengths,
    mix64,
    slice_batches,
    chunk_ranges,
    split_words,
)
from musterline.llm.frames import doc_id, stored, sanitize_text
from musterline.llm.shipping import ship_library

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 4000
MAX_LANGUAGES = 256
MIN_MARGIN = 0.05
BUCKET_BITS = 17
MAX_NGRAM_LENGTH = 4
# Weights are integer multiples of 1 / FIXED_POINT_SCALE, so sums are independent of order.
FIXED_POINT_SCALE = 1024
# Inverse temperature of the softmax that converts losses to scores.
SHARPNESS = 5.0

_NUM_BUCKETS = 1 << BUCKET_BITS
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``codewords`` and ``bit_weights`` have one row per language; ``weights`` has one per hash bucket.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray


def make_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Return an exhaustive code for up to six languages, or else the best of many random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(seed)
    num_bits = int(np.ceil(10 * np.log2(num_languages)))
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2 * 2 - 1, num_bits)
    candidates = [rng.permuted(balanced_code, axis=0) for _ in range(200)]
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


class _NgramFeatures:
    """Hashed, lowercase character n-grams of each text's distinct words, including word boundaries.

    Digits, punctuation and symbols also count as boundaries. ``buckets`` has one row per n-gram
    length and one column per vocabulary character. Positions where no n-gram starts hold the
    sentinel ``_NUM_BUCKETS``.
    """

    def __init__(self, texts: pa.Array):
        self.words: TextSegments = split_words(texts).distinct()[0]
        vocabulary = self.words.vocabulary
        joined = " ".join(
            ["", *vocabulary.to_numpy(zero_copy_only=False), " " * MAX_NGRAM_LENGTH]
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.bounds = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 1)
        num_chars = self.bounds[-1]

        lowercase_map = np.zeros(code_points.max() + 1, np.uint64)
        is_letter = np.zeros(code_points.max() + 1, bool)
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            category = unicodedata.category(chr(code_point))[0]
            is_letter[code_point] = category == "L"
            lowercase_map[code_point] = (
                ord(chr(code_point).lower()[0]) if category in "LM" else 0
            )
        self.has_letter = self.per_text(is_letter[code_points[:num_chars]]) > 0

        normalized = lowercase_map[code_points]
        in_word = normalized > 0
        hashes = np.zeros(num_chars, np.uint64)
        valid = None
        self.buckets = np.empty((MAX_NGRAM_LENGTH, num_chars), np.int32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes + normalized[offset : offset + num_chars] + np.uint64(1)
            ) * GOLDEN_GAMMA
            if offset < 2:
                valid = in_word[:num_chars] | in_word[offset : offset + num_chars]
            else:
                valid = in_word[offset - 1 : offset - 1 + num_chars] & (
                    valid if offset > 2 else True
                )
            self.buckets[offset] = np.where(
                valid, mix64(hashes) >> (64 - BUCKET_BITS), _NUM_BUCKETS
            )

    def per_text(self, char_values: np.ndarray) -> np.ndarray:
        """Sum per-character integer values over each text's distinct words."""
        return self.words.total(np.diff(lengths_to_offsets(char_values)[self.bounds]))

    def counts(self, row_mask: np.ndarray) -> np.ndarray:
        """Count n-grams per hash bucket for the texts selected by ``row_mask``."""
        word_ids = self.words.entry[row_mask[self.words.row]]
        frequencies = np.repeat(
            np.bincount(word_ids, minlength=len(self.bounds) - 1), np.diff(self.bounds)
        )
        positions = np.flatnonzero(frequencies)
        bucket_counts = sum(
            np.bincount(row[positions], frequencies[positions], _NUM_BUCKETS + 1)
            for row in self.buckets
        )
        return bucket_counts[:_NUM_BUCKETS].astype(np.int64)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each classifier's mean weight over the n-grams of each text."""
        char_weights = sum(weights.take(row, axis=0) for row in self.buckets)
        ngram_counts = np.maximum(
            self.per_text((self.buckets < _NUM_BUCKETS).sum(axis=0)), 1
        )
        totals = np.array([self.per_text(column) for column in char_weights.T]).reshape(
            -1, len(ngram_counts)
        )
        return (totals / (ngram_counts * FIXED_POINT_SCALE)).T


def _sample_by_language(
    labelled: DataFrame, sample_per_language: int, seed: int
) -> tuple[list[str], DataFrame]:
    """Draw a stratified sample of about ``sample_per_language`` distinct texts per language.

    Returns the sorted language names and the sample, labelled with each language's index.
    """
    rows = labelled.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    language_counts = sorted(
        rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    fractions = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "lang": pa.array([lang for lang, _ in language_counts], pa.string()),
                "language": np.arange(len(language_counts)),
                "share": np.array(
                    [sample_per_language / count for _, count in language_counts], float
                ),
            }
        )
    )
    uniform_hash = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 52)) / (1 << 52)
    sample = rows.join(F.broadcast(fractions), "lang").where(
        uniform_hash < F.col("share")
    )
    return [lang for lang, _ in language_counts], stored(
        sample.select("language", sanitize_text()).distinct()
    )


def _count_ngrams(sample: DataFrame, num_languages: int) -> np.ndarray:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in slice_batches(batches):
            features = _NgramFeatures(batch["text"])
            language_ids = batch["language"].to_numpy()
            for language_id in np.unique(language_ids).tolist():
                totals[language_id] = totals.get(language_id, 0) + features.counts(
                    language_ids == language_id
                )
        for language_id, bucket_counts in totals.items():
            flat_indices = language_id * _NUM_BUCKETS + np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {"cell": flat_indices, "uses": bucket_counts[bucket_counts > 0]}
            )

    partial_counts = sample.mapInArrow(count_partition_ngrams, "cell long, uses long")
    sparse_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros((num_languages, _NUM_BUCKETS), np.float32)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["uses"].to_numpy()
    return counts


def _fit_binary_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit naive Bayes log-odds for each bit, separating its +1 languages from its -1 languages.

    The log-odds are shifted and scaled so that the closest languages on either side have margins
    of +1 and -1. N-grams not seen in training get zero weight.
    """
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    frequencies = frequencies[:, seen_buckets]
    weights = np.zeros((_NUM_BUCKETS + 1, codewords.shape[1]), np.int32)
    for bit, is_positive in enumerate(codewords.T > 0):
        prior = 0.02 * frequencies.mean(axis=0) + 1 / counts.sum()
        log_odds = np.log(frequencies[is_positive].mean(axis=0) + prior)
        log_odds -= np.log(frequencies[~is_positive].mean(axis=0) + prior)
        expected = frequencies @ log_odds
        min_positive = expected[is_positive].min()
        max_negative = expected[~is_positive].max()
        half_gap = max((min_positive - max_negative) / 2, np.ptp(expected) / 8, 1e-2)
        weights[seen_buckets, bit] = np.rint(
            (log_odds - (min_positive + max_negative) / 2)
            / half_gap
            * FIXED_POINT_SCALE
        )
    return weights


def _compute_positive_rates(
    sample: DataFrame, num_languages: int, weights: np.ndarray
) -> np.ndarray:
    """Return the smoothed fraction of each language's texts that each classifier predicts as +1."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)
    num_bits = weights.shape[1]

    def predict_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = _NgramFeatures(batch["text"])
            flat_indices = batch["language"].to_numpy()[
                features.has_letter, None
            ] * num_bits + np.arange(num_bits)
            is_positive = (
                features.margins(broadcast_weights.value)[features.has_letter] > 0
            )
            yield pa.record_batch(
                {"cell": flat_indices.ravel(), "positive": is_positive.ravel()}
            )

    smoothed_rate = (F.count_if("positive") + 1) / (F.count("*") + 2)
    predictions = sample.mapInArrow(predict_bits, "cell long, positive boolean")
    rates = np.full((num_languages, num_bits), 0.5)
    for flat_index, rate in predictions.groupBy("cell").agg(smoothed_rate).collect():
        rates.flat[flat_index] = rate
    return rates


def fit_language_model(
    labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 0
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of about ``sample_per_language`` rows per language.

    Rows are sampled by text hash and deduplicated. Rows with a null ``lang`` or no letters do not
    contribute. Model size depends only on the number of languages, which must not exceed
    ``MAX_LANGUAGES``.
    """
    ship_library(labelled.sparkSession)
    languages, sample = _sample_by_language(labelled, sample_per_language, seed)
    counts = _count_ngrams(sample, len(languages))
    trainable_ids = np.flatnonzero(counts.any(axis=1))
    codewords = make_codewords(len(trainable_ids), seed)
    weights = _fit_binary_classifiers(counts[trainable_ids], codewords)
    positive_rates = _compute_positive_rates(sample, len(languages), weights)[
        trainable_ids
    ]
    accuracy = np.where(codewords > 0, positive_rates, 1 - positive_rates)
    bit_weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages[i] for i in trainable_ids), codewords, weights, bit_weights
    )


def decoding_losses(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Compute the weighted exponential loss of each row of margins against each codeword."""
    clipped = np.clip(margins, -1.5, 1.5)
    positive_loss = np.exp(-clipped) @ (model.bit_weights * (model.codewords > 0)).T
    return (
        positive_loss + np.exp(clipped) @ (model.bit_weights * (model.codewords < 0)).T
    )


def _predict(
    model: LanguageModel, texts: pa.Array, min_margin: float
) -> pa.StructArray:
    features = _NgramFeatures(texts)
    is_classifiable = features.has_letter & bool(model.languages)
    losses = decoding_losses(model, features.margins(model.weights))
    # Pad with two high-loss dummy classes so the top two exist even with zero or one language.
    losses = np.pad(losses, ((0, 0), (0, 2)), constant_values=100.0)
    sorted_losses = np.sort(losses, axis=1)
    score = 1 / np.exp(SHARPNESS * (sorted_losses[:, :1] - sorted_losses)).sum(axis=1)
    margin = ((1 - sorted_losses[:, 0] / sorted_losses[:, 1]) * is_classifiable).round(
        9
    )
    labels = pa.array([UNDETERMINED, *model.languages]).take(
        (losses.argmin(axis=1) + 1) * is_classifiable
    )
    return pa.StructArray.from_arrays(
        [
            labels,
            (score * is_classifiable).round(9),
            margin,
            ~is_classifiable | (margin < min_margin),
        ],
        ["lang_pred", "score", "margin", "ambiguous"],
    )


def _prediction_column(
    docs: DataFrame, model: LanguageModel, min_margin: float
) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = (
            texts.slice(*span)
            for span in chunk_ranges(byte_lengths(texts), SLICE_BYTES, 4096)
        )
        return pa.concat_arrays(
            [_predict(broadcast_model.value, chunk, min_margin) for chunk in chunks]
        )

    return predict(sanitize_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id`` and the predicted language of each row's full ``text``, without a shuffle.

    ``score`` (0 to 1) is the confidence in ``lang_pred``. ``margin`` is the gap between the two
    lowest losses relative to the second-lowest; below ``min_margin`` the text is ``ambiguous``.
    Ties go to the language that sorts first. If the text is null or has no letters, or the model
    has no languages, the result is ``und`` and ambiguous, with score 0. Duplicate rows each get a
    prediction, other columns are ignored, and empty input returns no rows.
    """
    prediction = _prediction_column(docs, model, min_margin)
    return docs.select(doc_id(), prediction.alias("found")).select("doc_id", "found.*")


def drop_ambiguous_documents(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows whose language is ambiguous, preserving all columns.

    A model with no languages cannot assess ambiguity, so it keeps every text containing a letter.
    """
    if not model.languages:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    return docs.where(~_prediction_column(docs, model, min_margin)["ambiguous"])
