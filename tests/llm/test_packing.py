"""Tests for sequence packing, checked against the reference tokenizer, naive best fit and exhaustive search."""

import functools
import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from musterline.llm import packing, tokens
from musterline.llm.bin_plan import (
    best_fit_decreasing,
    find_dominant_set,
    reduce_by_dominance,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, make_edge_case_documents
from tests.support import to_multiset, to_sorted_rows

CHUNK_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "part": pa.int32(), "tokens": pa.int64()}
)


def histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def find_min_bin_count(lengths, capacity):
    @functools.cache
    def search(index, residuals):
        if index == len(lengths):
            return len(residuals)
        candidate_residuals = [*residuals, capacity]
        return min(
            search(
                index + 1,
                tuple(
                    sorted(
                        [*residuals[:n], residual - lengths[index], *residuals[n + 1 :]]
                    )
                ),
            )
            for n, residual in enumerate(candidate_residuals)
            if residual >= lengths[index]
        )

    return search(0, ())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    rng = random.Random(0)
    fragments = [*"   \n\n\t'sa1é.,#!\u00a0\u0085\u3000\u0301Σ日😀"]
    fragments += ["'ll", "<|endoftext|>", "word", "x" * 50]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=n % 30)) for n in range(3000)),
    ]
    tokenizer_json = Path(tokens.tokenizer_path(name)).read_text()
    encoder = tokens.CachingEncoder(tokenizer_json)
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    for start in range(0, len(texts), 500):
        buffers = encoder.encode(pa.array(texts).slice(start, 500)).to_pylist()
        ids = [
            np.frombuffer(buffer, tokens.TOKEN_ID_DTYPE).tolist() for buffer in buffers
        ]
        assert ids == [encoding.ids for encoding in expected[start : start + 500]]


def test_encodes_whole_text_when_normalizer_spans_word_boundaries():
    config = json.loads(Path(tokens.tokenizer_path("byte_bpe_50k.json")).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    encoder = tokens.CachingEncoder(json.dumps(config))
    assert encoder.encode(pa.array(["a b"])) == encoder.encode(pa.array(["c"]))


def test_dominant_sets_match_hand_computed_cases():
    assert find_dominant_set(99, histogram([99, 5], 100)) == [99]
    assert find_dominant_set(60, histogram([60, 40, 9, 9, 9], 100)) == [60, 40]
    assert find_dominant_set(60, histogram([60, 35, 16, 17], 100)) == [60, 35]
    assert find_dominant_set(50, histogram([50, 30, 19, 18], 100)) == [50, 30, 19]
    assert find_dominant_set(50, histogram([50, 40, 25, 24], 100)) is None
    assert find_dominant_set(50, histogram([50, 10, 10, 10], 100)) is None


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, num_reduced = random.Random(2), 0
    for _ in range(300):
        lengths = sorted(
            (rng.randint(3, 20) for _ in range(rng.randint(1, 9))), reverse=True
        )
        patterns, remaining_counts = reduce_by_dominance(histogram(lengths, 24))
        remaining = np.repeat(np.arange(25), remaining_counts).tolist()[::-1]
        assert sum(p.times for p in patterns) + find_min_bin_count(
            remaining, 24
        ) == find_min_bin_count(lengths, 24)
        num_reduced += bool(patterns)
    assert num_reduced > 200


def test_histogram_best_fit_matches_naive_best_fit():
    rng = random.Random(3)
    for _ in range(100):
        lengths, residuals = [
            rng.randint(1, rng.choice([9, 50])) for _ in range(200)
        ], []
        for length in sorted(lengths, reverse=True):
            best_fit = min(
                (residual for residual in residuals if residual >= length), default=None
            )
            residuals.append(
                50 - length
                if best_fit is None
                else residuals.pop(residuals.index(best_fit)) - length
            )
        planned_residuals = Counter()
        for runs, num_bins in best_fit_decreasing(histogram(lengths, 50)):
            planned_residuals[
                50 - sum(length * count for length, count in runs)
            ] += num_bins
        assert planned_residuals == Counter(residuals)


def test_packs_every_token_exactly_once_for_edge_cases(spark, at_scale):
    rows = make_edge_case_documents()
    tokenizer_file = tokens.tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for chunk_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc_id, chunk_index, start, np.array(ids[start:stop], "<u4").tobytes()
            ] += 1

    packed_df = packing.assign_sequences(
        packing.tokenize_and_split(make_df(spark, rows), tokenizer_file, 7, 64), 64
    )
    assert to_multiset(packed_df, "doc_id", "piece", "start", "ids") == expected
    sequences = dict(
        to_sorted_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in to_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :][: len(ids)] == ids
    total_tokens = sum(len(ids) // 4 for *_, ids in expected.elements())
    assert sum(map(len, sequences.values())) == 4 * total_tokens
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= total_tokens // 64 + 2


def test_skewed_lengths_are_packed_tightly_regardless_of_partitioning(spark):
    rows = [(n, 0, [30, 70, 25][n % 3]) for n in range(600)]
    chunks_df = make_df(spark, rows, CHUNK_SCHEMA).withColumnsRenamed(
        {"piece": "given"}
    )
    chunks_df = chunks_df.withColumnsRenamed(
        {"length": "draw", "part": "piece", "tokens": "length"}
    )
    packed_df = packing.assign_sequences(chunks_df, 100)
    assert packed_df.columns == [
        *chunks_df.columns,
        "sequence_id",
        "offset",
        "dominant",
    ]
    assert to_multiset(
        packed_df.groupBy("sequence_id").sum("length").drop("sequence_id")
    ) == {(100,): 250}
    assert to_multiset(packed_df.where("dominant"), "length") == {
        (30,): 200,
        (70,): 200,
    }
    assert to_multiset(
        packing.assign_sequences(chunks_df.repartition(7), 100)
    ) == to_multiset(packed_df)
    with pytest.raises(ValueError, match="200 pieces have no length from 1 to 50"):
        packing.assign_sequences(chunks_df, 50)


def test_empty_input_returns_no_sequences(spark):
    chunks_df = packing.tokenize_and_split(
        make_df(spark, []), tokens.tokenizer_path("byte_bpe_50k.json"), 0
    )
    assert packing.assemble_sequences(packing.assign_sequences(chunks_df)).isEmpty()
