"""Tests that token files either round-trip the tokenizer output exactly or raise an error."""

import itertools
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from musterline.errors import JobPreconditionError
from musterline.llm.rans import (
    SCALE_BITS,
    RansCodec,
    TokenChecksumError,
    scaled_frequencies,
)
from musterline.llm.token_files import read_token_files, write_token_files
from musterline.llm.tokens import tokenizer_path
from tests.llm.support import make_df, make_edge_case_documents, generate_text
from tests.support import to_sorted_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path("word_bpe_49k.json")


@pytest.mark.parametrize("size", [1, 511, 513, 5000, 700_001])
@pytest.mark.parametrize("vocabulary", [1, 200_000])
def test_decodes_arbitrary_token_range_from_checkpoint(size, vocabulary):
    ids = np.random.default_rng(size).zipf(1.2, size) % vocabulary
    frequencies = scaled_frequencies(np.bincount(ids))
    assert frequencies.sum() == 1 << SCALE_BITS
    encoded = RansCodec(frequencies).encode(ids)
    for start, stop in ((0, size), (size // 2, size // 2 + 1), (size * 3 // 4, size)):
        assert np.array_equal(
            RansCodec(frequencies).decode(encoded, start, stop), ids[start:stop]
        )


def test_encoded_size_is_near_entropy_and_corruption_is_limited_to_one_segment():
    ids = np.random.default_rng(0).zipf(1.3, 600_000) % 5000
    counts = np.bincount(ids)
    codec = RansCodec(scaled_frequencies(counts))
    encoded = codec.encode(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert encoded.words.nbytes + encoded.states.nbytes < 1.03 * entropy_bytes

    encoded.words[10] ^= 1
    second_segment_start = encoded.segment_size
    assert np.array_equal(
        codec.decode(encoded, second_segment_start, len(ids)),
        ids[second_segment_start:],
    )
    with pytest.raises(TokenChecksumError):
        codec.decode(encoded, 0, 1)


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, output, tokenizer_file, at_scale
):
    rows = [
        *make_edge_case_documents(),
        *((n * 37 % 101 + 100, generate_text(n, n)) for n in range(101)),
    ]
    write_token_files(
        make_df(spark, rows), output, tokenizer_file, 70_000, block_tokens=500
    )
    actual = to_sorted_rows(
        read_token_files(spark, output), "start", "doc_id", "n_tokens", "ids"
    )

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        expected[doc_id, len(ids), np.array(ids, "<u4").tobytes()] += 1
    offsets, doc_ids, lengths, _ = zip(*actual)
    assert Counter(row[1:] for row in actual) == expected
    assert list(doc_ids) == sorted(doc_ids, key=lambda x: (x is None, x))
    assert list(offsets) == [0, *itertools.accumulate(lengths[:-1])]
    assert len(list(Path(output).glob("*.rans"))) > 1

    subset = to_sorted_rows(
        read_token_files(spark, output, (120, 150)),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    assert subset == [row for row in actual if row[1] in range(120, 151)]


def test_rejects_corrupt_and_incomplete_files(spark, tmp_path, output, tokenizer_file):
    write_token_files(
        make_df(spark, [(1, generate_text(1, 50))]), output, tokenizer_file, 2
    )
    [shard] = Path(output).glob("*.rans")
    # Flip one bit of the document ID to simulate corruption.
    content = bytearray(shard.read_bytes())
    content[28] ^= 4
    shard.write_bytes(content)
    with pytest.raises(Exception, match="does not match its checksum"):
        read_token_files(spark, output).collect()
    with pytest.raises(JobPreconditionError, match="no finished token files"):
        read_token_files(spark, str(tmp_path))


def test_empty_input_writes_files_without_documents(spark, output, tokenizer_file):
    write_token_files(make_df(spark, []), output, tokenizer_file, 2)
    assert read_token_files(spark, output).isEmpty()
