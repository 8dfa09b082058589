"""Encode full texts as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import functools
import json
import os
import re
import string
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from musterline.llm.arrays import to_binary_array, byte_view, slice_batches

# Token ids in binary columns are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 48
WORDS_PER_CALL = 128
_PUNCTUATION = ",.;:!?#*$%&"

# Tokenizer steps known not to depend on context across the offsets from ``_find_word_boundaries``.
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _build_byte_mask(*byte_values: int) -> np.ndarray:
    return np.isin(np.arange(256), byte_values)


_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_WORD_END_MASK = _build_byte_mask(*_ALPHANUMERIC)
# Leading bytes of UTF-8 characters that are never whitespace or the start of a special token.
_WORD_START_MASK = _build_byte_mask(
    *_ALPHANUMERIC, *range(0xC3, 0xE1), *range(0xE4, 0xEE)
)
_SEPARATOR_MASK = _build_byte_mask(*f" \n{_PUNCTUATION}".encode())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors, so it only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def get_vocab_size(tokenizer_json: str) -> int:
    """Return the tokenizer's highest token id plus one."""
    return max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 offsets of word boundaries that no token spans. Words keep a leading space."""
    offsets = np.flatnonzero(_SEPARATOR_MASK[data[1:-1]]) + 1
    prev_byte = data[offsets - 1]
    separator = data[offsets]
    starts_word = _WORD_START_MASK[data[offsets + 1]]
    split_before = np.where(
        separator == ord(" "), starts_word, _WORD_END_MASK[prev_byte]
    )
    is_single_newline = (
        (separator == ord("\n"))
        & starts_word
        & (prev_byte > ord(" "))
        & (prev_byte < 0x7F)
    )
    return np.concatenate([offsets[split_before], offsets[is_single_newline] + 1])


def _get_pipeline_steps(part: dict | None, key: str) -> list[dict]:
    return [] if part is None else part.get(key, [part])


def _is_word_local(config: dict) -> bool:
    """Return whether splitting at ``_find_word_boundaries`` is guaranteed to preserve token ids."""
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    if not pre_tokenizers or config["model"].get("dropout"):
        return False
    first = pre_tokenizers[0]
    splits_words = first.get("use_regex") or (
        first.get("pattern") == {"Regex": _WORD_PATTERN}
        and (first["behavior"], first["invert"]) == ("Removed", True)
    )
    return bool(
        splits_words
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and all(
            re.fullmatch(r"[<\[][\w|/]+[>\]]", token["content"]) and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )


class CachingEncoder:
    """Produces the same ids as the underlying tokenizer, but tokenizes frequent words only once.

    Texts are split at word boundaries and each part is looked up in a bounded cache. Falls back to
    tokenizing whole texts if splitting could change the tokenizer's output.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_local = _is_word_local(json.loads(tokenizer_json))
        self._cache: dict[bytes, bytes] = {}
        self._misses = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into one binary value."""
        if not self._word_local:
            return pa.array(self._ask(texts.to_pylist()), pa.binary())
        data, text_offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_boundaries(data)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, word_offsets = byte_view(self._look_up(unique_words).take(words.indices))
        return to_binary_array(
            ids, word_offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def _ask(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), WORDS_PER_CALL):
            batch = texts[start : start + WORDS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield struct.pack(f"<{len(encoding)}I", *encoding.ids)

    def _look_up(self, words: list[bytes]) -> pa.Array:
        # Frequent words appear early, so keep a full cache until misses suggest the data drifted.
        if self._misses > 8 * CACHED_WORDS:
            self._cache, self._misses = {}, 0
        results = list(map(self._cache.get, words))
        miss_indices = [i for i, ids in enumerate(results) if ids is None]
        self._misses += len(miss_indices)
        for i, ids in zip(
            miss_indices, self._ask([words[i].decode() for i in miss_indices])
        ):
            results[i] = ids
            if (
                len(self._cache) < CACHED_WORDS
                and len(words[i]) <= MAX_CACHED_WORD_LENGTH
            ):
                self._cache[words[i]] = ids
        return pa.array(results, pa.binary())


_get_encoder = functools.lru_cache(maxsize=1)(CachingEncoder)


def encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices, each with the token ids of its ``text`` column and per-text offsets.

    ``end_id`` is appended to each text's ids.
    """
    encoder = _get_encoder(tokenizer.value)
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    for batch in slice_batches(batches, max_bytes=2 << 20):
        terminated_ids = pc.binary_join_element_wise(
            encoder.encode(batch["text"]), end_bytes, b""
        )
        data, offsets = byte_view(terminated_ids)
        yield batch, data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
