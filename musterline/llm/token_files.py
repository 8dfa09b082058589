"""Store a corpus's token ids as entropy-coded binary files that can be decoded in parallel.

A folder contains ``shard-<n>.rans`` files, an ``index`` (Parquet, one row per block) and
``manifest.json``, which is written last and holds the frequency table shared by all blocks. A shard
is a sequence of blocks of whole documents. The block layout is little-endian:

    "RAN1", then as u32: table checksum and document, lane and checkpoint counts; as u64: word count
    per document: its id (i64), then per document: its token count (i64)
    per checkpoint: the lane states (u64), then the word offset (u64), then the CRC-32 of
        the token ids up to the next checkpoint (u32)
    the encoded words (u32), a null-id flag per document (u8), and the CRC-32 of all preceding bytes
"""

from __future__ import annotations

import itertools
import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.errors import JobPreconditionError
from musterline.llm import shards
from musterline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    slice_batches,
)
from musterline.llm.frames import doc_id, stored, sanitize_text
from musterline.llm.rans import (
    EncodedTokens,
    RansCodec,
    TokenChecksumError,
    scaled_frequencies,
)
from musterline.llm.shipping import ship_library
from musterline.llm.tokens import encode_batches, get_vocab_size, broadcast_tokenizer
from musterline.sources import files

BLOCK_TOKENS = 1 << 20
BLOCKS_PER_TASK = 32
MAGIC = b"RAN1"
_HEADER = struct.Struct("<4s4IQ")
_INDEX_SCHEMA = "shard long, offset long, bytes long, start long, tokens long, first long, last long"


def _pack_block(
    codec: RansCodec, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    encoded = codec.encode(token_ids)
    num_checkpoints, num_lanes = encoded.states.shape
    header = _HEADER.pack(
        MAGIC,
        codec.checksum,
        len(lengths),
        num_lanes,
        num_checkpoints,
        len(encoded.words),
    )
    columns = (
        np.asarray(doc_ids.fill_null(0), "<i8"),
        lengths.astype("<i8"),
        *encoded[1:],
    )
    body = b"".join(
        [
            header,
            *(column.tobytes() for column in (*columns, np.asarray(doc_ids.is_null()))),
        ]
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def _unpack_block(
    codec: RansCodec, block: bytes
) -> tuple[pa.Array, np.ndarray, EncodedTokens]:
    if block[:4] != MAGIC or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]:
        raise TokenChecksumError("a block does not match its checksum")
    _, table_checksum, num_docs, num_lanes, num_checkpoints, num_words = (
        _HEADER.unpack_from(block)
    )
    if table_checksum != codec.checksum:
        raise TokenChecksumError("a block was coded with another frequency table")
    layout = np.dtype(
        [
            ("doc_ids", "<i8", (num_docs,)),
            ("lengths", "<i8", (num_docs,)),
            ("states", "<u8", (num_checkpoints, num_lanes)),
            ("positions", "<u8", (num_checkpoints,)),
            ("checksums", "<u4", (num_checkpoints,)),
            ("words", "<u4", (num_words,)),
            ("is_null", "?", (num_docs,)),
        ]
    )
    body = np.frombuffer(block, layout, 1, _HEADER.size)[0]
    doc_ids, lengths, *encoded_fields, is_null = (
        body[name].copy() for name in layout.names
    )
    return (
        pa.array(doc_ids, mask=is_null),
        lengths,
        EncodedTokens(int(lengths.sum()), *encoded_fields),
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.rans"


def _count_ids(
    tokenized: DataFrame, token_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count each token id across the corpus. Each task emits at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                byte_view(batch["ids"])[0].view(token_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, uses long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write the token ids of each ``text``, followed by ``end_id``, in ascending ``doc_id`` order.

    ``folder`` must not exist. A null or empty text produces only ``end_id``. Null document ids sort
    last, ties are broken by a hash of the tokens, and duplicate rows are kept. One shard is written
    per shuffle partition. A document longer than ``block_tokens`` gets its own block. Other columns
    are ignored, and empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    vocab_size = max(get_vocab_size(tokenizer.value), end_id + 1)
    token_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    folder = shards.create_output_folder(spark, folder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in encode_batches(batches, tokenizer, end_id):
            packed = to_binary_array(token_ids.astype(token_dtype), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})

    tokenized = stored(
        docs.select(doc_id(), sanitize_text())
        .mapInArrow(tokenize, "doc_id long, ids binary")
        .withColumns({"tie": F.xxhash64("ids"), "row": F.monotonically_increasing_id()})
    )
    frequencies = scaled_frequencies(_count_ids(tokenized, token_dtype, vocab_size))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_batches = slice_batches(
            batches, "ids", block_tokens * token_dtype.itemsize, max_rows=block_tokens
        )
        if (first_batch := next(block_batches, None)) is None:
            return
        codec = RansCodec(frequencies)
        shard = TaskContext.get().partitionId()
        entries = []
        start = 0
        with shards.create(_shard_path(folder, shard)) as out:
            for batch in itertools.chain([first_batch], block_batches):
                data, offsets = byte_view(batch["ids"])
                token_ids, non_null_doc_ids = data.view(token_dtype), batch[
                    "doc_id"
                ].drop_null().to_pylist() or [None]
                block = _pack_block(
                    codec,
                    batch["doc_id"],
                    np.diff(offsets) // token_dtype.itemsize,
                    token_ids,
                )
                block_location = (shard, out.tell(), out.write(block))
                entries.append(
                    (
                        *block_location,
                        start,
                        len(token_ids),
                        non_null_doc_ids[0],
                        non_null_doc_ids[-1],
                    )
                )
                start += len(token_ids)
        column_names = [field.split()[0] for field in _INDEX_SCHEMA.split(",")]
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*entries)], column_names
        )

    sort_keys = [F.col("doc_id").asc_nulls_last(), "tie", "row"]
    sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    index = sorted_docs.select("doc_id", "ids").mapInArrow(write_shard, _INDEX_SCHEMA)
    index.write.parquet(f"{folder}/index")
    _write_manifest(spark, folder, frequencies, end_id)


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _write_manifest(
    spark: SparkSession, folder: str, frequencies: np.ndarray, end_id: int
) -> None:
    shard_stats = (
        _read_index(spark, folder)
        .groupBy("shard")
        .agg(F.sum("tokens"), F.count("*"))
        .collect()
    )
    token_counts = np.zeros(
        max((shard + 1 for shard, _, _ in shard_stats), default=0), np.int64
    )
    for shard, count, _ in shard_stats:
        token_counts[shard] = count
    manifest = {
        "end_id": end_id,
        "tokens": int(token_counts.sum()),
        "blocks": sum(num_blocks for _, _, num_blocks in shard_stats),
        "shard_starts": lengths_to_offsets(token_counts)[:-1].tolist(),
        "frequencies": frequencies.tolist(),
    }
    files.create_text(spark, f"{folder}/manifest.json", json.dumps(manifest))


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. If the inclusive ``doc_id_range`` is given,
    blocks outside it are skipped and decoding starts at the nearest checkpoint. An incompletely
    written folder is rejected, and corrupt data fails the job.
    """
    if not files.exists(spark, f"{folder}/manifest.json"):
        raise JobPreconditionError(f"{folder} holds no finished token files")
    ship_library(spark)
    folder = files.qualify_path(spark, folder)
    manifest = json.loads(files.read_text(spark, f"{folder}/manifest.json"))
    frequencies = np.array(manifest["frequencies"])
    shard_starts = manifest["shard_starts"]

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(frequencies)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with shards.open_seekable(_shard_path(folder, entry["shard"])) as file:
                file.seek(entry["offset"])
                doc_ids, lengths, encoded = _unpack_block(
                    codec, file.read(entry["bytes"])
                )
            start, stop = 0, len(doc_ids)
            if doc_id_range is not None:
                non_null_doc_ids = doc_ids.drop_null().to_numpy()
                start = non_null_doc_ids.searchsorted(doc_id_range[0])
                stop = non_null_doc_ids.searchsorted(doc_id_range[1], "right")
            if start < stop:
                offsets = lengths_to_offsets(lengths)[start : stop + 1]
                token_ids = codec.decode(encoded, int(offsets[0]), int(offsets[-1]))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        "start": offsets[:-1]
                        + shard_starts[entry["shard"]]
                        + entry["start"],
                        "n_tokens": lengths[start:stop],
                        "ids": to_binary_array(token_ids, offsets - offsets[0]),
                    }
                )

    index = _read_index(spark, folder)
    if doc_id_range is not None:
        index = index.where(
            (F.col("last") >= doc_id_range[0]) & (F.col("first") <= doc_id_range[1])
        )
    num_blocks = manifest["blocks"]
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(num_blocks // BLOCKS_PER_TASK, min(num_blocks, parallelism), 1)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return index.repartition(num_partitions).mapInArrow(read_blocks, schema)
