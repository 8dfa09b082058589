"""Compute the MD5 of each tenant's sorted, concatenated entries without building the full string."""

from __future__ import annotations

import hashlib
import itertools
import operator
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = ","
DIGESTS_PER_BATCH = 10_000


def ordered_md5(df: DataFrame, text: Column, order_by: list[str]) -> DataFrame:
    """Return each tenant's row count (``entries``) and MD5 ``digest`` of ``text`` sorted by ``order_by``.

    ``text`` must not be null. Sorting, formatting and concatenation run in parallel across range
    partitions, producing chunks of at most one Arrow batch. MD5 cannot be parallelized, so each
    tenant's chunks are then streamed through a single hash, in order and in constant memory. If
    the exact digest value does not matter, prefer the fingerprints in ``operators.fingerprints``,
    which have no sequential step.
    """

    def concat_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["tenant_id"]).run_ends
            offsets = pa.concat_arrays([pa.array([0], run_ends.type), run_ends])
            entries = pa.ListArray.from_arrays(offsets, batch["text"])
            chunks = pc.binary_join(entries, pa.scalar(SEPARATOR, batch["text"].type))
            chunk_keys = batch.select(["tenant_id", "serial"]).take(offsets[:-1])
            entry_counts = entries.value_lengths()
            yield chunk_keys.append_column("size", entry_counts).append_column(
                "text", chunks
            )

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        digests = []
        for tenant_id, tenant_chunks in itertools.groupby(
            chunks, operator.itemgetter("tenant_id")
        ):
            md5 = hashlib.md5(usedforsecurity=False)
            num_entries = 0
            for chunk in tenant_chunks:
                md5.update(
                    ((SEPARATOR if num_entries else "") + chunk["text"]).encode()
                )
                num_entries += chunk["size"]
            digests.append(
                {
                    "tenant_id": tenant_id,
                    "entries": num_entries,
                    "digest": md5.hexdigest(),
                }
            )
            if len(digests) == DIGESTS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(digests)
                digests = []
        if digests:
            yield pa.RecordBatch.from_pylist(digests)

    return (
        df.repartitionByRange("tenant_id", *order_by)
        .sortWithinPartitions("tenant_id", *order_by)
        .select(
            "tenant_id",
            F.monotonically_increasing_id().alias("serial"),
            text.alias("text"),
        )
        .mapInArrow(
            concat_entries, "tenant_id bigint, serial bigint, size int, text string"
        )
        .repartition("tenant_id")
        .sortWithinPartitions("tenant_id", "serial")
        .mapInArrow(hash_chunks, "tenant_id bigint, entries bigint, digest string")
    )
