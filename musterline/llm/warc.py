"""Write web archives (WARC, ISO 28500) and read them in parallel by byte range.

A task that starts mid-file cannot identify record boundaries on its own, because a payload may
contain an embedded archive. Each task therefore emits candidate offsets and their successors. The
actual records are the candidates reachable from the start of the file, found by pointer jumping:
first within each byte range, then across ranges in a logarithmic number of joins.
"""

from __future__ import annotations

import datetime
import itertools
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.errors import JobPreconditionError
from musterline.llm import shards, warc_records
from musterline.llm.arrays import slice_batches
from musterline.llm.frames import (
    SkewSpec,
    attach,
    never_null,
    salted_join,
    stored,
    unique_column_name,
)
from musterline.llm.shipping import ship_library

MIN_REVISIT_BYTES = 1000
RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 16
GZIP_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "header": pa.string(),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _record_id(*parts: Column) -> Column:
    """Build a name-based UUID so that record IDs are stable across task retries."""
    hex_digest = F.md5(F.concat_ws("\n", *map(never_null, parts)))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialize_record(fetched_at: datetime.datetime) -> Column:
    """Serialize the columns prepared by ``write_warc`` into a binary WARC record."""
    original = F.col("original")
    is_revisit = original["page_id"].isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    http_header = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    header_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(
            f"{fetched_at.astimezone(datetime.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, original["record_id"]),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": (F.length(http_header) + F.length(body)).cast("string"),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in header_fields.items()
    ]
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), http_header
    )
    return F.concat(headers.cast("binary"), body, F.lit(warc_records.BLANK_LINE))


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
    fetched_at: datetime.datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    The payload is ``html`` encoded as UTF-8, or unchanged if binary; null becomes an empty payload.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest
    ``page_id`` become response records, and the rest become revisit records referring to one of
    them. Null IDs sort lowest, and missing URLs become ``about:blank``. Records are timestamped
    with ``fetched_at``, which defaults to now. Duplicate rows produce duplicate records. Payloads
    may be any size, extra columns are ignored, and empty input produces a directory with no archives.

    Each task writes one file. The file manifest (``path``, ``records``, ``bytes``) is written last,
    as Parquet under ``_files``, and returned.
    """
    spark = pages.sparkSession
    ship_library(spark)
    output_dir = shards.create_output_folder(spark, output_dir)
    prepared_pages = (
        pages.select(
            F.col("page_id").cast("long").alias("page_id"),
            _target_uri(F.col("url").cast("string")).alias("url"),
            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
        )
        .withColumn("digest", F.sha1("payload"))
        .withColumn(
            "record_id", _record_id(F.col("page_id"), F.col("url"), F.col("digest"))
        )
    )
    originals = (
        prepared_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("rows"),
        )
        .where("rows > 1")
    )
    records = attach(
        prepared_pages,
        stored(originals),
        ["digest"],
        "left",
        SkewSpec("rows", "record_id"),
    ).select(_serialize_record(fetched_at or datetime.datetime.now()).alias("record"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slice_batches(batches, "record")
        if (first_chunk := next(chunks, None)) is None:
            return
        path = f"{output_dir}/part-{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}"
        num_records = num_bytes = 0
        with shards.create(path) as out:
            for chunk in itertools.chain([first_chunk], chunks):
                raw_records = chunk["record"].to_pylist()
                num_bytes += out.write(
                    b"".join(
                        map(_compress_record, raw_records) if compress else raw_records
                    )
                )
                num_records += len(raw_records)
        yield pa.record_batch(
            {"path": [path], "records": [num_records], "bytes": [num_bytes]}
        )

    manifest = records.mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    manifest.write.parquet(f"{output_dir}/_files/list")
    return spark.read.schema(manifest.schema).parquet(f"{output_dir}/_files/list")


def _compress_record(record: bytes) -> bytes:
    compressor = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, warc_records.GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with its successor and the ``exit`` offset where its chain leaves the range."""
    for path, file_size, start, stop in _rows(batches):
        with shards.open_seekable(unquote(path)) as file:
            candidates = list(
                warc_records.find_candidate_records(
                    file, file_size, start, stop, path.endswith(".gz")
                )
            )
        if not candidates:
            continue
        offsets, successors = np.array(candidates, np.int64).T
        pointers = np.minimum(offsets.searchsorted(successors), len(offsets) - 1)
        pointers = np.where(
            offsets[pointers] == successors, pointers, np.arange(len(offsets))
        )
        while (pointers[pointers] != pointers).any():
            pointers = pointers[pointers]
        columns = {
            "offset": offsets,
            "successor": successors,
            "exit": successors[pointers],
        }
        yield pa.record_batch({"path": pa.repeat(path, len(offsets)), **columns})


def _reachable_entries(candidates: DataFrame, max_ranges: int) -> DataFrame:
    """Return the first reachable record in each range, if any, with its ``exit`` offset.

    After n iterations, each pointer spans 2**n ranges and that many entries are marked as reached.
    """
    exits = candidates.selectExpr("path", "exit AS offset").distinct()
    exit_targets = candidates.join(exits, ["path", "offset"], "semi")
    entries = stored(
        exit_targets.unionByName(candidates.where("offset = 0")).selectExpr(
            "path", "offset", "exit", "exit AS pointer", "offset = 0 AS reached"
        )
    )
    for _ in range((max_ranges - 1).bit_length()):
        reached_offsets = entries.where("reached").selectExpr(
            "path", "pointer AS offset", "true AS hit"
        )
        next_pointers = entries.selectExpr(
            "path", "offset AS pointer", "pointer AS onward"
        )
        entries = stored(
            entries.join(reached_offsets.distinct(), ["path", "offset"], "left")
            .join(next_pointers, ["path", "pointer"], "left")
            .selectExpr(
                "path",
                "offset",
                "exit",
                "ifnull(onward, exit) AS pointer",
                "reached OR hit IS NOT NULL AS reached",
            )
        )
    return entries.where("reached").select("path", "offset", "exit")


def _validate_record_chains(archives: DataFrame, entries: DataFrame) -> None:
    chain_ends = entries.groupBy("path").agg(F.max("exit").alias("end"))
    archives_with_ends = archives.join(chain_ends, "path", "left").fillna(0, "end")
    if corrupt_file := archives_with_ends.where("end != size").orderBy("path").first():
        raise JobPreconditionError(
            f"{corrupt_file.path} has no whole record at byte {corrupt_file.end}"
        )


def _read_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, offset, stop in _rows(batches):
        with shards.open_seekable(unquote(path)) as file:
            file.seek(offset)
            while offset < stop:
                records, batch_bytes = [], 0
                while offset < stop and batch_bytes < _BATCH_BYTES:
                    header, http_header, payload = warc_records.read_record(
                        file, path.endswith(".gz")
                    )
                    records.append((path, offset, header, http_header, payload))
                    offset, batch_bytes = file.tell(), batch_bytes + len(header) + len(
                        payload
                    )
                yield pa.record_batch(
                    list(map(list, zip(*records))), schema=_RECORD_SCHEMA
                )


def _extract_header_field(name: str) -> Column:
    value = F.regexp_extract("header", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read records from the ``.warc`` and ``.warc.gz`` files in a directory or matching a glob.

    Returns ``path``, ``offset``, ``header``, ``http_header`` and ``payload``, plus ``record_type``,
    ``record_id``, ``url``, ``page_id`` and ``refers_to_record`` parsed from the header. Compressed
    files must have one gzip member per record. A truncated or corrupt file raises
    ``JobPreconditionError`` if ``strict`` is set, and is otherwise read up to the first invalid
    record. Empty files yield no records.
    """
    ship_library(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    archives = stored(files.selectExpr("_metadata.file_path AS path", "length AS size"))
    ranges_per_file = F.ceil(F.col("size") / range_bytes)
    range_stats = archives.agg(F.sum(ranges_per_file), F.max(ranges_per_file)).first()
    total_ranges, max_ranges = (count or 1 for count in range_stats)
    num_partitions = max(
        total_ranges // RANGES_PER_TASK,
        min(total_ranges, spark.sparkContext.defaultParallelism),
    )

    start_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ranges = (
        archives.where("size > 0")
        .withColumn("start", F.explode(start_offsets))
        .withColumn("stop", F.least(F.col("start") + range_bytes, F.col("size")))
    )
    candidate_schema = "path string, offset long, successor long, exit long"
    candidates = stored(
        ranges.repartition(num_partitions).mapInArrow(_scan_ranges, candidate_schema)
    )
    entries = _reachable_entries(candidates, max_ranges)
    if strict:
        _validate_record_chains(archives, entries)

    record_schema = (
        "path string, offset long, header string, http_header string, payload binary"
    )
    return (
        entries.repartition(num_partitions)
        .mapInArrow(_read_chains, record_schema)
        .withColumns(
            {
                "record_type": _extract_header_field("WARC-Type"),
                "record_id": _extract_header_field("WARC-Record-ID"),
                "url": _extract_header_field("WARC-Target-URI"),
                "page_id": _extract_header_field("WARC-Page-ID").try_cast("long"),
                "refers_to_record": _extract_header_field("WARC-Refers-To"),
            }
        )
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``inherited_cols`` to each revisit record from the response it refers to.

    The response's page ID is added as ``refers_to``. These columns are null if the response is not
    in ``records``. Other records are unchanged, with a null ``refers_to``. To keep payloads out of
    the join, derive the columns you need from ``payload`` first and inherit those instead.
    """
    records = stored(records.drop("refers_to"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    count_col = unique_column_name(records, "_revisits")
    revisit_counts = revisits.groupBy("refers_to_record").agg(
        F.count("*").alias(count_col)
    )
    responses = stored(
        non_revisits.select(
            F.col("record_id").alias("refers_to_record"), "page_id", *inherited_cols
        )
        .withColumnRenamed("page_id", "refers_to")
        .join(revisit_counts, "refers_to_record")
        .dropDuplicates(["refers_to_record"])
    )
    resolved = salted_join(
        revisits.drop(*inherited_cols),
        responses,
        ["refers_to_record"],
        "left",
        SkewSpec(count_col, "record_id"),
    )
    return non_revisits.unionByName(resolved.drop(count_col), allowMissingColumns=True)
