"""WARC records round-trip exactly, regardless of split boundaries and payload content."""

import gzip
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from musterline.errors import JobPreconditionError
from musterline.llm import warc, warc_records
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, make_df, generate_text
from tests.support import to_multiset, to_sorted_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_warc_record(block: bytes) -> bytes:
    """A record that is made up for the test, as another tool might write it."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:%d" % len(block)
    return b"\r\n\r\n".join([header, block, b""])


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_and_revisits_round_trip(spark, output, at_scale, compress):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [(n, None, text) for n, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])]
    rows += [
        (20, "http://a.example/\r\nWARC-Type: revisit", small_html),
        (21, "", small_html),
    ]
    rows += [
        (page_id, "http://b.example/", large_html) for page_id in (None, 30, 31, 31)
    ]
    files_df = warc.write_warc(
        make_df(spark, rows, PAGE_SCHEMA), output, compress=compress
    )
    assert sum(count for (count,) in to_sorted_rows(files_df, "records")) == len(rows)

    records_df = warc.resolve_revisits(
        warc.read_warc(spark, output, range_bytes=400_000)
    )
    expected_payloads = Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert to_multiset(records_df, "page_id", "payload") == expected_payloads
    revisits_df = records_df.where("record_type != 'response' OR refers_to IS NOT NULL")
    assert to_sorted_rows(revisits_df, "page_id", "record_type", "refers_to") == [
        (None, "revisit", 31),
        (30, "revisit", 31),
    ]
    with pytest.raises(JobPreconditionError, match="exists already"):
        warc.write_warc(make_df(spark, rows, PAGE_SCHEMA), output)


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_archives_nested_in_payloads_are_not_parsed_as_records(spark, tmp_path, suffix):
    def encode_record(block):
        return (
            make_warc_record(block)
            if suffix == "warc"
            else gzip.compress(make_warc_record(block), compresslevel=0)
        )

    rng = random.Random(4)
    nested_archive = b"".join(
        encode_record(generate_text(n, 12).encode()) for n in range(12)
    )
    # The second false positive ends exactly where its enclosing record does, so it links into the real record chain.
    blocks = [nested_archive, b"lead" + encode_record(b"tail")[:-4]]
    blocks += [b"WARC/1.1\r\n" * 50, b"\x1f\x8b\x08" * 50, b""]
    blocks = rng.sample(
        blocks * 3 + [generate_text(n, n).encode() for n in range(25)], 40
    )
    path = tmp_path / "odd name %41" / f"nested.{suffix}"
    path.parent.mkdir()
    size = path.write_bytes(b"".join(map(encode_record, blocks)))
    with path.open("rb") as file:
        assert (
            len(
                list(
                    warc_records.find_candidate_records(
                        file, size, 0, size, suffix != "warc"
                    )
                )
            )
            >= 40 + 36
        )

    records = to_sorted_rows(
        warc.read_warc(spark, str(path.parent), range_bytes=700), "offset", "payload"
    )
    assert [payload for _, payload in records] == blocks


def test_corrupt_archive_raises_if_strict_and_is_read_up_to_corruption_otherwise(
    spark, tmp_path
):
    # These files are deliberately corrupted for the test.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole")
        + make_warc_record(b"cut")[:-6]
        + make_warc_record(b"lost")
    )
    (tmp_path / "junk.warc").write_bytes(b"junk" + make_warc_record(b"lost"))
    (tmp_path / "void.warc").touch()
    with pytest.raises(
        JobPreconditionError, match="cut.warc has no whole record at byte 60"
    ):
        warc.read_warc(spark, str(tmp_path))
    assert to_sorted_rows(
        warc.read_warc(spark, str(tmp_path), strict=False), "payload"
    ) == [(b"whole",)]


def test_written_files_are_standard_gzip(spark, output):
    warc.write_warc(
        make_df(spark, [(1, "http://a.example/x y", "<p>é</p>")], PAGE_SCHEMA), output
    )
    [file] = Path(output).glob("*.warc.gz")
    header, http_header, payload, rest = gzip.decompress(file.read_bytes()).split(
        b"\r\n\r\n"
    )
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Target-URI: http://a.example/x%20y" in header
    assert header.endswith(
        b"Content-Length: %d" % (len(http_header) + 4 + len(payload))
    )
    assert (payload.decode(), rest) == ("<p>é</p>", b"")


def test_empty_input_produces_no_records(spark, output):
    assert warc.write_warc(make_df(spark, [], PAGE_SCHEMA), output).isEmpty()
    assert warc.resolve_revisits(warc.read_warc(spark, output)).isEmpty()
