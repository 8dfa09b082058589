"""Locate and parse WARC records in uncompressed files and files with one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_HEADER_FIELD = re.compile(rb"(?:[!-9;-~]+:|[ \t]).*\r\n")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_CHUNK_BYTES = 1 << 13


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete WARC record."""


def _read_header(file: io.BufferedIOBase) -> tuple[bytes, int]:
    """Read a record header and return it with the length of the content block that follows."""
    lines = [file.readline(len(b"WARC/1.1\r\n"))]
    if not _VERSION_LINE.fullmatch(lines[0]):
        raise InvalidRecordError("no version line")
    while (line := file.readline()) != b"\r\n":
        if not _HEADER_FIELD.fullmatch(line):
            raise InvalidRecordError("no header field")
        lines.append(line)
    header = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH.search(header)):
        raise InvalidRecordError("no length")
    return header, int(length_match[1])


def _inflate(file: io.BufferedIOBase) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the file positioned at the member's end."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while not decompressor.eof:
        if not (chunk := file.read(_CHUNK_BYTES)):
            raise InvalidRecordError("the member is cut short")
        try:
            yield decompressor.decompress(chunk)
        except zlib.error as error:
            raise InvalidRecordError("no gzip member") from error
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _find_next_record_offset(
    file: io.BufferedIOBase, file_size: int, compressed: bool
) -> int:
    """Validate the candidate record at the current position and return the offset just past it."""
    if compressed:
        prefix = b""
        for chunk in _inflate(file):
            prefix += chunk[: len(PLAIN_MAGIC) - len(prefix)]
            if not PLAIN_MAGIC.startswith(prefix):
                break
        if prefix != PLAIN_MAGIC:
            raise InvalidRecordError("the member holds something else")
        return file.tell()
    _, content_length = _read_header(file)
    file.seek(min(file.tell() + content_length, file_size))
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise InvalidRecordError("the block does not end where its length says")
    return file.tell()


def find_candidate_records(
    file: io.BufferedIOBase, file_size: int, start: int, stop: int, compressed: bool
) -> Iterator[tuple[int, int]]:
    """Yield the offset and successor offset of each candidate record starting in a byte range.

    Includes false positives inside payloads, which cannot be ruled out from the range alone.
    """
    magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
    file.seek(start)
    for match in re.finditer(
        re.escape(magic), file.read(stop - start + len(magic) - 1)
    ):
        offset = file.seek(start + match.start())
        try:
            yield offset, _find_next_record_offset(file, file_size, compressed)
        except InvalidRecordError:
            continue


def read_record(
    file: io.BufferedIOBase, compressed: bool
) -> tuple[str, str | None, bytes]:
    """Return the WARC header, HTTP header (if any) and payload of the record at the current position."""
    stream = io.BytesIO(b"".join(_inflate(file))) if compressed else file
    header, content_length = _read_header(stream)
    block = stream.read(content_length)
    terminator = stream.read(-1 if compressed else len(BLANK_LINE))
    if terminator != BLANK_LINE:
        raise InvalidRecordError("a gzip member must hold exactly one record")
    if not _HTTP_CONTENT_TYPE.search(header):
        return header.decode(errors="replace"), None, block
    http_header, _, payload = block.partition(BLANK_LINE)
    return header.decode(errors="replace"), http_header.decode("latin-1"), payload
