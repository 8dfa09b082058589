"""Read and write custom-format files from tasks, on any filesystem that Arrow supports."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from musterline.errors import JobPreconditionError
from musterline.sources import files

BUFFER_BYTES = 1 << 20


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = location.partition(":")
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, which must not exist, and return its qualified path for tasks."""
    if files.exists(spark, folder):
        raise JobPreconditionError(f"{folder} exists already")
    location = files.qualify_path(spark, folder)
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path)
    return location


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task retries never expose partial output.

    A failed attempt leaves only a temporary file whose name starts with a dot.
    """
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_seekable(location: str) -> io.BufferedReader:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES)
