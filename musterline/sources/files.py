"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_SPARK_PARQUET = "org.apache.spark.sql.execution.datasources.parquet"
_SHORT_RUN_COLUMNS = ("tenant_id", "group_id", "person_id", "person_block", "marked_at")


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def to_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path as a URI, with spaces and special characters escaped."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def make_folders(spark: SparkSession, parent: str, names: Iterable[str]) -> None:
    """Create the named subfolders of ``parent`` if they do not exist."""
    fs, path = _resolve(spark, parent)
    for name in names:
        fs.mkdirs(path.suffix(f"/{name}"))


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that uses zstd for attendance marks (packed or not), the bulk of job output.

    Other tables keep the session's codec because their file size drives broadcast join decisions.
    """
    if "present" not in df.columns:
        return df.write
    # Short runs of equal values compress better with plain encoding than dictionary encoding.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in _SHORT_RUN_COLUMNS
    }
    return df.write.options(compression="zstd", **encoding_options)


def read_footer_schema(df: DataFrame) -> StructType:
    """Return the Parquet footer schema of the first input file, or an empty schema if none."""
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    if not len(input_files):
        return StructType()
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    converter = getattr(spark._jvm, f"{_SPARK_PARQUET}.ParquetToSparkSchemaConverter")(
        spark._jconf
    )
    path = _resolve(spark, unquote(input_files[0]))[1]
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), path).getFileMetaData()
    return StructType.fromJson(json.loads(converter.convert(footer.getSchema()).json()))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a UTF-8 text file. See ``create_bytes``."""
    return create_bytes(spark, location, text.encode())


def create_bytes(spark: SparkSession, location: str, content: bytes) -> bool:
    """Atomically create a small file. Return False if the path already exists."""
    fs, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    return not fs.exists(path) and fs.rename(temp_path, path)


def make_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    location = f"{parent}/musterline-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` that is deleted when the context exits."""
    location = f"{parent}/{uuid.uuid4().hex}"
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)
    try:
        yield location
    finally:
        fs.delete(path, True)
