"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from musterline.errors import JobPreconditionError
from musterline.sources import files


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise JobPreconditionError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="musterline-"))
    return sc.getCheckpointDir()


_application_folder = functools.cache(files.make_application_folder)
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_application_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, which goes when it ends."""
    return _application_folder(spark, _get_checkpoint_folder(spark))


def new_scratch_folder(spark: SparkSession) -> str:
    """An unused location under ``spark.checkpoint.dir``.

    It lasts as long as the application, or as the enclosing block of ``temporary_scratch``.
    """
    parent = _block_folder.get() or get_application_folder(spark)
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so long-running streams do not accumulate it."""
    with files.temporary_folder(spark, get_application_folder(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and return a scan of the result.

    This truncates lineage like a checkpoint, but downstream plans also get column pruning and
    accurate size statistics for broadcast join decisions.
    """
    folder = new_scratch_folder(df.sparkSession)
    files.create_writer(df).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
