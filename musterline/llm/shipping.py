"""Distribute this library to the executors so that Python tasks can import it."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from musterline.sources import files
from musterline.sources.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Allow Python UDFs defined after this call to run on executors without the library installed.

    The modules are zipped to the shared folder once per application, so replacement executors also
    receive them. Does nothing if the library was already distributed as a ``--py-files`` archive.
    """
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    location = f"{get_application_folder(spark)}/library-{uuid.uuid4().hex}.zip"
    files.create_bytes(spark, location, buffer.getvalue())
    context.addPyFile(files.to_uri(spark, location))
    _shipped_contexts.add(context)
