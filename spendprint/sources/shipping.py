"""Distribute the library to executors that do not have it installed."""

import io
import threading
import weakref
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from spendprint.sources.filesystem import FileSystem
from spendprint.sources.scratch import create_temporary_folder

_PACKAGE = "spendprint"
_shipped_contexts = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to all current and future executors, once per application."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_modules(archive, resources.files(_PACKAGE), _PACKAGE)
        path = f"{create_temporary_folder(spark).path}/{_PACKAGE}-modules.zip"
        FileSystem(spark, path).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def _add_modules(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
