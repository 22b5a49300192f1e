"""Distribute this package to the Python workers of a running Spark application."""

from __future__ import annotations

import io
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from slotcast.operators.staging import get_checkpoint_dir
from slotcast.paths import ManagedDirectory, StoragePath, generate_unique_name

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext, so they do not need it installed."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        name = f"slotcast-code-{generate_unique_name()}"
        archive_dir = ManagedDirectory(
            StoragePath(spark, get_checkpoint_dir(spark)), name
        )
        archive_dir.remove_at_exit()
        (archive_dir / f"{name}.zip").create(buffer.getvalue())
        spark.sparkContext.addPyFile(f"{archive_dir}/{name}.zip")
        _shipped_contexts.add(spark.sparkContext)
