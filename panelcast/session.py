"""Spark session setup and distribution of this package to Python workers."""

import threading
import zipfile
from collections.abc import Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_applications_with_package: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("panelcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_CONFIG, **(config or {})}).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _applications_with_package:
            return
        # Spark distributes added files to executors and deletes this directory on shutdown.
        zip_path = Path(
            SparkFiles.getRootDirectory(), "outgoing", "panelcast-workers.zip"
        )
        zip_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        sc.addPyFile(str(zip_path))
        _applications_with_package.add(sc.applicationId)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
