"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor, so losing one never loses an intermediate result.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.files import Folder

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch folder, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(
            spark, checkpoint_dir
        ).create_temporary("scratch")
    return _application_folders[cache_key]


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the application or ``scratch_scope`` exits."""
    return f"{_scope.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's intermediate data on exit, for jobs that run indefinitely.

    DataFrames materialized inside the block cannot be read afterwards.
    """
    scope_dir = new_scratch_folder(spark)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        Folder(spark, scope_dir).remove()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint folder."""
    return out_dir or f"{get_checkpoint_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Parquet is used rather than ``checkpoint()`` because downstream passes mostly read only a
    few columns and benefit from column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Checkpoints:
    """A context manager for reliable checkpoints of an iteratively updated RDD.

    It deletes only the checkpoints it wrote, each once a newer one is complete, so a long
    training run keeps two copies of its state rather than hundreds.
    """

    def __init__(self, spark: SparkSession):
        get_checkpoint_folder(spark)
        self._spark = spark
        self._marked: list[RDD] = []

    def __enter__(self) -> "Checkpoints":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove(self._marked)

    def add(self, rdd: RDD) -> None:
        """Mark ``rdd`` to be checkpointed by the next action on it."""
        rdd.checkpoint()
        self._remove(self._marked[:-1])
        self._marked = [*self._marked[-1:], rdd]

    def _remove(self, rdds: list[RDD]) -> None:
        for rdd in rdds:
            if checkpoint_path := rdd.getCheckpointFile():
                Folder(self._spark, checkpoint_path).remove()
