"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet rather than cached. A written result outlives the executors that made
it, ends the lineage, and has a true size by which to plan the next join. Each application works in
a folder of its own, which is removed when it ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cinemetry.sources.filesystem import Location, ManagedFolder

_run_folders: dict[str, ManagedFolder] = {}
_run_folders_lock = threading.Lock()
_scoped_scratch_folders: ContextVar[list[ManagedFolder]] = ContextVar("passing_stashes")


@dataclass(frozen=True)
class MaterializedRows:
    """A DataFrame written to scratch storage, with its row count and the metrics observed during the write."""

    rows: DataFrame
    folder: ManagedFolder
    row_count: int
    observed: dict[str, Any]

    def rows_in(self, spark: SparkSession) -> DataFrame:
        """Read the materialized rows in another session of the same application."""
        return spark.read.schema(self.rows.schema).parquet(str(self.folder))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path that is accessible to all executors and valid until ``release_scratch``."""
    return str(_allocate_folder(spark, prefix))


def stash(rows: DataFrame, **aggregates: Column) -> MaterializedRows:
    """Write ``rows`` to scratch storage, computing the row count and ``aggregates`` in the same pass."""
    spark = rows.sparkSession
    folder = _allocate_folder(spark, "step")
    _scoped_scratch_folders.get([]).append(folder)
    observation = Observation()
    metrics = [
        expr.alias(name)
        for name, expr in {**aggregates, "row_count": count("*")}.items()
    ]
    rows.observe(observation, *metrics).write.parquet(str(folder))
    observed = dict(observation.get)
    return MaterializedRows(
        spark.read.schema(rows.schema).parquet(str(folder)),
        folder,
        observed.pop("row_count"),
        observed,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to avoid recomputation."""
    return stash(rows).rows


@contextmanager
def passing_scratch() -> Iterator[None]:
    """Delete the results this thread materializes in the block once it completes. Required for long-running jobs."""
    folders = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
    for folder in folders:
        folder.remove()


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory immediately, invalidating any DataFrames that read from it."""
    with _run_folders_lock:
        folder = _run_folders.pop(spark.sparkContext.applicationId, None)
    if folder is not None:
        folder.remove()


def _allocate_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    with _run_folders_lock:
        if app_id not in _run_folders:
            folder = ManagedFolder(
                _get_scratch_root(spark), f"cinemetry-{uuid.uuid4().hex}"
            )
            folder.remove_at_exit()
            _run_folders[app_id] = folder
        return ManagedFolder(_run_folders[app_id], f"{prefix}-{uuid.uuid4().hex}")


def _get_scratch_root(spark: SparkSession) -> Location:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Location(spark, tempfile.gettempdir())
