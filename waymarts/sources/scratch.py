"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are written there instead of being cached, so they survive executor loss and
truncate the lineage of iterative jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from tempfile import gettempdir
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from waymarts.sources.files import TemporaryFolder

_Result = TypeVar("_Result")

_LOCAL = ""
_application_folders: dict[str, str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    The setting is optional only in local mode, which falls back to a directory deleted on exit.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if _LOCAL not in _application_folders:
        _application_folders[_LOCAL] = str(
            TemporaryFolder(spark, f"{gettempdir()}/waymarts")
        )
    return _application_folders[_LOCAL]


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for an output with no explicit location."""
    return f"{get_shared_folder(spark)}/waymarts/{prefix}-{uuid.uuid4().hex}"


def new_temporary_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, deleted on application exit at the latest."""
    shared_folder = get_shared_folder(spark)
    folder = _step_folder.get() or _application_folders.get(shared_folder)
    if folder is None:
        folder = _application_folders[shared_folder] = str(
            _create_temporary_folder(spark)
        )
    return f"{folder}/{uuid.uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary data on exit, as streaming jobs must after each micro-batch."""
    folder = _create_temporary_folder(spark)
    try:
        with _use_step_folder(folder):
            yield
    finally:
        folder.remove()


@contextmanager
def kept_for_block(
    spark: SparkSession, build: Callable[[], _Result]
) -> Iterator[_Result]:
    """Yield the result of ``build``. On exit, delete only the temporary data that ``build`` wrote."""
    folder = _create_temporary_folder(spark)
    try:
        with _use_step_folder(folder):
            result = build()
        yield result
    finally:
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a temporary table in the shared directory and read it back.

    This gives Spark accurate size statistics, so a join broadcasts the table only if it is small.
    """
    path = new_temporary_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


class RollingCheckpoint:
    """A checkpoint for iterative jobs that deletes the previous version after each step."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: TemporaryFolder | None = None

    @contextmanager
    def step(self) -> Iterator[None]:
        """Retain the temporary data written in this block until the next step succeeds."""
        folder = TemporaryFolder(self._spark, new_temporary_path(self._spark))
        with _use_step_folder(folder):
            yield
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder

    def store(self, rows: DataFrame) -> DataFrame:
        """Run :func:`materialize` on ``rows`` as a single checkpoint step."""
        with self.step():
            return materialize(rows)


@contextmanager
def _use_step_folder(folder: TemporaryFolder) -> Iterator[None]:
    token = _step_folder.set(str(folder))
    try:
        yield
    finally:
        _step_folder.reset(token)


def _create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{get_shared_folder(spark)}/waymarts")
