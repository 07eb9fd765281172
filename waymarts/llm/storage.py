"""Direct binary file I/O from Spark tasks on local disk, HDFS or an object store."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from waymarts.errors import InputError
from waymarts.sources.files import FilePath

_WRITE_BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the URI of an output folder, raising ``InputError`` if it is not empty."""
    path = FilePath(spark, folder)
    if path.names():
        raise InputError(f"the output {folder} is not empty")
    return path.uri()


def part_name(suffix: str) -> str:
    """Return the current task's part file name. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    A retried or speculative task overwrites the file, so its output must be deterministic. A lost
    executor leaves at most a temporary file, which readers skip because of its underscore prefix.
    """
    fs, path = FileSystem.from_uri(uri)
    folder = posixpath.dirname(path)
    fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def partition_by_file(
    index_df: DataFrame, folder: str, sort_cols: Sequence[str]
) -> DataFrame:
    """Range-partition and sort an index by ``sort_cols``, with as many tasks as ``folder`` has files.

    An index is far smaller than its data files, so its own size must not determine parallelism.
    """
    n_files = len(FilePath(index_df.sparkSession, folder).names())
    return index_df.repartitionByRange(
        max(n_files, 1), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
