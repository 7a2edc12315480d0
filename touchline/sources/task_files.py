"""Direct file I/O from Spark tasks, for files that Spark's file sources would skip or reject.

Uses Arrow file systems to access a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.filesystem import FileSystem

MAX_FILE_TASKS = 100_000


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its fully qualified path, which resolves identically on every node."""
    filesystem = FileSystem(spark, folder)
    filesystem.make_folder(str(folder))
    return filesystem.qualified(folder)


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a materialized file listing by its file count, up to ``MAX_FILE_TASKS`` partitions.

    Spark would otherwise size partitions by the listing itself rather than by the files it refers to.
    """
    return files.repartition(max(1, min(files.count(), MAX_FILE_TASKS)))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@"))


def list_folder(path: str) -> list[fs.FileInfo]:
    """List a folder non-recursively, including hidden entries. Return an empty list if the folder does not exist."""
    filesystem, fs_path = _resolve_filesystem(path)
    is_folder = filesystem.get_file_info(fs_path).type == fs.FileType.Directory
    return filesystem.get_file_info(fs.FileSelector(fs_path)) if is_folder else []


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``path`` on success.

    A failed task leaves at most a hidden temporary file, and a retried task overwrites its own output.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
