"""Directory listings, marker files and file name escaping for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, replace, try_url_decode, when

# Spark treats names starting with "_" or "." as hidden, and cannot resolve names with these characters.
_UNSAFE_NAME_PATTERN = re.compile(r"\A[_.]|[%:/\\*?\[\]{}=\x00-\x1f]")
EMPTY_NAME = "%"
REPLACED_SUFFIX = ".replaced"


def escape_file_name(name: str) -> str:
    """Percent-encode ``name`` into a file name that Spark will list. Decode it with ``unescape_file_name``."""
    return (
        _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", name)
        or EMPTY_NAME
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def unescape_file_name(uri_segment: Column) -> Column:
    """Decode a segment of a scanned file's URI, reversing URI encoding and then ``escape_file_name``."""

    def decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    return (
        when(uri_segment == quote(EMPTY_NAME), "")
        .when(uri_segment.contains("%"), decode(decode(uri_segment)))
        .otherwise(uri_segment)
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(str(path)).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including scheme and authority."""
        return self._fs.makeQualified(self._path(str(path))).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to ``folder``."""
        statuses = (
            self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def holds_file(self, folder: str, suffix: str) -> bool:
        """Check whether ``folder`` directly contains a non-hidden file with ``suffix``; stop at the first match."""
        statuses = self._fs.listStatusIterator(self._path(folder))
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if (
                name.endswith(suffix)
                and not name.startswith(("_", "."))
                and status.isFile()
            ):
                return True
        return False

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def write(self, path: str, content: bytes) -> None:
        with closing(self._fs.create(self._path(path))) as stream:
            stream.write(content)

    def touch(self, path: str) -> None:
        self.write(path, b"")

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    @contextmanager
    def staging_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique hidden path under ``parent_dir`` and delete it recursively on exit."""
        path = f"{parent_dir}/.staging-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)

    def publish(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, archiving any existing target in the sibling ``REPLACED_SUFFIX`` directory."""
        parent_dir, _, name = self.qualified(target).rpartition("/")
        if self.exists(target):
            archive_dir = f"{parent_dir}/{REPLACED_SUFFIX}/{uuid.uuid4().hex}"
            self.make_folder(archive_dir)
            self.rename(target, f"{archive_dir}/{name}")
        else:
            self.make_folder(parent_dir)
        self.rename(source, target)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to. If the block succeeds, its output is available at ``path``.

    Any existing version remains readable until then, and is archived by ``FileSystem.publish``.
    """
    filesystem = FileSystem(spark, path)
    if not filesystem.exists(path):
        yield path
        return
    with filesystem.staging_folder(
        filesystem.qualified(path).rpartition("/")[0]
    ) as staging_dir:
        yield staging_dir
        filesystem.publish(staging_dir, path)
