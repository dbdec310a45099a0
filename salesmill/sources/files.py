"""Utilities for paths and small control files on any Hadoop-compatible file system."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a single path."""
    return posixpath.join(folder, *names)


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Check that all ``paths`` exist, raising ``FileNotFoundError`` with a list of any that are missing."""
    missing_paths = [str(path) for path in paths if not exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"Missing input: {', '.join(missing_paths)}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` unless it exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not exist. The rename is atomic where supported."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    target_path = _get_filesystem_and_path(spark, target)[1]
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at ``path``, including subfolders."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files Spark would read under ``folder``, as relative paths; empty if it does not exist."""
    if not exists(spark, folder):
        return []
    uris = (
        spark.read.option("recursiveFileLookup", True)
        .text(escape_glob(folder))
        .inputFiles()
    )
    return to_relative_paths(spark, folder, uris)


def to_relative_paths(
    spark: SparkSession, folder: str, uris: Iterable[str]
) -> list[str]:
    """Convert Spark file URIs to sorted paths relative to ``folder``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    root = file_system.makeQualified(hadoop_path).toUri().getPath()
    return sorted(posixpath.relpath(unquote(urlsplit(uri).path), root) for uri in uris)


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = True
) -> None:
    """Write ``text`` to a small UTF-8 file. See :func:`write_bytes`."""
    write_bytes(spark, path, text.encode(), overwrite)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = True
) -> None:
    """Write a small file, creating its parent folders. Fails if the file exists and ``overwrite`` is false."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.getUri().getScheme() == "file":
        # Skip Hadoop's hidden checksum file, which would make reads fail after the local file is edited.
        file_system = file_system.getRawFileSystem()
    stream = file_system.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_progress(spark: SparkSession, path: str, note: dict) -> None:
    """Record a job's progress as JSON."""
    write_text(spark, path, json.dumps(note, indent=2))


def read_progress(spark: SparkSession, path: str) -> dict:
    """Read a job's progress from JSON, returning an empty dict if the file is missing or partially written."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named folder created by this run. It is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = join_path(parent, f"{label}-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder now."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application ends."""
        self._file_system.deleteOnExit(self._location)
