"""File operations that the DataFrame API lacks, for any Hadoop-compatible filesystem."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def expand_glob(spark: SparkSession, pattern: str, limit: int = 100) -> list[str]:
    """Expand a glob to reader paths if it has at most ``limit`` matches; Spark logs a stack trace for a single glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"No file matches {pattern}")
    return (
        [escape_glob(match.getPath().toString()) for match in matches]
        if len(matches) <= limit
        else [pattern]
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder to a new path, which must not already exist."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} cannot become {new_path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer published {path} first.")


class ManagedFolder:
    """A folder owned by this application, which must not already exist. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, path: str):
        self._store, self._location = _get_filesystem_and_path(spark, path)
        if self._store.exists(self._location):
            raise FileExistsError(path)

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only the given subfolder."""
        self._store.delete(self._location.suffix(f"/{subfolder}"), True)


class TemporaryFolder(ManagedFolder):
    """A new folder that is deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the folder now instead of on exit."""
        self.remove()
        self._store.cancelDeleteOnExit(self._location)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
