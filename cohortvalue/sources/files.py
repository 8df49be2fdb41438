"""File utilities for any Hadoop-compatible file system, using Spark's Hadoop configuration."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory. A missing path returns an empty list, and a file returns its own name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [status.getPath().getName() for status in statuses]


def list_committed_dirs(spark: SparkSession, parent: str, marker: str) -> Iterator[str]:
    """Yield the names of the directories under ``parent`` that contain the ``marker`` file, in descending order."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{parent}/*/{marker}")
    for status in reversed(file_system.globStatus(pattern) or []):
        yield status.getPath().getParent().getName()


def new_version_path(parent: str) -> str:
    """Return a timestamped path under ``parent`` that sorts after earlier versions."""
    return f"{parent}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and authority that Spark resolves it to, for use by non-Spark readers."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so that readers never see a partial write."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, f"{path}.draft", path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def make_dir(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. An existing path is rejected, so it is never deleted."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


class DirectoryTracker:
    """Tracks the directories it creates and only ever deletes those."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._made: set[str] = set()

    def make(self, path: str) -> None:
        """Create and track a directory. An existing directory is left untracked."""
        if not exists(self.spark, path):
            make_dir(self.spark, path)
            self._made.add(path)

    def remove(self, paths: Iterable[str]) -> None:
        for path in self._made.intersection(paths):
            file_system, hadoop_path = _resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)
            self._made.remove(path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    file_system, source_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"Could not move {source} to {destination}")


def revision(spark: SparkSession, path: str) -> str:
    """Return a fingerprint (modification time and size) that changes when a file or directory is rewritten."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{modified_at}-{file_system.getContentSummary(hadoop_path).getLength()}"
