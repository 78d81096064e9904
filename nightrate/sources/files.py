"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return a lazy iterator over the file names matching a glob pattern, in descending order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path) or ()
    return (status.getPath().getName() for status in reversed(sorted_statuses))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the entire contents of a small file as text."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def remove(spark: SparkSession, scratch: str) -> None:
    """Recursively delete a ``scratch`` directory created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, scratch: str) -> None:
    """Mark a ``scratch`` directory created by this run for deletion on application exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch)
    fs.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
