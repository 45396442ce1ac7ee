"""Path and file helpers for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

from contextlib import closing
from posixpath import dirname
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme, as Spark's readers and writers resolve it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the absolute paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, temp_path = get_fs_and_path(spark, f"{dirname(path)}/_draft-{uuid4().hex}")
    with closing(fs.create(temp_path)) as file:
        file.write(text.encode())
    if not fs.rename(temp_path, get_fs_and_path(spark, path)[1]):
        raise OSError(f"{path} could not be written.")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
