"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join the parts of a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def make_unique_path(folder: str, prefix: str) -> str:
    """Return a unique path under ``folder``."""
    return join(folder, f"{prefix}-{uuid.uuid4().hex}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, the format catalogs use for locations."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as a local OS path, or None if it is not on the local file system."""
    scheme, _, local_path = qualified(spark, path).partition(":")
    return local_path if scheme == "file" else None


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_basenames(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of each path that matches the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def get_latest_modification_time(spark: SparkSession, pattern: str) -> int:
    """Return the latest modification time of the glob's matches in epoch milliseconds, or 0 if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return max(
        (status.getModificationTime() for status in fs.globStatus(hadoop_path) or ()),
        default=0,
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file without starting a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete only that directory when the context exits."""
    temp_dir = make_unique_path(parent, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def folder_until_exit(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` and mark only that directory for deletion at process exit."""
    temp_dir = make_unique_path(parent, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
