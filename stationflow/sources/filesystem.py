"""Hadoop file system utilities for operations that Spark's reader and writer do not provide."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

# File systems with atomic directory renames. Object stores copy each file instead.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and path for use in Python workers."""
    local_path = re.sub("^file:(//)?", "", path)
    if "://" not in local_path:
        return LocalFileSystem(), local_path
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def supports_atomic_rename(spark: SparkSession, path: str) -> bool:
    """Return whether the file system at `path` renames directories atomically."""
    return qualify_path(spark, path).partition(":")[0] in _ATOMIC_RENAME_SCHEMES


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(new_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in `folder` that match a glob pattern."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or ()
    )


def create_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory in `parent` that is deleted on application exit."""
    temp_dir = f"{parent.rstrip('/')}/stationflow-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make a folder in {parent}")
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
