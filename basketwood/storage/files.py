"""Lightweight metadata operations on any Spark-supported file system: local, HDFS or object store."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    """Return a file name with a random suffix to avoid collisions across attempts and processes."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_file_sizes(spark: SparkSession, pattern: str) -> Iterator[int]:
    """Yield the size of each file at or under a path or glob, listing files lazily."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or []:
        file_iter = fs.listFiles(match.getPath(), True)
        while file_iter.hasNext():
            yield file_iter.next().getLen()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. The target's parent must exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"{source} can't be moved to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a new JSON file, raising ``FileExistsError`` if it already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/{unique_name('.draft')}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was already written")
