"""Small-file operations on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# File systems with atomic directory renames. Object stores copy each file instead.
ATOMIC_RENAME_SCHEMES = ("file", "hdfs")


def join(folder: str, *names: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List sorted entry names, skipping marker and hidden files; empty if ``folder`` is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def remove_on_exit(spark: SparkSession, own_scratch_path: str) -> None:
    """Register a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, own_scratch_path)
    fs.deleteOnExit(hadoop_path)


def remove_now(spark: SparkSession, own_scratch_path: str) -> None:
    """Delete a scratch directory now, but only if it was registered with ``remove_on_exit``."""
    fs, hadoop_path = _get_fs_and_path(spark, own_scratch_path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a small JSON document. Dates and decimals are serialized as strings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write((json.dumps(document, indent=2, default=str) + "\n").encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a JSON document atomically. Raise ``FileExistsError`` if ``path`` already exists."""
    temp_path = join(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    write_json(spark, temp_path, document)
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def largest_file_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of the largest data file under a path or glob, using only file metadata."""
    files_df = spark.read.load(str(path), "binaryFile", recursiveFileLookup="true")
    return files_df.selectExpr("zeroifnull(max(length))").first()[0]


def renames_atomically(spark: SparkSession, path: str) -> bool:
    """Return whether the file system of ``path`` supports atomic directory renames."""
    return (
        _get_fs_and_path(spark, path)[0].getUri().getScheme() in ATOMIC_RENAME_SCHEMES
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise ``FileExistsError`` if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")
