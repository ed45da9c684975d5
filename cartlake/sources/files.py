"""Small metadata operations on any file system Spark supports: local, HDFS or object store."""

import json
from collections.abc import Callable
from contextlib import closing
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TemporaryFolder(NamedTuple):
    """A folder created by this application, with a callback to delete it early."""

    path: str
    remove: Callable[[], None]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Return None if it is missing or invalid (e.g. partially written)."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(
    spark: SparkSession, parent: str, prefix: str
) -> TemporaryFolder:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def remove() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return TemporaryFolder(path, remove)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the path or glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the path, modificationTime and length of matching data files without opening them."""
    return spark.read.load(pattern, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Hash the names, sizes and modification times of the data files under a path or glob."""
    if not matches_any(spark, pattern):
        return "missing"
    hashes = F.xxhash64(
        F.substring_index("path", "/", -1), "length", "modificationTime"
    )
    return str(
        list_data_files(spark, pattern)
        .agg(F.sum(hashes.cast("decimal(20,0)")))
        .first()[0]
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
