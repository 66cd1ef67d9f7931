"""File utilities built on the session's Hadoop file systems (local, HDFS, object stores)."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against the warehouse directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to ``folder``, that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, join(folder, pattern))
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a table from its files' paths, sizes and modification times, without reading any data."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{path}:{count}:{digest}"


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, value) -> None:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(value, indent=2, default=str).encode())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, source = _resolve(spark, path)
    _, destination = _resolve(spark, new_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise FileExistsError(f"cannot rename {path} to {new_path}")


def unique_path(parent: str, prefix: str) -> str:
    return join(parent, f"{prefix}-{uuid.uuid4().hex}")


def create_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create an empty directory under ``parent`` that is deleted when the application exits."""
    path = unique_path(parent, "scratch")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary path under ``parent`` and delete anything left there on exit."""
    path = unique_path(parent, "scratch")
    try:
        yield path
    finally:
        remove_own_folder(spark, path)
