"""Directory listings and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, excluding those Spark ignores, or ``[]`` for a missing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the data files that Spark discovers in a folder and its partitions."""
    return len(spark.read.load(folder, "binaryFile").inputFiles())


def get_file_signature(spark: SparkSession, path: str) -> dict[str, int] | None:
    """Return a file's size and modification time for change detection, or None for a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isDirectory():
        return None
    return {"bytes": status.getLen(), "modified": status.getModificationTime()}


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file by atomic rename, so an interrupted job cannot leave it partial."""
    folder, name = path.rsplit("/", 1)
    temp_path = join(folder, f"_{name}.{uuid4().hex}")
    write_json(spark, temp_path, content)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not publish {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = join(parent, f"scratch-{uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def commit_temp_folder(spark: SparkSession, temp_folder: str, path: str) -> None:
    """Make a temporary folder permanent by renaming it to a sibling path that must not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_folder)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"could not publish {path}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
