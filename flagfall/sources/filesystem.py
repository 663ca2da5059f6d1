"""Helpers for listing, renaming and small text file I/O on any file system Spark is configured for.

Spark has no public API for these operations, so this is the only module that calls Hadoop directly.
"""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers don't interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map a folder's file names to their sizes in bytes, skipping the hidden files that Spark's readers ignore."""
    fs, glob_path = _get_fs_and_path(spark, f"{literal_path(folder)}/[^_.]*")
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.globStatus(glob_path) or []
    }


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a folder that Spark has finished writing."""
    if exists(spark, f"{path}/_SUCCESS"):
        return True
    names = list_names(spark, path)
    return bool(names) and "_temporary" not in names


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder, or 0 if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``OSError`` if the target exists or the rename fails."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, f"{folder}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
