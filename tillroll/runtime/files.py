"""Lightweight metadata operations on any Hadoop-compatible file system (local, HDFS, object store)."""

import json
import re
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    (first_fs, first_path), (second_fs, second_path) = _get_fs_and_path(
        spark, first
    ), _get_fs_and_path(spark, second)
    return first_fs.makeQualified(first_path).equals(
        second_fs.makeQualified(second_path)
    )


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert the path to a fully qualified URI that resolves to the same location in every process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def require_path(spark: SparkSession, path: str, input_name: str) -> None:
    """Raise ``FileNotFoundError`` with the input name and expected location if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot read {input_name}: there is nothing at {path}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_entries(spark: SparkSession, directory: str, pattern: str = "*") -> int:
    """Count the direct children of an existing directory that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return len(
        fs.listStatus(hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))
    )


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the file system root."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_hidden_entries(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the relative paths that Spark readers skip by name, excluding empty and checksum files."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    root = fs.makeQualified(hadoop_path).toString()
    parent_glob, hidden_paths = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", root), []

    def glob_children(pattern: str) -> Any:
        return (
            fs.globStatus(_get_fs_and_path(spark, join(parent_glob, pattern))[1]) or []
        )

    while is_folder(spark, directory) and len(glob_children("*")):
        for entry in glob_children("{[_.]*,*._COPYING_}"):
            name = entry.getPath().getName()
            if (entry.isDirectory() or entry.getLen()) and not re.fullmatch(
                r"_.*=.*|\..*\.crc", name
            ):
                hidden_paths.append(entry.getPath().toString().removeprefix(f"{root}/"))
        parent_glob = join(parent_glob, "*")
    return hidden_paths


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, join(hadoop_path.getParent().toString(), unique_name(".draft"))
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} has already been written")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class Journal:
    """A directory of sequentially numbered JSON commits, where the latest commit defines the current state.

    Jobs write their data first and commit last, so partial output from an interrupted job is never
    referenced. Appending fails if another writer has committed since the log was opened.
    """

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._spark = spark
        self._folder = directory
        # Versions are contiguous, so exponential search finds the latest in a few probes, even for a long stream.
        upper_bound = 1
        while exists(spark, self._path(upper_bound)):
            upper_bound *= 2
        self._count = bisect_left(
            range(1, upper_bound), True, key=lambda n: not exists(spark, self._path(n))
        )

    def latest(self) -> Any:
        """Return the latest commit, or None if the log is empty."""
        return (
            json.loads(read_text(self._spark, self._path(self._count)))
            if self._count
            else None
        )

    def append(self, commit: Any) -> None:
        """Write ``commit`` as the next version in the log."""
        write_text(
            self._spark, self._path(self._count + 1), json.dumps(commit, indent=1)
        )
        self._count += 1

    def _path(self, version: int) -> str:
        return join(self._folder, f"{version:08d}.json")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
