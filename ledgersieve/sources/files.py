"""File system utilities for any Hadoop-compatible path."""

from __future__ import annotations

import re
import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

_APP_FOLDER_NAME = f"ledgersieve-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).toString()


def verbatim(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern."""
    fs, glob_path = _resolve_hadoop_path(
        spark.sparkContext, f"{verbatim(folder)}/{pattern}"
    )
    statuses = fs.globStatus(glob_path)
    if not statuses:
        return []
    # Join the paths in the JVM, since fetching them individually takes three Py4J calls each.
    jvm = spark.sparkContext._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("/./")
        .split("/./")
    )


def leaves(spark: SparkSession, path: str) -> list[str]:
    """Recursively list files and empty folders, or just the path itself if it is a file."""
    if is_file(spark, path):
        return [qualify_path(spark, path)]
    leaf_paths, pattern = set(), "*"
    while level := matching(spark, path, pattern):
        leaf_paths = leaf_paths.union(level).difference(
            entry.rpartition("/")[0] for entry in level
        )
        pattern += "/*"
    return sorted(leaf_paths)


def copy(spark: SparkSession, source: str, target: str) -> None:
    context = spark.sparkContext
    copy_args = (
        *_resolve_hadoop_path(context, source),
        *_resolve_hadoop_path(context, target),
    )
    file_util = getattr(context._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(*copy_args, False, context._jsc.hadoopConfiguration())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. The target path must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark.sparkContext, source)
    target_path = _resolve_hadoop_path(spark.sparkContext, target)[1]
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a single-line marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a single-line marker file, or None if it is missing or empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    if not fs.exists(hadoop_path) or fs.getFileStatus(hadoop_path).getLen() == 0:
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_application_folder(spark: SparkSession, parent: str) -> str:
    """Get or create this application's folder under ``parent``. It is deleted on exit."""
    return _create_application_folder(spark.sparkContext, parent)


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder, rejecting any path outside this process's application folder."""
    if f"/{_APP_FOLDER_NAME}/" not in folder:
        raise ValueError(f"{folder} is not a scratch folder of this application")
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
    fs.delete(hadoop_path, True)


@lru_cache(maxsize=None)
def _create_application_folder(context: SparkContext, parent: str) -> str:
    folder = f"{parent.rstrip('/')}/{_APP_FOLDER_NAME}"
    fs, hadoop_path = _resolve_hadoop_path(context, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _resolve_hadoop_path(context: SparkContext, path: str):
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path
