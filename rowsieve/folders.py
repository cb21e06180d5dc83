"""Path and directory helpers for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI (scheme and absolute path), as stored in the Spark catalog."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, path = get_fs_and_path(spark, location)
    fs.mkdirs(path)


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the name of each file or directory matching a glob pattern."""
    fs, path = get_fs_and_path(spark, pattern)
    return (status.getPath().getName() for status in fs.globStatus(path) or ())


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
