"""Small file-system queries through Hadoop's FileSystem, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none when it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def remove(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller made itself in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
