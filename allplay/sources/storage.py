"""Filesystem helpers through Hadoop's FileSystem API (local, HDFS or object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def split_parent(path: str) -> tuple[str, str]:
    path = path.rstrip("/")
    i = path.rfind("/")
    return path[:i] or "/", path[i + 1:]


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in a folder; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def create_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file in one step; False, and nothing written, if it exists already.

    Readers see either no file or the whole text: it is written under another name and then renamed.
    """
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        return False
    draft = p.suffix(f".{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    return bool(fs.rename(draft, p))
