"""Small helpers over the Hadoop file system that Spark already uses.

Nothing here deletes data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write job to ``path`` committed (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``; none if there is no such folder."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` in one step; fails if there is a ``target`` already."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(target).toUri(), sc._jsc.hadoopConfiguration())
    context.mkdir(path(target).getParent(), None, True)
    context.rename(path(source), path(target), sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 0))


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all; fails if it exists already."""
    draft = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, p = _fs_path(spark, draft)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move_new(spark, draft, path)
