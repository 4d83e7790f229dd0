"""Small file-system queries through the session's Hadoop configuration.

These touch metadata only (existence, listing, small marks); data always moves through
Spark readers and writers.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = _path(spark, location)
    return bool(fs.exists(path))


def list_children(spark: SparkSession, location: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    path, fs = _path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(path))


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder within one file system; raises when the move fails."""
    src, fs = _path(spark, source)
    dst, _ = _path(spark, destination)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {destination}")


def create_new(spark: SparkSession, location: str, text: str) -> bool:
    """Create a file with the given text, and the folders above it; False if there is one already."""
    path, fs = _path(spark, location)
    try:
        out = fs.create(path, False)
    except Py4JJavaError:
        if fs.exists(path):
            return False
        raise
    out.write(bytearray(text, "utf-8"))
    out.close()
    return True


def read_text(spark: SparkSession, location: str) -> str:
    """The text of a small file."""
    path, fs = _path(spark, location)
    stream = fs.open(path)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
