"""File-system operations through the session's Hadoop file system.

They work on any store the cluster reads (HDFS, object stores, local disk),
and only touch metadata: existence checks, listings, renames and removal of
folders a job made itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def count_entries(spark: SparkSession, folder: str) -> int:
    """The number of files and folders in a folder; 0 when it does not exist."""
    fs, p = _fs_and_path(spark, folder)
    return len(fs.listStatus(p)) if fs.exists(p) else 0


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """(name, bytes, time of the last change) of the files in a folder; empty when it does not exist."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    found = [status for status in fs.listStatus(p) if status.isFile()]
    return [(status.getPath().getName(), status.getLen(), status.getModificationTime()) for status in found]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Bytes of all files under a folder; 0 when it does not exist."""
    fs, p = _fs_and_path(spark, folder)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs_and_path(spark, src)
    _, q = _fs_and_path(spark, dst)
    return bool(fs.rename(p, q))


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, p = _fs_and_path(spark, folder)
    fs.mkdirs(p)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it; used for markers and manifests."""
    write_file(spark, path, text.encode("utf-8"))


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, replacing it."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a scratch folder that the calling job created in the same run."""
    fs, p = _fs_and_path(spark, folder)
    if fs.exists(p):
        fs.delete(p, True)
