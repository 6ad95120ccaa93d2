"""Named Parquet tables under one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(table_path(data_dir, name))


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of ``path`` in whatever store holds it; None if there is nothing."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(target) if store.exists(target) else None


def _entries(spark: SparkSession, path: str) -> list:
    """Hadoop's status of a file or of what a folder holds; none if there is nothing."""
    status = file_status(spark, path)
    if status is None:
        return []
    return list(status.getPath().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(status.getPath()))


def file_versions(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of a file or of the files in a folder."""
    return sorted((e.getPath().getName(), e.getLen(), e.getModificationTime()) for e in _entries(spark, path))


def batch_folders(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the folders ``batch_id=N`` in ``path``; none if there is no such folder."""
    names = (entry.getPath().getName() for entry in _entries(spark, path))
    return [int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")]


def table_stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file filter that a file stream reads a named table from.

    A table may be one file or a folder of part files; the stream watches
    the folder that holds it and picks the table's files by name.
    """
    path = table_path(data_dir, name)
    status = file_status(spark, path)
    if status is not None and status.isDirectory():
        return path, "*.parquet"
    folder, _, file = path.rpartition("/")
    return folder or ".", file
