"""Whole binary files written and read through Spark's own file systems.

Executors may reach the shared folder only through Spark's readers and
writers, so files are written as rows: each row is one complete file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spark's text writer ends every row with a separator.  This one is an empty
#: Zstandard skippable frame (magic 0x184D2A50, length 0): readers of
#: Zstandard archives pass over it, other formats state their own length.
FILE_END = "P*M\x18\x00\x00\x00\x00"


def write_files(files: DataFrame, path: str, column: str = "content") -> None:
    """Write the binary ``column`` of every row as a file of its own under ``path``.

    A file holds the row's bytes and then FILE_END.
    """
    (
        files.select(F.col(column).cast("string").alias("value"))
        .write.option("maxRecordsPerFile", 1)
        .option("lineSep", FILE_END)
        .text(path)
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) of every file that ``write_files`` wrote under ``path``."""
    return spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("path", "content")
