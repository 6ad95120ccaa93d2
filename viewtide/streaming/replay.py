"""Replays of finite inputs that give the same result in any order of files.

A replay has all its input, so nothing needs to be decided batch by batch:
each micro-batch stores its rows under its id, and the result is computed once
from everything stored.  Copies of a record can lie in different batches; they
give equal rows, which count once when the store is read.  There is no
watermark, and no row is ever too late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from viewtide.sources.tables import file_status
from viewtide.streaming.runner import drain


def start_fence(present: DataFrame, root: str) -> DataFrame:
    """The files (column ``file``) that were there at the first start under ``root``.

    They are written down before anything is read, so a first run that breaks
    off anywhere and runs again still takes the same files as old.
    """
    spark, path = present.sparkSession, f"{root}/fence"
    if file_status(spark, f"{path}/_SUCCESS") is None:
        present.select("file").distinct().write.mode("overwrite").parquet(path)
    return spark.read.schema("file string").parquet(path)


def stored_rows(stream: DataFrame, root: str, rows: Callable[[DataFrame], DataFrame] = lambda batch: batch,
                fence: DataFrame | None = None) -> DataFrame:
    """Read ``stream`` to its end and return ``rows`` of all micro-batches so far, each once.

    A retried batch replaces its own rows; a rerun with the same ``root`` reads
    only new files.  With a ``fence`` (see ``start_fence``) the files in it give no rows;
    ``stream`` then has their paths in the column ``file``.
    """
    spark = stream.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        if fence is not None:
            batch = batch.join(fence, "file", "left_anti").drop("file")
        rows(batch).write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")

    drain(stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint"))
    if file_status(spark, f"{root}/rows") is None:  # no file at all
        return rows(spark.createDataFrame([], stream.schema).drop(*(["file"] if fence is not None else [])))
    return spark.read.parquet(f"{root}/rows").drop("batch_id").distinct()
