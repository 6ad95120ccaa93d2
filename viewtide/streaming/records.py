"""Streaming delivery of the tracking topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.session import run_folder
from viewtide.sources.records import REPLAY_FILES, SOURCE_FILE, record_table_stream
from viewtide.sources.tables import read_table
from viewtide.streaming.replay import start_fence, stored_rows


def replay_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   max_files_per_trigger: int | None = REPLAY_FILES, starting: str = "earliest") -> DataFrame:
    """Replay the record table as a stream; each record once.

    ``starting="latest"`` delivers only records of files added after the first
    start.  Rerunning with the same ``out_dir`` resumes after the last committed batch.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    root = out_dir or run_folder(spark, "tracking_stream")
    if starting == "earliest":
        return stored_rows(record_table_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger), root)
    present = read_table(spark, data_dir, "tracking_records").selectExpr(SOURCE_FILE)
    fence = start_fence(present, root)
    stream = record_table_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger, with_file=True)
    return stored_rows(stream, root, fence=fence)
