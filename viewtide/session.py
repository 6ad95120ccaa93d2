"""Session settings and shared storage locations.

viewtide never picks a machine-local folder on a cluster: durable state
(streaming checkpoints, pane stores, iterative checkpoints, history tables)
lives under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private folder under
the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "viewtide", conf: dict | None = None) -> SparkSession:
    """A session with the settings viewtide's jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  A local-mode session without one gets a fresh folder
    under the system temp directory; a cluster session without one is an
    error, since executors could not share a local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="viewtide-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Folders of the innermost ``intermediate_tables`` block.
_INTERMEDIATE: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside the block when it ends.

    Store results before the end: DataFrames built inside can't be read afterwards.
    """
    written: list[str] = []
    outer = _INTERMEDIATE.set(written)
    try:
        yield
    finally:
        _INTERMEDIATE.reset(outer)
        for path in written:
            delete_folder(spark, path)


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint
    root and read it back.

    The result has no lineage to recompute after a lost executor, and plans
    that read it several times compute it once.  Unlike an eager
    ``checkpoint()`` of an uncached Dataset, the input is evaluated once.
    """
    path = run_folder(df.sparkSession, purpose)
    written = _INTERMEDIATE.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/viewtide/{purpose}/{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of a store that Spark reaches.  Only for folders that the caller wrote itself in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
