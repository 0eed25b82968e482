"""Where jobs put the datasets they write when the caller names no folder.

Jobs that must write (staged fixes, quarantines, stream sinks, merged
tables) take an output folder.  Report-style entry points that only have a
session create a fresh folder under the session's shared checkpoint
directory, ``spark.checkpoint.dir``, which a cluster points at storage every
executor can reach.  Only a local session without that setting gets a
private temporary folder, which is then registered as its checkpoint
directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripline-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run has used, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(new_run_folder(spark, "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def keep(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once to a new folder under the shared root, and read from there.

    A checkpoint keeps what Spark derived about its columns, and each round of
    a loop adds to that until planning takes longer than the work.  Stored rows
    start afresh, and are compressed.
    """
    path = new_run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
