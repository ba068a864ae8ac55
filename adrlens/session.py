"""Where jobs keep intermediate tables and stream checkpoints.

Jobs write intermediate tables and checkpoints under the shared folder the
cluster names in ``spark.checkpoint.dir``, never a machine-local temporary
folder: an executor lost mid-job must find them again from another host.
Each run takes a fresh, uniquely named subfolder.
"""

from __future__ import annotations

import tempfile
from contextlib import contextmanager
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only when the session names none (a local test session) is one made
    in the local temporary area and set on the session.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all hosts of the cluster share")
        if root is None:
            root = tempfile.mkdtemp(prefix="adrlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run."""
    return f"{shared_root(spark)}/adrlens-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Used where a result feeds several later jobs: it is worked out once, and
    a lost executor costs a reread instead of a recomputation.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

#: State partitions of a stream that takes one small file at a time and keeps few keys. Each
#: partition writes files in every micro-batch, which takes longer than the work itself.
SMALL_STATE = 1


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a stream: one per task slot of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: object):
    """Hold a setting of the session for the duration of the block."""
    previous = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def stream_state_partitions(spark: SparkSession, partitions: int | None = None):
    """Run a stream's first start with ``partitions`` state partitions.

    A stateful stream fixes its number of state partitions (the shuffle
    partition setting) when it first runs and records it in its
    checkpoint. This holds the setting for the duration of the block and
    restores the session's value afterwards; use it around a finite
    (available-now) run.
    """
    with session_setting(spark, STATE_PARTITIONS_KEY, partitions or default_state_partitions(spark)):
        yield


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """Look up the files that a micro-batch takes in one task per core, not in one task per file.

    A stream reads this setting in every micro-batch, so hold it until the stream has ended.
    """
    with session_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism):
        yield
