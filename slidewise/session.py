"""Session settings and shared folders.

Jobs run on any ``SparkSession``.  Two settings matter for results:

* ``spark.sql.session.timeZone`` must be UTC, since feed times are UTC wall
  times and windows are aligned to the UTC epoch.  :func:`ensure_utc` sets
  it; every job calls it first.
* ``spark.checkpoint.dir`` names the shared, fault-tolerant folder of the
  cluster.  Streaming checkpoints and intermediate tables live below it so
  that a lost executor never loses state.  :func:`shared_dir` reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "slidewise", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small partitions at run
    time and splits skewed join partitions; the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Open windows of a stream are kept on disk, not on the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is set."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: jobs keep state and intermediate "
            "tables in the cluster's shared checkpoint folder"
        )
    return root


def shared_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared checkpoint folder.

    With ``fresh`` a unique last component is added, so concurrent or
    repeated runs never share a folder.
    """
    path = os.path.join(checkpoint_root(spark), *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path
