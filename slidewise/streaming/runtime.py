"""Plumbing shared by the streaming jobs.

* **Sources** are file streams (Parquet) with a fixed schema.  Each job
  also reads a *control* folder of its own with the same schema, where
  :func:`end_of_input` drops marker rows whose event time lies far in the
  future.  A marker closes every open window and ends every wait: the
  flush at end of input.  Marker rows never reach an output.
* **Sinks** are ``foreachBatch`` writers that put each micro-batch into its
  own ``batch=<id>`` folder with overwrite, so a batch replayed after a
  failure replaces its earlier attempt: output is exactly once although
  ``foreachBatch`` itself is at least once.
* **Progress** lives in a checkpoint folder under the cluster's shared
  checkpoint folder; a restarted query resumes from it.

Folders are created and checked through the Hadoop file system of the
session, so the same code runs on local disks, HDFS or object stores.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Event time of end-of-input markers, after any real event.
END_OF_INPUT = dt.datetime(5000, 1, 1)


def is_marker(time_col: str) -> Column:
    """True on end-of-input marker rows (and anything stamped after them)."""
    return F.col(time_col) >= F.lit(END_OF_INPUT)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_dirs(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keyed state of queries started from now on lies in RocksDB, which does not take it from the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def file_stream(spark: SparkSession, path: str, schema: StructType | str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, oldest first."""
    make_dirs(spark, path)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def with_control(spark: SparkSession, data: DataFrame, control_dir: str) -> DataFrame:
    """``data`` together with the job's control stream of markers."""
    return data.unionByName(file_stream(spark, control_dir, data.schema))


def end_of_input(control_dir: str, marker: DataFrame) -> None:
    """Append end-of-input marker rows to the job's control folder.

    The writer commits by rename, and file streams skip the ``_temporary``
    folder, so the stream never sees a half-written marker file.
    """
    marker.coalesce(1).write.mode("append").parquet(control_dir)


def write_once(df: DataFrame, path: str, *partition_by: str) -> bool:
    """Write ``df`` to ``path`` unless a completed write is already there.

    Micro-batch results are deterministic, so a batch replayed after a
    failure would write the same rows; skipping the committed folder keeps
    its files unchanged, and a downstream file stream never reads a batch
    twice.  A write that failed before its commit marker is redone.
    """
    spark = df.sparkSession
    if exists(spark, os.path.join(path, "_SUCCESS")):
        return False
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return True


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Everything a batch writer put below ``path``, without the batch id."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(os.path.join(path, "batch=*"))
    return df.drop("batch") if "batch" in df.columns else df


def run_available(query) -> None:
    """Wait for a query started with ``trigger(availableNow=True)``."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
