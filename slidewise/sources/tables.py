"""Reading the feed tables.

Tables are Parquet.  Reads name their columns so that only those reach the
scan (``ReadSchema``), and timestamps come back as ``TIMESTAMP`` in UTC.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slidewise.session import ensure_utc


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin when the scan yields fewer partitions than
    the cluster has cores.

    A small table stored as one row group scans as a single task, which
    would then parse or tokenize every line alone.  Large inputs come as
    many file splits and are left as they are, so no shuffle is added where
    the scan is already parallel.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Table ``name`` of ``folder``, optionally only some columns."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def feed_lines(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Raw lines of the ``ride`` or ``fare`` feed as landed in a table."""
    name = {"ride": "ride_lines", "fare": "fare_lines"}[source]
    return spread(read_table(spark, folder, name, ["file_name", "line_no", "line"]))
