"""How far the micro-batches of a job have come, as one small row each.

A micro-batch starts from the mark of the one before and writes its own last.
One that runs again after a failure so starts from the same mark and writes the same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession

from slidewise.streaming.runtime import exists


def before(spark: SparkSession, path: str, batch_id: int, schema: str) -> Row:
    """The mark of the micro-batch before ``batch_id``; nulls for the first."""
    last = os.path.join(path, f"batch={batch_id - 1}")
    found = spark.read.schema(schema).parquet(last) if exists(spark, last) else empty(spark, schema)
    return found.first()


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([(None,) * len(spark.createDataFrame([], schema).columns)], schema)


def write(spark: SparkSession, path: str, batch_id: int, schema: str, *values) -> None:
    spark.createDataFrame([values], schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))
