"""Every ride's fare with its corrections, kept up to date as fares arrive.

A fare that differs from the one before it opens a new version of the ride's fare; repeats
change nothing.  Each micro-batch appends its fares to a log and writes the versions of
its own rides anew, so fares that are read late find their place; the newest
micro-batch that names a ride decides (:func:`fare_history`).  Ride ids rise with time, so the
log's files of other times are skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidewise.session import ensure_utc
from slidewise.streaming.arrivals import FARES_SCHEMA
from slidewise.streaming.runtime import exists, file_stream, write_once

ORDER = ["ingest_time", "driver_id", "taxi_id", "start_time", "payment_type", "tip", "tolls", "total_fare"]
FARE = ["taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare"]
HISTORY_SCHEMA = ("ride_id bigint, version int, taxi_id bigint, driver_id bigint, start_time timestamp, payment_type string, "
                  "tip decimal(12,2), tolls decimal(12,2), total_fare decimal(12,2), change decimal(13,2), "
                  "valid_from timestamp, valid_to timestamp")

FARE_HISTORY_SQL = """
WITH rows AS (
  SELECT *, row_number() OVER w AS n, lag((taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare)) OVER w AS before
  FROM taxi_fares
  WINDOW w AS (PARTITION BY ride_id ORDER BY ingest_time NULLS FIRST, driver_id NULLS FIRST, taxi_id NULLS FIRST, start_time NULLS FIRST,
               payment_type NULLS FIRST, tip NULLS FIRST, tolls NULLS FIRST, total_fare NULLS FIRST)),
versions AS (
  SELECT * FROM rows WHERE n = 1 OR (taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare) IS DISTINCT FROM before)
SELECT ride_id, CAST(row_number() OVER v AS INTEGER) AS version, taxi_id, driver_id,
       make_timestamp(epoch_us(start_time)) AS start_time, payment_type, tip, tolls, total_fare,
       CAST(coalesce(total_fare, 0) - coalesce(lag(total_fare) OVER v, 0) AS DECIMAL(13,2)) AS change,
       make_timestamp(epoch_us(ingest_time)) AS valid_from, make_timestamp(epoch_us(lead(ingest_time) OVER v)) AS valid_to
FROM versions WINDOW v AS (PARTITION BY ride_id ORDER BY n)
"""


def fare_versions(fares: DataFrame) -> DataFrame:
    """The versions of each ride's fare, from all of its fares in any order."""
    arrived = Window.partitionBy("ride_id").orderBy(*ORDER)
    fare = F.struct(*FARE)
    opens = (F.row_number().over(arrived) == 1) | ~fare.eqNullSafe(F.lag(fare).over(arrived))
    versions = fares.withColumn("n", F.row_number().over(arrived)).withColumn("opens", opens).where("opens")
    by_version = Window.partitionBy("ride_id").orderBy("n")
    amount = F.coalesce("total_fare", F.lit(0))
    change = amount - F.coalesce(F.lag(amount).over(by_version), F.lit(0))
    return versions.select("ride_id", F.row_number().over(by_version).alias("version"), *FARE, change.cast("decimal(13,2)").alias("change"),
                           F.col("ingest_time").alias("valid_from"), F.lead("ingest_time").over(by_version).alias("valid_to"))


def start_history(spark: SparkSession, fares_dir: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start the query that keeps the history below ``out``."""
    ensure_utc(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        log = os.path.join(out, "fares")
        write_once(batch, os.path.join(log, f"batch={batch_id}"))
        known = spark.read.schema(f"{FARES_SCHEMA}, batch int").option("basePath", log).parquet(log).where(F.col("batch") <= batch_id)
        own = known.where(F.col("batch") == batch_id).select("ride_id")
        first, last = own.agg(F.min("ride_id"), F.max("ride_id")).first()
        if first is not None:
            near = known.where(F.col("ride_id").between(first, last)).drop("batch")
            write_once(fare_versions(near.join(own.distinct(), "ride_id", "left_semi")), os.path.join(out, "versions", f"batch={batch_id}"))

    fares = file_stream(spark, fares_dir, FARES_SCHEMA, max_files_per_trigger)
    writer = fares.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def fare_history(spark: SparkSession, out: str) -> DataFrame:
    """All versions of all fares read so far."""
    path = os.path.join(out, "versions")
    if not exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    written = spark.read.schema(f"{HISTORY_SCHEMA}, batch int").option("basePath", path).parquet(path)
    newest = written.groupBy("ride_id").agg(F.max("batch").alias("batch"))
    return written.join(newest, ["ride_id", "batch"], "left_semi").drop("batch")
