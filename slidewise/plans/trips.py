"""One row for each ride, put together from its START, its END and its fare.

Raw files of both feeds are taken in as streams, in micro-batches of bounded size, and invalid lines are
quarantined (:mod:`slidewise.streaming.ingest`).  Of repeated and corrected lines the last one counts, by file name and
line, so neither repeats nor the order in which files arrive change a trip.  A trip is complete as
soon as its lines have been read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.plans.leaderboard import FARE_GLOB, RIDE_GLOB
from slidewise.sources.lines import stream_lines
from slidewise.streaming.ingest import RECORDS_SCHEMA, start_ingest
from slidewise.streaming.runtime import read_batches, run_available

PLACES = ["start_lon", "start_lat", "end_lon", "end_lat"]


def trips(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Trips from typed records that carry ``file_name`` and ``line_no``."""
    def last(record: str, *columns: str) -> Column:
        return F.max(F.when(F.col("kind") == record, F.struct("file_name", "line_no", *columns))).alias(record)

    known = rides.withColumn("kind", F.when(F.col("is_start"), "start").otherwise("end")).unionByName(
        fares.withColumn("kind", F.lit("fare")), allowMissingColumns=True)
    who, paid = ("driver_id", "taxi_id", "start_time"), ("payment_type", "tip", "tolls", "total_fare")
    found = known.groupBy("ride_id").agg(last("start", *who, "passenger_cnt", *PLACES), last("end", *who, "end_time", "passenger_cnt", *PLACES),
                                         last("fare", *who, *paid))

    def first(name: str, *records: str) -> Column:
        """``name`` of the first of ``records`` that exists, even where it is null there."""
        value = F.lit(None)
        for record in reversed(records):
            value = F.when(F.col(record).isNotNull(), F.col(record)[name]).otherwise(value)
        return value.alias(name)

    return found.select(
        "ride_id", *[F.col(record).isNotNull().alias(f"has_{record}") for record in ("start", "end", "fare")],
        *[first(name, "start", "end", "fare") for name in who], F.col("end.end_time").alias("end_time"),
        *[first(name, "start", "end") for name in (*PLACES, "passenger_cnt")], *[F.col("fare")[name].alias(name) for name in paid])


def run(spark: SparkSession, feed_root: str, out: str, checkpoint: str, archive: str | None = None,
        max_bytes_per_trigger: int = 1 << 30, deliveries: bool = False) -> DataFrame:
    """Takes in all files there now and returns the trips known so far; run it again for files that came since."""
    records = []
    for source, glob in (("ride", RIDE_GLOB), ("fare", FARE_GLOB)):
        lines = stream_lines(spark, feed_root, glob, deliveries, max_bytes_per_trigger, archive and os.path.join(archive, source))
        folder = os.path.join(out, source)
        run_available(start_ingest(spark, source, lines, folder, os.path.join(checkpoint, source)))
        records.append(read_batches(spark, os.path.join(folder, "records"), RECORDS_SCHEMA[source]))
    return trips(*records)
