"""Fares and rides of two feeds in one order of arrival.

The feeds come at their own pace, and one may lag far behind.  A record is handed on
once both feeds have passed its arrival time, so records of both sides
follow each other as they arrived, whatever files and micro-batches they came in.

Each micro-batch appends its records to a log and hands on those between the
time passed before and the time passed now, in ``ordered/batch=<id>``.  Nothing in the log
is written twice.  A record that comes after its time was passed is handed on at once.

Every record carries ``clock``, the event time that the records before it had
reached, and ``turn``, its arrival time in microseconds.  Records of a ride that came at the same
time are told apart by the rest of the order when they are paired, so nothing is sorted here.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.events import start_rides
from slidewise.operators.pairing import SIDE
from slidewise.operators.watermarks import with_watermark_before
from slidewise.session import ensure_utc
from slidewise.streaming import marks
from slidewise.streaming.runtime import END_OF_INPUT, end_of_input, file_stream, is_marker, write_once

MARKER_KEY = -(2 ** 63)  # ride id of end-of-input marker records

FARES_SCHEMA = ("ride_id bigint, taxi_id bigint, driver_id bigint, start_time timestamp, "
                "payment_type string, tip decimal(12,2), tolls decimal(12,2), total_fare decimal(12,2), "
                "ingest_time timestamp")
RIDES_SCHEMA = ("ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, "
                "start_lon float, start_lat float, end_lon float, end_lat float, passenger_cnt smallint, "
                "taxi_id bigint, driver_id bigint, ingest_time timestamp")
MARK_SCHEMA = "fares timestamp, rides timestamp, newest timestamp"
EPOCH = dt.datetime(1970, 1, 1)


def struct_type(spark: SparkSession, schema: str) -> str:
    return spark.createDataFrame([], schema).schema.simpleString()


def ordered_schema(spark: SparkSession, fare_schema: str = FARES_SCHEMA, ride_schema: str = RIDES_SCHEMA) -> str:
    """Columns of ``ordered``: each record as it came, in ``fare`` or ``ride``."""
    return (f"ride_id bigint, side int, turn bigint, start_time timestamp, clock timestamp, fare {struct_type(spark, fare_schema)}, "
            f"ride {struct_type(spark, ride_schema)}, batch int")


def _tag(df: DataFrame, side: int, name: str, order: list[str]) -> DataFrame:
    keys = list(dict.fromkeys(["ride_id", "start_time", *[c for c in order if c != SIDE]]))
    return df.select(F.lit(side).alias(SIDE), *keys, F.struct(*df.columns).alias(name))


def feeds(spark: SparkSession, fares_dir: str, rides_dir: str, control_dir: str, fare_schema: str = FARES_SCHEMA,
          ride_schema: str = RIDES_SCHEMA, max_files_per_trigger: int | None = None, rides_filter=start_rides) -> tuple[DataFrame, DataFrame]:
    """The streams of fares and START rides, each with the markers of its control folder."""
    def feed(name: str, folder: str, schema: str) -> DataFrame:
        columns = spark.createDataFrame([], schema).columns  # without those that name the folders of a feed
        control = file_stream(spark, os.path.join(control_dir, name), schema)
        return file_stream(spark, folder, schema, max_files_per_trigger).select(*columns).unionByName(control.select(*columns))

    return feed("fares", fares_dir, fare_schema), rides_filter(feed("rides", rides_dir, ride_schema))


def flush(spark: SparkSession, control_dir: str, fare_schema: str = FARES_SCHEMA,
          ride_schema: str = RIDES_SCHEMA) -> None:
    """End of input: one marker fare and one marker START ride of the marker
    key, stamped far in the future; they pair with each other.  Records still
    waiting then count as unmatched, so call this once all input is paired."""
    for name, schema in (("fares", fare_schema), ("rides", ride_schema)):
        probe = spark.createDataFrame([], schema)
        cols = []
        for f in probe.schema.fields:
            if f.name in ("ride_id", "taxi_id", "driver_id"):
                cols.append(F.lit(MARKER_KEY).cast("bigint").alias(f.name))
            elif f.name in ("start_time", "ingest_time"):
                cols.append(F.lit(END_OF_INPUT).cast("timestamp").alias(f.name))
            elif f.name == "is_start":
                cols.append(F.lit(True).alias(f.name))
            elif f.name == "line_no":
                cols.append(F.lit(0).cast("bigint").alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        end_of_input(os.path.join(control_dir, name), spark.range(1).select(*cols))


def _latest(*times: dt.datetime | None) -> dt.datetime | None:
    return max((t for t in times if t is not None), default=None)


def _hand_on(batch: DataFrame, batch_id: int, out: str, order: list[str], exact_clock: bool) -> None:
    """Appends a micro-batch to the log and writes the records whose time both feeds have passed now."""
    spark, time, log = batch.sparkSession, order[0], os.path.join(out, "arrived")
    write_once(batch, os.path.join(log, f"batch={batch_id}"))
    known = spark.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in batch.schema)}, batch int").option(
        "basePath", log).parquet(log)
    seen = known.where(F.col("batch") == batch_id).agg(*[F.max(F.when(F.col(SIDE) == side, F.col(time))).alias(name)
                                                         for side, name in enumerate(("fares", "rides"))]).first()
    mark = marks.before(spark, os.path.join(out, "passed"), batch_id, MARK_SCHEMA)
    passed = [(mark.fares, mark.rides), (_latest(mark.fares, seen.fares), _latest(mark.rides, seen.rides))]
    since, now = (min(both) if None not in both else None for both in passed)
    ready = known.where(F.col("batch") <= batch_id)
    if now is None:
        ready = ready.limit(0)
    elif now < END_OF_INPUT:
        ready = ready.where(F.col(time) < F.lit(now))
    if since is not None:
        ready = ready.where((F.col("batch") == batch_id) | (F.col(time) >= F.lit(since)))
    reached = F.lit(mark.newest or EPOCH).cast("timestamp")
    if exact_clock:
        ready = with_watermark_before(ready, time, "start_time", "clock").withColumn("clock", F.greatest("clock", reached))
    else:
        ready = ready.withColumn("clock", reached)
    target = os.path.join(out, "ordered", f"batch={batch_id}")
    write_once(ready.select("ride_id", F.col(SIDE).alias("side"), F.unix_micros(time).alias("turn"), "start_time",
                            F.when(is_marker("start_time"), F.col("start_time")).otherwise(F.col("clock")).alias("clock"),
                            "fare", "ride"), target)
    newest = spark.read.schema("start_time timestamp").parquet(target).agg(F.max("start_time")).first()[0]
    marks.write(spark, os.path.join(out, "passed"), batch_id, MARK_SCHEMA, *passed[1], _latest(mark.newest, newest))


def start_ordering(spark: SparkSession, fares_dir: str, rides_dir: str, control_dir: str, out: str, checkpoint: str,
                   order: list[str], exact_clock: bool = False, fare_schema: str = FARES_SCHEMA,
                   ride_schema: str = RIDES_SCHEMA, max_files_per_trigger: int | None = None,
                   available_now: bool = True, rides_filter=start_rides):
    """Start the query that writes both feeds to ``out/ordered`` in order of arrival.

    ``order`` begins with the arrival time.  With ``exact_clock`` a record's clock is the
    greatest start time among all records that arrived before it, otherwise that of earlier micro-batches.
    """
    ensure_utc(spark)
    fares, rides = feeds(spark, fares_dir, rides_dir, control_dir, fare_schema, ride_schema, max_files_per_trigger, rides_filter)
    stream = _tag(fares, 0, "fare", order).unionByName(_tag(rides, 1, "ride", order), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        _hand_on(batch, batch_id, out, order, exact_clock)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
