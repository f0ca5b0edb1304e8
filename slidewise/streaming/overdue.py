"""Alerts for rides that have started but not ended in time.

An alert is raised while the stream runs, by the micro-batch that brings an event newer than
the time the ride is due.  An END may still arrive that ended the ride in time; then the alert is
withdrawn.  So the output is a log of changes, numbered in their order, and the last change of a
ride says what holds (:func:`alerts`).

The start of a ride is its START event that arrived first, and its end the earliest end
that any END event names.  Each micro-batch appends both, for its own rides, to a table below
the checkpoint.  Whether an alert was in force before follows from earlier rows, so nothing else
is kept.  Ride ids rise with time, so the table's files of other times are skipped.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.events import ride_event_time
from slidewise.session import ensure_utc
from slidewise.streaming import marks
from slidewise.streaming.arrivals import MARKER_KEY, RIDES_SCHEMA
from slidewise.streaming.runtime import (
    END_OF_INPUT,
    end_of_input,
    file_stream,
    is_marker,
    read_batches,
    with_control,
    write_once,
)

MOST_SECONDS = 2 * 3600
COLUMNS = "ride_id bigint, driver_id bigint, taxi_id bigint, start_time timestamp, due_time timestamp, end_time timestamp"
CHANGES_SCHEMA = f"{COLUMNS}, change int, overdue boolean"
RIDES_SEEN_SCHEMA = ("ride_id bigint, start struct<ingest_time:timestamp,driver_id:bigint,taxi_id:bigint,start_time:timestamp>, "
                     "end_time timestamp, batch int")
CLOCK_SCHEMA = "clock timestamp"

OVERDUE_RIDES_SQL = """
WITH starts AS (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time, driver_id, taxi_id, start_time) AS nth
    FROM taxi_rides WHERE is_start
), ends AS (
    SELECT ride_id, min(end_time) AS end_time FROM taxi_rides WHERE NOT is_start GROUP BY ride_id
)
SELECT ride_id, driver_id, taxi_id, make_timestamp(epoch_us(start_time)) AS start_time,
       make_timestamp(epoch_us(start_time + INTERVAL 2 HOURS)) AS due_time, make_timestamp(epoch_us(ends.end_time)) AS end_time
FROM starts LEFT JOIN ends USING (ride_id)
WHERE nth = 1 AND (ends.end_time IS NULL OR ends.end_time > start_time + INTERVAL 2 HOURS)
"""


def _watch(events: DataFrame, batch_id: int, out: str, seen: str, clocks: str, most: dt.timedelta) -> None:
    """Adds a micro-batch to the rides ``seen`` and writes the alerts that it raises, changes or withdraws."""
    spark = events.sparkSession
    since = marks.before(spark, clocks, batch_id, CLOCK_SCHEMA).clock
    start = F.when(F.col("is_start"), F.struct("ingest_time", "driver_id", "taxi_id", "start_time"))
    times = events.withColumn("event_time", ride_event_time())
    rides = times.where(~is_marker("event_time") | F.col("event_time").isNull()).groupBy("ride_id").agg(
        F.min(start).alias("start"), F.min(F.when(~F.col("is_start"), F.col("end_time"))).alias("end_time"))
    write_once(rides, os.path.join(seen, f"batch={batch_id}"))
    newest = times.agg(F.max("event_time")).first()[0]
    clock = max((t for t in (since, newest) if t is not None), default=None)

    known = spark.read.schema(RIDES_SEEN_SCHEMA).option("basePath", seen).parquet(seen).where(F.col("batch") <= batch_id)
    new = F.col("batch") == batch_id
    falls_due = F.col("start.start_time") <= F.lit(clock) - F.lit(most)
    if since is not None:
        falls_due &= F.col("start.start_time") > F.lit(since) - F.lit(most)
    affected = known.where(new | falls_due).select("ride_id")
    first, last = affected.agg(F.min("ride_id"), F.max("ride_id")).first()
    if first is not None:
        now = known.where(F.col("ride_id").between(first, last)).join(affected.distinct(), "ride_id", "left_semi").groupBy("ride_id").agg(
            F.min("start").alias("start"), F.min("end_time").alias("end_time"),
            F.min(F.when(~new, F.col("start"))).alias("old_start"), F.min(F.when(~new, F.col("end_time"))).alias("old_end"))

        def overdue(start: str, end: str, clock: dt.datetime | None) -> Column:
            due = F.col(f"{start}.start_time") + F.lit(most)
            return F.coalesce((due <= F.lit(clock).cast("timestamp")) & (F.col(end).isNull() | (F.col(end) > due)), F.lit(False))

        states = now.select("*", overdue("start", "end_time", clock).alias("overdue"), overdue("old_start", "old_end", since).alias("was"))
        same = F.col("start").eqNullSafe(F.col("old_start")) & F.col("end_time").eqNullSafe(F.col("old_end"))
        changes = states.where((F.col("overdue") != F.col("was")) | (F.col("overdue") & ~same)).select(
            "ride_id", "start.driver_id", "start.taxi_id", "start.start_time", (F.col("start.start_time") + F.lit(most)).alias("due_time"),
            "end_time", F.lit(batch_id).alias("change"), "overdue")
        write_once(changes, os.path.join(out, f"batch={batch_id}"))
    marks.write(spark, clocks, batch_id, CLOCK_SCHEMA, clock)


def start_watch(spark: SparkSession, rides_dir: str, control_dir: str, out: str, checkpoint: str, most_seconds: int = MOST_SECONDS,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the query that writes changes of alerts to ``out``."""
    ensure_utc(spark)
    rides = with_control(spark, file_stream(spark, rides_dir, RIDES_SCHEMA, max_files_per_trigger), control_dir)
    seen, clocks = (os.path.join(checkpoint, name) for name in ("rides_seen", "clocks"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _watch(batch, batch_id, out, seen, clocks, dt.timedelta(seconds=most_seconds))

    writer = rides.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def flush(spark: SparkSession, control_dir: str) -> None:
    """End of input: an event later than any other makes all rides due."""
    rides = spark.createDataFrame([], RIDES_SCHEMA).schema
    known = {"ride_id": F.lit(MARKER_KEY), "is_start": F.lit(True), "start_time": F.lit(END_OF_INPUT)}
    end_of_input(control_dir, spark.range(1).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in rides]))


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold now, one for each ride that is overdue."""
    changes = read_batches(spark, out, CHANGES_SCHEMA)
    last = changes.groupBy("ride_id").agg(F.max_by(F.struct(*changes.columns), "change").alias("last")).select("last.*")
    return last.where("overdue").drop("change", "overdue")
