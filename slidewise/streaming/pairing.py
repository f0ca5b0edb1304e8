"""Consume-once pairing of two streams with a waiting slot per ride.

Spark's stream-stream join keeps every row of both sides and emits every
matching combination; the consume-once walk instead keeps one waiting
record per ride, so repeated and corrected records pair one to one.

Two queries follow each other.  The first (:mod:`slidewise.streaming.arrivals`) brings both
feeds into one order of arrival.  The second walks each micro-batch as the batch job
does (:func:`slidewise.operators.pairing.walk_once`), with the waiting records of its rides in front.
What waits afterwards is kept in an append-only table, ``waiting``, that holds a row for every
slot a micro-batch filled or emptied.  Ride ids rise with time, so the files of other times are skipped.
A record comes to the end of its wait once the clock of the stream passes its start plus
the timeout.  Without a timeout all waits end with the input.

Results go to folders of their own, one for each outcome:

* ``pairs``: fares with their rides,
* ``unmatched_fares`` and ``unmatched_rides``: records whose wait ended, and records
  of pairs further apart than ``max_gap_s``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.pairing import EXPIRED, HOT_KEY_ROWS, HOT_KEY_SAMPLE, SIDE, UNMATCHED, walk_once
from slidewise.plans import taxi
from slidewise.session import ensure_utc
from slidewise.streaming import marks
from slidewise.streaming.arrivals import (
    FARES_SCHEMA,
    MARKER_KEY,
    RIDES_SCHEMA,
    flush,
    ordered_schema,
    start_ordering,
)
from slidewise.streaming.arrivals import struct_type as _struct_type
from slidewise.streaming.runtime import END_OF_INPUT, exists, make_dirs, read_batches, run_available, write_once

CLOCK_SCHEMA = "clock timestamp"


def write_outcomes(found: DataFrame, batch_id: int, out: str, max_gap_s: int | None = None) -> None:
    """Each outcome of a micro-batch to its own folder.  ``found`` has ``ride_id``, and ``fare`` and ``ride`` or one of both."""
    found = found.persist()  # records are joined once, not for each folder
    try:
        _write_folders(found, batch_id, out, max_gap_s)
    finally:
        found.unpersist()


def _write_folders(found: DataFrame, batch_id: int, out: str, max_gap_s: int | None) -> None:
    found = found.select("ride_id", "fare", "ride")
    paired = F.col("fare").isNotNull() & F.col("ride").isNotNull()
    if max_gap_s is not None:
        paired &= taxi.start_gap() <= max_gap_s
    paired = F.coalesce(paired, F.lit(False))
    write_once(found.where(paired), os.path.join(out, "pairs", f"batch={batch_id}"))
    for side in ("fare", "ride"):
        write_once(found.where(~paired & F.col(side).isNotNull()).select(f"{side}.*"), os.path.join(out, f"unmatched_{side}s", f"batch={batch_id}"))


def _held(batch: DataFrame, batch_id: int, out: str, since, clock, first: int, last: int) -> DataFrame:
    """Waiting records that this micro-batch may pair or replace, and those whose wait ends now."""
    spark, log = batch.sparkSession, os.path.join(out, "waiting")
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema if f.name in ("ride_id", "side", "start_time", "fare", "ride")]
    schema = f"{', '.join(columns)}, due timestamp, batch int"
    if not exists(spark, log):
        return spark.createDataFrame([], schema).drop("batch")
    known = spark.read.schema(schema).option("basePath", log).parquet(log).where(F.col("batch") < batch_id)
    ends = F.col("due") <= F.lit(clock)
    ending = known.where(ends if since is None else ends & (F.col("due") > F.lit(since))).agg(F.min("ride_id"), F.max("ride_id")).first()
    ids = [i for i in (first, last, *ending) if i is not None]
    slot = F.struct("side", "start_time", "fare", "ride", "due")
    slots = known.where(F.col("ride_id").between(min(ids), max(ids))).groupBy("ride_id").agg(F.max_by(slot, "batch").alias("slot"))
    own = batch.select("ride_id").distinct().withColumn("own", F.lit(True))
    return slots.select("ride_id", "slot.*").where("side IS NOT NULL").join(own, "ride_id", "left").where(F.col("own") | ends).drop("own")


def _extent(batch: DataFrame) -> Row:
    """The first and last ride of a micro-batch, its clock, and the most records of one ride in a sample, read in one go."""
    drawn = batch.select("ride_id", "clock", F.when(F.rand(11) < HOT_KEY_SAMPLE, F.col("ride_id")).alias("drawn"))
    rides = drawn.groupBy("drawn").agg(F.min("ride_id").alias("first"), F.max("ride_id").alias("last"), F.max("clock").alias("clock"),
                                       F.count("drawn").alias("n"))
    return rides.agg(F.min("first"), F.max("last"), F.max("clock"), F.coalesce(F.max("n"), F.lit(0))).first()


def _pair(batch: DataFrame, batch_id: int, out: str, timeout_s: int | None, max_gap_s: int | None, ties: Sequence[str] = ()) -> None:
    """Pairs a micro-batch and writes its outcomes and the slots it changed.  ``ties`` order records of the same ``turn``."""
    spark = batch.sparkSession
    since = marks.before(spark, os.path.join(out, "clocks"), batch_id, CLOCK_SCHEMA).clock
    first, last, clock, most = _extent(batch)
    clock = max((t for t in (since, clock) if t is not None), default=None)
    if first is not None:
        held = _held(batch, batch_id, out, since, clock, first, last)
        # A waiting record came before all records of this micro-batch.
        rows = batch.unionByName(held.drop("due").withColumns({"turn": F.lit(0).cast("bigint"), "batch": F.lit(-1), "clock": F.lit(None).cast("timestamp")}))
        both = rows.select(F.col("ride_id").alias("_key"), F.col("side").alias(SIDE), "fare", "ride",
                           *[F.col(c).alias(f"_o_{c}") for c in ("batch", "turn", "start_time", "clock")],
                           *[F.coalesce(f"fare.{c}", f"ride.{c}").alias(f"_o_{c}") for c in ties if c not in (SIDE, "start_time")])
        # Where no ride has many records, they need not be read again to find it.
        hot_key_rows = HOT_KEY_ROWS if most >= HOT_KEY_ROWS * HOT_KEY_SAMPLE else None
        walk = walk_once(both, ["batch", "turn", *ties], timeout_s, "start_time", "clock", hot_key_rows)
        opens = F.coalesce("opens_pair", F.lit(False))
        start = F.coalesce("fare.start_time", "ride.start_time")
        due = F.lit(END_OF_INPUT).cast("timestamp") if timeout_s is None else start + F.expr(f"INTERVAL {int(timeout_s)} SECONDS")
        waits = (F.col("status") == UNMATCHED) & F.coalesce(due > F.lit(clock), F.lit(True))
        found = walk.where(opens | F.col("status").isin(UNMATCHED, EXPIRED)).select(
            F.col("_key").alias("ride_id"), F.when(waits, due).alias("due"), waits.alias("waits"),
            *[F.when(opens, F.coalesce(side, f"next_{side}")).otherwise(F.col(side)).alias(side) for side in ("fare", "ride")]).persist()
        try:
            _write_folders(found.where("NOT waits"), batch_id, out, max_gap_s)
            waiting = found.where("waits").select("ride_id", F.when(F.col("fare").isNotNull(), 0).otherwise(1).alias("side"),
                                                  start.alias("start_time"), "fare", "ride", "due")
            emptied = held.select("ride_id").join(waiting.select("ride_id"), "ride_id", "left_anti")
            write_once(waiting.unionByName(emptied, allowMissingColumns=True), os.path.join(out, "waiting", f"batch={batch_id}"))
        finally:
            found.unpersist()
    marks.write(spark, os.path.join(out, "clocks"), batch_id, CLOCK_SCHEMA, clock)


def start_pairing(spark: SparkSession, out: str, checkpoint: str, order: list[str], timeout_s: int | None = None, max_gap_s: int | None = None,
                  fare_schema: str = FARES_SCHEMA, ride_schema: str = RIDES_SCHEMA, available_now: bool = True):
    """Start the query that pairs the records of ``out/ordered``; results go below ``out``.

    ``order`` is that of arrival, as for :func:`slidewise.streaming.arrivals.start_ordering`.
    ``timeout_s`` ends the wait of a record; ``max_gap_s`` parts pairs whose
    fare and ride start further apart.
    """
    ensure_utc(spark)
    records = spark.readStream.schema(ordered_schema(spark, fare_schema, ride_schema)).parquet(make_dirs(spark, os.path.join(out, "ordered")))

    def write(batch: DataFrame, batch_id: int) -> None:
        _pair(batch, batch_id, out, timeout_s, max_gap_s, order[1:])

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def pair_results(spark: SparkSession, out: str, fare_schema: str = FARES_SCHEMA,
                 ride_schema: str = RIDES_SCHEMA) -> dict[str, DataFrame]:
    """``pairs``, ``unmatched_fares`` and ``unmatched_rides`` written so far."""
    pair_schema = f"ride_id bigint, fare {_struct_type(spark, fare_schema)}, ride {_struct_type(spark, ride_schema)}"
    schemas = {"pairs": pair_schema, "unmatched_fares": fare_schema, "unmatched_rides": ride_schema}
    return {name: read_batches(spark, os.path.join(out, name), schema).where(F.col("ride_id") != MARKER_KEY) for name, schema in schemas.items()}


def pair_available(spark: SparkSession, fares_dir: str, rides_dir: str, control_dir: str, out: str, checkpoint: str, order: list[str],
                   timeout_s: int | None = None, max_gap_s: int | None = None, fare_schema: str = FARES_SCHEMA,
                   ride_schema: str = RIDES_SCHEMA, max_files_per_trigger: int | None = None) -> None:
    """Order and pair all input there now."""
    schemas = dict(fare_schema=fare_schema, ride_schema=ride_schema)
    run_available(start_ordering(spark, fares_dir, rides_dir, control_dir, out, os.path.join(checkpoint, "ordering"), order,
                                 exact_clock=timeout_s is not None, max_files_per_trigger=max_files_per_trigger, **schemas))
    run_available(start_pairing(spark, out, os.path.join(checkpoint, "pairing"), order, timeout_s, max_gap_s, **schemas))


def run_to_end(spark: SparkSession, control_dir: str, **kwargs) -> None:
    """Pair all input there now, then end the wait of all records."""
    pair_available(spark, control_dir=control_dir, **kwargs)
    flush(spark, control_dir, kwargs.get("fare_schema", FARES_SCHEMA), kwargs.get("ride_schema", RIDES_SCHEMA))
    pair_available(spark, control_dir=control_dir, **kwargs)
