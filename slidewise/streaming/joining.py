"""Fares joined with ride starts as both arrive, within a range of time.

This is Spark's stream-stream outer join: every fare is joined with every START event
of its ride that starts at most ``gap_s`` earlier or later, and records without a partner come
out once both feeds have moved on.  So state is bounded by the range and the ``delay``, and it
suits feeds whose rides occur once.  Where records repeat, :mod:`slidewise.streaming.pairing`
pairs them one to one.

A record that is later than the ``delay`` behind the slower feed takes no part.  Spark counts these
records in the progress of the query (:func:`dropped`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slidewise.plans import taxi
from slidewise.session import ensure_utc
from slidewise.streaming.arrivals import FARES_SCHEMA, RIDES_SCHEMA, feeds
from slidewise.streaming.pairing import write_outcomes
from slidewise.streaming.runtime import keep_state_on_disk


def start_join(spark: SparkSession, fares_dir: str, rides_dir: str, control_dir: str, out: str, checkpoint: str,
               gap_s: int = taxi.MATCH_TOLERANCE_S, delay: str = "2 days", fare_schema: str = FARES_SCHEMA,
               ride_schema: str = RIDES_SCHEMA, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the join; results are read with :func:`slidewise.streaming.pairing.pair_results`, and
    :func:`slidewise.streaming.arrivals.flush` ends the input."""
    ensure_utc(spark)
    keep_state_on_disk(spark)
    fares, rides = feeds(spark, fares_dir, rides_dir, control_dir, fare_schema, ride_schema, max_files_per_trigger)
    fares = fares.select(F.col("ride_id").alias("fare_of"), F.col("start_time").alias("fare_time"), F.struct("*").alias("fare"))
    rides = rides.select(F.col("ride_id").alias("ride_of"), F.col("start_time").alias("ride_time"), F.struct("*").alias("ride"))
    gap = F.expr(f"INTERVAL {int(gap_s)} SECONDS")
    near = (F.col("fare_time") >= F.col("ride_time") - gap) & (F.col("fare_time") <= F.col("ride_time") + gap)
    joined = fares.withWatermark("fare_time", delay).join(
        rides.withWatermark("ride_time", delay), (F.col("fare_of") == F.col("ride_of")) & near, "full_outer")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_outcomes(batch, batch_id, out)

    found = joined.select(F.coalesce("fare_of", "ride_of").alias("ride_id"), "fare", "ride")
    writer = found.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def dropped(query: StreamingQuery) -> int:
    """Records that came too late for the join, in the latest progress reports of ``query``."""
    return sum(state.numRowsDroppedByWatermark for progress in query.recentProgress for state in progress.stateOperators)
