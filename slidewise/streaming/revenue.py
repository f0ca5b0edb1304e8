"""Sliding-hour revenue and the leaderboard on a stream of pairs.

Reads the pairs the pairing job commits (a file stream over its
``pairs/batch=<id>`` folders), keeps pairs whose fare and ride start times
are within the tolerance, and sums the fares per driver and sliding hour in
an append-only table (:mod:`slidewise.streaming.windows`).  A window's revenue and its
leaderboard are written once, when it closes: by default at the end of input, which the
marker pair signals, so no pair is lost for coming late; with a ``delay``, once
the newest fare starts so much later.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.plans import taxi
from slidewise.session import ensure_utc
from slidewise.streaming import windows
from slidewise.streaming.pairing import FARES_SCHEMA, RIDES_SCHEMA, _struct_type
from slidewise.streaming.runtime import is_marker, make_dirs, read_batches

REVENUE_SCHEMA = ("window_start timestamp, window_end timestamp, driver_id bigint, total decimal(22,2), "
                  "n_fares bigint")
TOP_SCHEMA = "window_end timestamp, rnk int, driver_id bigint, total decimal(22,2)"


def start_revenue(spark: SparkSession, pairs_dir: str, out: str, checkpoint: str,
                  tolerance_s: int = taxi.MATCH_TOLERANCE_S, delay: dt.timedelta | None = None,
                  n: int = taxi.LEADERBOARD_N, fare_schema: str = FARES_SCHEMA,
                  ride_schema: str = RIDES_SCHEMA, available_now: bool = True):
    """Start the revenue and leaderboard query over committed pairs."""
    ensure_utc(spark)
    make_dirs(spark, pairs_dir)
    schema = f"ride_id bigint, fare {_struct_type(spark, fare_schema)}, ride {_struct_type(spark, ride_schema)}, batch int"
    pairs = spark.readStream.schema(schema).parquet(pairs_dir)
    fares = pairs.where(taxi.start_gap() <= tolerance_s).select("fare.*")

    def results(read, after, until):
        revenue = read(after, until)
        return {"revenue": revenue, "top": taxi.top_drivers(revenue, n)}

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("start_time")).first()[0]
        sums = taxi.driver_revenue(batch.where(~is_marker("start_time")))
        windows.add(sums, newest, batch_id, out, REVENUE_SCHEMA, ["driver_id"], delay, results)

    writer = fares.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def revenue_results(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Revenue and leaderboard of all windows closed so far."""
    return {
        "revenue": read_batches(spark, os.path.join(out, "revenue"), REVENUE_SCHEMA),
        "top": read_batches(spark, os.path.join(out, "top"), TOP_SCHEMA),
    }


def current_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Revenue so far, of open and closed windows."""
    return windows.sums_of(spark, out, REVENUE_SCHEMA, ["driver_id"])


def late_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Revenue that came after its window had closed."""
    return windows.late_sums(spark, out, REVENUE_SCHEMA, ["driver_id"])
