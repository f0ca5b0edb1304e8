"""The sliding-hour leaderboard as first published, and as corrected by late fares.

Reads the pairs that the pairing job commits.  A window closes once a fare starts at or after its end,
plus a ``delay``, and its leaderboard is published by the micro-batch that closes it.
Fares that come later are late.  They are summed apart, and where they change a
leaderboard its new version is published as well, so readers can follow every correction.

Whether a fare is late depends on the pairs completed before it, not on the micro-batch it happens to
be in.  The pairing job writes pairs in order of completion; one that comes in a later micro-batch
than that order asks for is measured by what that micro-batch has seen.

Below ``out`` lie ``sums`` (revenue by micro-batch, late or not), ``first`` and ``corrections``
(a row for each published leaderboard) and ``marks``.  All are append-only, and a
micro-batch that runs again writes the same.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.pairing import pairs_layout
from slidewise.plans import fleet, taxi
from slidewise.session import ensure_utc
from slidewise.streaming import marks
from slidewise.streaming.pairing import FARES_SCHEMA, RIDES_SCHEMA, _struct_type
from slidewise.streaming.runtime import END_OF_INPUT, exists, is_marker, make_dirs, write_once
from slidewise.streaming.windows import MARK_SCHEMA, sums_of

SUMS_SCHEMA = "window_start timestamp, window_end timestamp, driver_id bigint, total decimal(22,2)"
BOARD_SCHEMA = "window_end timestamp, board array<struct<rnk:int,driver_id:bigint,total:decimal(22,2)>>"


def boards(revenue: DataFrame, n: int) -> DataFrame:
    """One row per window with its leaderboard, best driver first."""
    top = taxi.top_drivers(revenue.groupBy("window_end", "driver_id").agg(F.sum("total").cast("decimal(22,2)").alias("total")), n)
    return top.groupBy("window_end").agg(F.sort_array(F.collect_list(F.struct("rnk", "driver_id", "total"))).alias("board"))


def published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Leaderboards in ``name`` (``first`` or ``corrections``) with the micro-batch that wrote them."""
    path, schema = os.path.join(out, name), f"{BOARD_SCHEMA}, batch int"
    return spark.read.schema(schema).option("basePath", path).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def latest(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The version in force of every leaderboard, without corrections from micro-batch ``before`` on."""
    corrections = published(spark, out, "corrections")
    if before is not None:
        corrections = corrections.where(F.col("batch") < before)
    # A correction may come from the micro-batch that first published the leaderboard.
    versions = published(spark, out, "first").withColumn("batch", F.lit(-1)).unionByName(corrections)
    return versions.groupBy("window_end").agg(F.max_by("board", "batch").alias("board"))


def _publish(pairs: DataFrame, batch_id: int, out: str, delay: dt.timedelta, n: int) -> None:
    spark = pairs.sparkSession
    mark = marks.before(spark, os.path.join(out, "marks"), batch_id, MARK_SCHEMA)
    newest = max((t for t in (mark.newest, pairs.agg(F.max("fare.start_time")).first()[0]) if t is not None), default=None)
    if newest is None:
        closed = None
    else:
        closed = END_OF_INPUT if newest >= END_OF_INPUT else newest - delay
    fares = fleet.late_fares(pairs_layout(pairs.where(~is_marker("fare.start_time")), "ride_id"), int(delay.total_seconds()), mark.newest)
    sums = fares.groupBy("window_start", "window_end", "driver_id", "late").agg(F.sum("total_fare").cast("decimal(22,2)").alias("total"))
    path = os.path.join(out, "sums", f"batch={batch_id}")
    write_once(sums, path, "late")

    def revenue(late: bool, after: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
        return sums_of(spark, out, SUMS_SCHEMA, ["driver_id"], late, batch_id, after, until)

    if closed != mark.closed:
        write_once(boards(revenue(False, mark.closed, closed), n), os.path.join(out, "first", f"batch={batch_id}"))
    late = spark.read.schema(f"{SUMS_SCHEMA}, late boolean").parquet(path).where("late").select("window_end").distinct()
    since, until = late.agg(F.min("window_end"), F.max("window_end")).first()
    if since is not None:
        since -= dt.timedelta(microseconds=1)
        touched = revenue(False, since, until).unionByName(revenue(True, since, until)).join(late, "window_end", "left_semi")
        old = latest(spark, out, before=batch_id).withColumnRenamed("board", "old")
        changed = boards(touched, n).join(old, "window_end", "left").where(~F.col("board").eqNullSafe(F.col("old")))
        write_once(changed.select("window_end", "board"), os.path.join(out, "corrections", f"batch={batch_id}"))
    marks.write(spark, os.path.join(out, "marks"), batch_id, MARK_SCHEMA, newest, closed)


def start_revisions(spark: SparkSession, pairs_dir: str, out: str, checkpoint: str, delay: dt.timedelta = dt.timedelta(0),
                    n: int = taxi.LEADERBOARD_N, available_now: bool = True):
    """Start the query that publishes and corrects leaderboards of committed pairs."""
    ensure_utc(spark)
    schema = f"ride_id bigint, fare {_struct_type(spark, FARES_SCHEMA)}, ride {_struct_type(spark, RIDES_SCHEMA)}, batch int"
    pairs = spark.readStream.schema(schema).parquet(make_dirs(spark, pairs_dir))
    writer = pairs.writeStream.foreachBatch(lambda batch, batch_id: _publish(batch, batch_id, out, delay, n)).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def leaderboard_revisions(spark: SparkSession, out: str) -> DataFrame:
    """Every place of every leaderboard: who had it first, who has it now, and whether that differs."""
    first = published(spark, out, "first").select("window_end", F.col("board").alias("first"))
    both = first.join(latest(spark, out).withColumnRenamed("board", "final"), "window_end", "full")
    empty = F.array().cast("array<struct<rnk:int,driver_id:bigint,total:decimal(22,2)>>")
    places = both.select("window_end", F.posexplode(F.arrays_zip(
        F.coalesce("first", empty).alias("first"), F.coalesce("final", empty).alias("final"))).alias("place", "who"))
    side = lambda name: [F.col(f"who.{name}.driver_id").alias(f"{name}_driver_id"), F.col(f"who.{name}.total").alias(f"{name}_total")]
    return places.select("window_end", (F.col("place") + 1).alias("rnk"), *side("first"), *side("final"),
                         (~F.col("who.first").eqNullSafe(F.col("who.final"))).alias("revised"))


# Both versions of every leaderboard stated in SQL, over all pairs at once.
LEADERBOARD_REVISIONS_SQL = fleet.PLACED_FARES_SQL + f""",
revenue AS (
  SELECT we, driver_id, sum(fare) FILTER (NOT late) AS on_time, sum(fare) AS total FROM placed GROUP BY we, driver_id),
first AS (
  SELECT we, on_time AS total, min(driver_id) AS driver_id, row_number() OVER (PARTITION BY we ORDER BY on_time DESC) AS rnk
  FROM revenue WHERE on_time IS NOT NULL GROUP BY we, on_time QUALIFY rnk <= {taxi.LEADERBOARD_N}),
final AS (
  SELECT we, total, min(driver_id) AS driver_id, row_number() OVER (PARTITION BY we ORDER BY total DESC) AS rnk
  FROM revenue GROUP BY we, total QUALIFY rnk <= {taxi.LEADERBOARD_N})
SELECT make_timestamp(we) AS window_end, CAST(rnk AS INTEGER) AS rnk, first.driver_id AS first_driver_id,
       CAST(first.total AS DECIMAL(22,2)) AS first_total, final.driver_id AS final_driver_id,
       CAST(final.total AS DECIMAL(22,2)) AS final_total,
       first.driver_id IS DISTINCT FROM final.driver_id OR first.total IS DISTINCT FROM final.total AS revised
FROM first FULL JOIN final USING (we, rnk)
"""
