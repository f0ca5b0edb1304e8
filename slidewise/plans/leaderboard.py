"""The whole taxi job from raw feed files to the leaderboard.

Steps, each a table in ``out`` so that later steps read a written result
instead of recomputing (and re-reading gzip) after a lost executor:

1. read the gzipped ride and fare files (one task per file, lines numbered);
2. parse and validate both feeds: ``rides/parsed`` and ``fares/parsed`` hold
   typed rows, and apart from them the invalid lines with their reason;
3. pair valid fares with valid START rides whose id is not a multiple of
   1000 by the consume-once walk, in feed order (start time, fares first,
   then file and line): ``outcomes``, a row for each pair and each record left waiting;
4. write the records left waiting as the side outputs ``unmatched/side=...``;
5. sum matched fares per driver over sliding hours, rank the top 3 distinct
   totals per window: ``leaderboard``, and its printed lines: ``report``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.events import drop_key_multiples, start_events
from slidewise.operators.pairing import consume_once, pairs_and_unmatched
from slidewise.plans import reports, taxi
from slidewise.session import ensure_utc
from slidewise.sources.lines import read_lines, write_lines
from slidewise.sources.tables import spread

RIDE_GLOB, FARE_GLOB = "rides*.gz", "fares*.gz"


def ingest_files(spark: SparkSession, feed_root: str, out: str, ride_glob: str = RIDE_GLOB, fare_glob: str = FARE_GLOB,
                 deliveries: bool = False) -> tuple[tuple[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """Steps 1 and 2: for rides and for fares, the typed records and the quarantine.  For ``deliveries`` see
    :func:`slidewise.sources.lines.read_lines`."""
    from slidewise.jobs import ingest_feed
    ensure_utc(spark)
    return tuple(ingest_feed(spark, spread(read_lines(spark, feed_root, glob, deliveries)), source, os.path.join(out, f"{source}s"))
                 for source, glob in (("ride", ride_glob), ("fare", fare_glob)))


def feed_walk(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Step 3: the consume-once walk in feed order."""
    starts = drop_key_multiples(start_events(rides), "ride_id")
    return consume_once(fares, starts, "ride_id", taxi.FILE_ARRIVAL)


def unmatched_records(found: DataFrame) -> DataFrame:
    """Step 4: one row per ``fare`` and ``ride`` in ``found``, with its file position."""
    columns = ["file_name", "line_no", "ride_id", "driver_id", "start_time"]
    record = lambda side: F.struct(F.lit(side).alias("side"), *[F.col(side)[c].alias(c) for c in columns])
    return found.select(F.inline(F.array(record("fare"), record("ride")))).where("file_name IS NOT NULL")


def run(spark: SparkSession, feed_root: str, out: str, ride_glob: str = RIDE_GLOB,
        fare_glob: str = FARE_GLOB, tolerance_s: int | None = None, deliveries: bool = False) -> dict[str, DataFrame]:
    """Run the whole job; returns the written tables by name.

    With ``tolerance_s``, a pair whose start times are farther apart counts
    as unmatched on both sides and adds no revenue, as a time-bounded
    stream join decides.
    """
    (rides, bad_rides), (fares, bad_fares) = ingest_files(spark, feed_root, out, ride_glob, fare_glob, deliveries)
    outcomes_path = os.path.join(out, "outcomes")
    pairs_and_unmatched(feed_walk(rides, fares)).write.mode("overwrite").parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)

    paired = F.col("fare").isNotNull() & F.col("ride").isNotNull()
    if tolerance_s is not None:
        paired &= F.coalesce(taxi.start_gap() <= tolerance_s, F.lit(False))
    unmatched_path = os.path.join(out, "unmatched")
    unmatched_records(outcomes.where(~paired)).write.mode("overwrite").partitionBy("side").parquet(unmatched_path)
    matched = outcomes.where(paired).select("fare.*")

    board_path = os.path.join(out, "leaderboard")
    taxi.top_drivers(taxi.driver_revenue(matched)).write.mode("overwrite").parquet(board_path)
    board = spark.read.parquet(board_path)
    report_path = os.path.join(out, "report")
    reports.leaderboard_report(board).write.mode("overwrite").parquet(os.path.join(report_path, "rows"))
    write_lines(spark.read.parquet(os.path.join(report_path, "rows")), os.path.join(report_path, "text"),
                partition_by=["rnk"])
    return {
        "leaderboard": board.select("window_end", "rnk", "driver_id", "total"),
        "unmatched": spark.read.parquet(unmatched_path).select(
            "side", "file_name", "line_no", "ride_id", "driver_id", "start_time"),
        "ride_quarantine": bad_rides,
        "fare_quarantine": bad_fares,
    }
