"""What each driver took per day, from raw feed files.

Files are read, parsed and validated as for the leaderboard
(:mod:`slidewise.plans.leaderboard`), and fares are paired with the starts of all rides.  The job writes the
typed and quarantined lines of both feeds, the ``statement``, and ``unmatched_fares``,
which no ride accounts for.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.events import start_events
from slidewise.operators.pairing import MATCHED, UNMATCHED, consume_once
from slidewise.plans import taxi
from slidewise.plans.leaderboard import ingest_files

CASH = "^ *[Cc][Ss][Hh] *$"


def driver_days(fares: DataFrame) -> DataFrame:
    """Sums per driver and UTC day of the fare's start, from fares with the ``status`` of their pairing."""
    def total(amount: str | Column, of: Column) -> Column:
        amount = F.col(amount) if isinstance(amount, str) else amount
        return F.coalesce(F.sum(F.when(of, amount)), F.lit(0)).cast("decimal(22,2)")

    matched, unmatched = F.col("status") == MATCHED, F.col("status") == UNMATCHED
    return fares.where(matched | unmatched).groupBy("driver_id", F.to_date("start_time").alias("day")).agg(
        F.count_if(matched).alias("n_fares"),
        total("total_fare", matched).alias("total"),
        total("total_fare", matched & F.col("payment_type").rlike(CASH)).alias("cash"),
        total("tip", matched).alias("tips"),
        total("tolls", matched).alias("tolls"),
        F.count_if(unmatched).alias("n_unmatched"),
        total("total_fare", unmatched).alias("unmatched_total"))


def run(spark: SparkSession, feed_root: str, out: str, deliveries: bool = False) -> dict[str, DataFrame]:
    """Runs the whole job; returns the ``statement`` and the ``unmatched_fares`` that it wrote."""
    (rides, _), (fares, _) = ingest_files(spark, feed_root, out, deliveries=deliveries)
    arrivals = start_events(rides).select("ride_id", "start_time", "file_name", "line_no")  # nothing else of a ride is needed
    walk = consume_once(fares, arrivals, "ride_id", taxi.FILE_ARRIVAL).where("side = 'fare'").select("status", "fare.*")
    walked = os.path.join(out, "fares_walked")
    walk.write.mode("overwrite").parquet(walked)
    walk = spark.read.parquet(walked)
    tables = {"statement": driver_days(walk), "unmatched_fares": walk.where(F.col("status") == UNMATCHED).drop("status")}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(out, name))
    return {name: spark.read.parquet(os.path.join(out, name)) for name in tables}
