"""Per-record watermarks over an arrival order.

The watermark seen by a record is the greatest event time among records
that arrived strictly before it.  That is a prefix maximum over the whole
arrival order, which a plain ``Window.orderBy`` would compute in a single
task.  Here it is computed on a hierarchy of time levels, so that no group
is larger than the time resolution allows, however the rows are skewed:

1. rows collapse to distinct arrival instants (a partial aggregate, so an
   instant holding a third of all rows is combined map-side), since rows
   arriving at the same instant see the same watermark;
2. the running maximum over earlier instants is split into three parts:
   earlier instants of the same second (at most 10^6 per group at
   microsecond resolution), earlier seconds of the same minute (at most
   60), and earlier minutes (one row per minute of the time span, the only
   ungrouped window, bounded by the span and not by the data);
3. the instant table is joined back to the rows by arrival instant; the
   per-second and per-minute tables are small and adaptive execution
   broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidewise.operators.windows import assign_windows, duration_us

_SECOND_US = 1_000_000
_MINUTE_US = 60_000_000


def instant_watermarks(df: DataFrame, arrival_col: str, time_col: str) -> DataFrame:
    """One row per distinct arrival instant ``_arr_us`` (epoch microseconds)
    with ``_wm``: the greatest ``time_col`` of strictly earlier arrivals."""
    instants = df.groupBy(F.unix_micros(F.col(arrival_col)).alias("_arr_us")).agg(
        F.max(time_col).alias("_m"))
    instants = instants.select(
        "_arr_us", "_m",
        F.floor(F.col("_arr_us") / _SECOND_US).cast("bigint").alias("_sec"),
        F.floor(F.col("_arr_us") / _MINUTE_US).cast("bigint").alias("_min"),
    )
    before = Window.unboundedPreceding, -1
    per_second = instants.groupBy("_sec", "_min").agg(F.max("_m").alias("_ms"))
    per_minute = per_second.groupBy("_min").agg(F.max("_ms").alias("_mm"))
    minutes = per_minute.select(
        "_min", F.max("_mm").over(Window.orderBy("_min").rowsBetween(*before)).alias("_before_min"))
    seconds = per_second.select(
        "_sec",
        F.max("_ms").over(Window.partitionBy("_min").orderBy("_sec").rowsBetween(*before)).alias("_before_sec"))
    within = Window.partitionBy("_sec").orderBy("_arr_us").rowsBetween(*before)
    marks = instants.select("_arr_us", "_sec", "_min", F.max("_m").over(within).alias("_before_us"))
    return (
        marks.join(seconds, "_sec", "left").join(minutes, "_min", "left")
        .select("_arr_us", F.greatest("_before_min", "_before_sec", "_before_us").alias("_wm"))
    )


def with_watermark_before(df: DataFrame, arrival_col: str, time_col: str,
                          out_col: str = "watermark") -> DataFrame:
    """Add ``out_col``: the greatest ``time_col`` among rows whose
    ``arrival_col`` is strictly smaller, NULL for the earliest arrivals."""
    marks = instant_watermarks(df, arrival_col, time_col)
    return (
        df.withColumn("_arr_us", F.unix_micros(F.col(arrival_col)))
        .join(marks, "_arr_us", "left")
        .withColumnRenamed("_wm", out_col)
        .drop("_arr_us")
    )


def behind_watermark(df: DataFrame, arrival_col: str = "ingest_time",
                     time_col: str = "start_time") -> DataFrame:
    """Rows whose event time is earlier than the greatest event time of
    earlier arrivals, with ``behind_s`` the gap in whole seconds."""
    marked = with_watermark_before(df, arrival_col, time_col, "_wm")
    return (
        marked.where(F.col(time_col) < F.col("_wm"))
        .withColumn("behind_s", F.unix_seconds("_wm") - F.unix_seconds(time_col))
        .drop("_wm")
    )


def late_window_sums(df: DataFrame, value_col: str, arrival_col: str = "ingest_time",
                     time_col: str = "start_time", size: str = "1 hour", slide: str = "30 minutes",
                     delay: str = "0 seconds") -> DataFrame:
    """Sliding-window sums where a record only counts in windows still open
    at its arrival.

    A record's watermark is the greatest event time of earlier arrivals
    minus ``delay``; in each of its windows it counts when the window ends
    after that watermark and is late there otherwise.  Output per window
    end: ``total`` of counted values (NULL as 0), ``n_fares`` counted and
    ``n_late`` late.
    """
    delay_us = duration_us(delay)
    marked = with_watermark_before(df.select(arrival_col, time_col, value_col), arrival_col, time_col, "_wm")
    marked = marked.withColumn("_wm", F.col("_wm") - F.expr(f"INTERVAL {delay_us} MICROSECONDS"))
    windows = assign_windows(marked, time_col, size, slide)
    on_time = F.col("_wm").isNull() | (F.col("window_end") > F.col("_wm"))
    return windows.groupBy("window_end").agg(
        F.sum(F.when(on_time, F.coalesce(F.col(value_col), F.lit(0)))).alias("_total"),
        F.count(F.when(on_time, 1)).alias("n_fares"),
        F.count(F.when(~on_time, 1)).alias("n_late"),
    ).select(
        "window_end",
        F.coalesce("_total", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("total"),
        "n_fares",
        "n_late",
    )


# SQL over taxi_fares (DuckDB dialect) stating the per-record watermark
# queries directly: a range frame over arrival time ending one microsecond
# before each row.

ASCENDING_TIME_VIOLATIONS_SQL = """
WITH marked AS (
  SELECT ride_id, driver_id, start_time, ingest_time,
         max(start_time) OVER (ORDER BY ingest_time
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS wm
  FROM taxi_fares)
SELECT ride_id, driver_id, make_timestamp(epoch_us(start_time)) AS start_time,
       make_timestamp(epoch_us(ingest_time)) AS ingest_time,
       CAST((epoch_us(wm) - epoch_us(start_time)) // 1000000 AS BIGINT) AS behind_s
FROM marked
WHERE start_time < wm
"""

LATE_DROP_SQL = """
WITH marked AS (
  SELECT start_time, total_fare,
         max(start_time) OVER (ORDER BY ingest_time
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS wm
  FROM taxi_fares),
placed AS (
  SELECT epoch_us(start_time) - epoch_us(start_time) % 1800000000 + k * 1800000000 AS we,
         total_fare, epoch_us(wm) AS wm_us
  FROM marked, range(1, 3) AS t(k))
SELECT make_timestamp(we) AS window_end,
       CAST(coalesce(sum(CASE WHEN wm_us IS NULL OR we > wm_us THEN coalesce(total_fare, 0) END), 0)
            AS DECIMAL(22,2)) AS total,
       CAST(count(CASE WHEN wm_us IS NULL OR we > wm_us THEN 1 END) AS BIGINT) AS n_fares,
       CAST(count(CASE WHEN NOT (wm_us IS NULL OR we > wm_us) THEN 1 END) AS BIGINT) AS n_late
FROM placed
GROUP BY we
"""
