"""Reports for those who run the fleet: revenue that comes too late for the
live leaderboard, demand by place, and drivers' shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidewise.operators.watermarks import with_watermark_before
from slidewise.operators.windows import assign_windows, duration_us
from slidewise.plans.taxi import _WALK_SQL, COMPLETED_RIDES_SQL, REVENUE_SIZE, REVENUE_SLIDE

SHIFT_GAP_S = 4 * 3600
#: Map cells per degree.
CELLS = 100


def late_fares(pairs: DataFrame, delay_s: int = 0, reached: dt.datetime | None = None) -> DataFrame:
    """Each pair's fare in each of its revenue windows, and whether that window had closed.

    A pair completes when the later of its two records arrives.  The
    watermark is then the greatest fare start time of pairs completed
    earlier, less ``delay_s``; a window is closed once the watermark reaches
    its end.  ``reached`` is the greatest fare start time before all of ``pairs``.
    """
    fares = pairs.select(F.col("f_driver_id").alias("driver_id"), F.col("f_start_time").alias("start_time"),
                         F.coalesce("total_fare", F.lit(0)).alias("total_fare"), "ride_id",
                         F.greatest("f_ingest_time", "r_ingest_time").alias("completed"))
    marked = with_watermark_before(fares, "completed", "start_time", "mark")
    closed = F.col("window_end") + F.expr(f"INTERVAL {int(delay_s)} SECONDS") <= F.greatest("mark", F.lit(reached).cast("timestamp"))
    return assign_windows(marked, "start_time", REVENUE_SIZE, REVENUE_SLIDE).select(
        "window_start", "window_end", "driver_id", "ride_id", "start_time", "total_fare", "completed",
        F.coalesce(closed, F.lit(False)).alias("late"))


def late_revenue(fares: DataFrame) -> DataFrame:
    """Per window and driver with a late fare, what came late and what came in time."""
    total = lambda late: F.sum(F.when(F.col("late") == late, F.col("total_fare")).otherwise(0)).cast("decimal(22,2)")
    return fares.groupBy("window_end", "driver_id").agg(
        F.count_if("late").alias("n_late"), total(True).alias("late_total"), total(False).alias("on_time_total")
    ).where("n_late > 0")


def place_demand(rides: DataFrame) -> DataFrame:
    """Per sliding hour and map cell of a hundredth of a degree, rides that start and end there.

    Events without a usable place are left out; repeated events of a ride count once.
    """
    at = lambda start, end: F.when(F.col("is_start"), F.col(start)).otherwise(F.col(end))
    events = rides.select("ride_id", "is_start", at("start_time", "end_time").alias("time"),
                          at("start_lon", "end_lon").cast("double").alias("lon"),
                          at("start_lat", "end_lat").cast("double").alias("lat"))
    # NaN compares greater than any number, so the ranges leave it out.
    usable = events.where("lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)")
    cell = lambda c: F.floor(F.col(c) * CELLS).cast("int").alias(f"cell_{c}")
    placed = assign_windows(usable.select("ride_id", "is_start", "time", cell("lon"), cell("lat")),
                            "time", REVENUE_SIZE, REVENUE_SLIDE)
    keys = ["window_start", "window_end", "cell_lon", "cell_lat"]
    return (placed.select(*keys, "is_start", "ride_id").distinct().groupBy(*keys)
            .agg(F.count_if("is_start").alias("n_pickups"), F.count_if(~F.col("is_start")).alias("n_dropoffs"))
            .withColumn("net_outflow", F.col("n_pickups") - F.col("n_dropoffs")))


def driver_shifts(completed: DataFrame, gap_s: int = SHIFT_GAP_S) -> DataFrame:
    """Completed rides of each driver, cut into shifts where more than ``gap_s`` lies between them.

    Rides are looked at hour by hour, so that an account shared by many
    drivers spreads over many tasks.  Across hours only two things matter, and
    a table with a few rows for each driver and hour carries them: how far
    earlier rides reach, and when the last shift began.
    """
    seconds = completed.select("driver_id", F.unix_seconds("start_time").alias("start"), F.unix_seconds("end_time").alias("end"))
    rides = seconds.select("*", F.floor(F.col("start") / 3600).alias("hour"), F.greatest("start", "end").alias("reach"))
    earlier = Window.partitionBy("driver_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rides.groupBy("driver_id", "hour").agg(F.max("reach").alias("reach")).select(
        "driver_id", "hour", F.max("reach").over(earlier).alias("carried"))
    in_hour = Window.partitionBy("driver_id", "hour").orderBy("start", "end")
    before = F.greatest("carried", F.max("reach").over(in_hour.rowsBetween(Window.unboundedPreceding, -1)))
    opened = F.when(F.col("before").isNull() | (F.col("start") - F.col("before") > gap_s), F.col("start"))
    parts = (rides.join(hours, ["driver_id", "hour"]).withColumn("before", before).withColumn("opened", opened)
             .withColumn("opened", F.max("opened").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("driver_id", "hour", "opened")
             .agg(F.max("reach").alias("reach"), F.count(F.lit(1)).alias("n_rides"),
                  F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "before"))).alias("busy_s")))
    so_far = Window.partitionBy("driver_id").orderBy("hour", "opened").rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("opened", F.max("opened").over(so_far)).groupBy("driver_id", "opened")
            .agg(F.max("reach").alias("reach"), F.sum("n_rides").alias("n_rides"), F.sum("busy_s").alias("busy_s"))
            .select("driver_id", F.timestamp_seconds("opened").alias("shift_start"),
                    F.timestamp_seconds("reach").alias("shift_end"), "n_rides", "busy_s"))


def fleet_load(completed: DataFrame, size: str = REVENUE_SIZE, slide: str = REVENUE_SLIDE) -> DataFrame:
    """Rides under way per sliding window: how many, at most at once, since when, and their time in all.

    Time is cut into panes as long as the slide.  A ride adds one at its start and takes one away at its
    end, wherever these lie, so a long ride costs no more than a short one.  What is under way as a
    pane begins comes from running sums over panes, one row each; within a pane the changes are summed by instant.
    """
    pane_us, n_panes = duration_us(slide), duration_us(size) // duration_us(slide)
    rides = completed.where("end_time > start_time")
    events = rides.select(F.inline(F.array(F.struct(F.unix_micros("start_time").alias("t"), F.lit(1).alias("step")),
                                           F.struct(F.unix_micros("end_time").alias("t"), F.lit(-1).alias("step")))))
    instants = (events.groupBy("t").agg(F.count_if(F.col("step") > 0).alias("starts"), F.count_if(F.col("step") < 0).alias("ends"))
                .withColumn("pane", F.expr(f"t - pmod(t, {pane_us})")))
    rest = F.col("pane") + pane_us - F.col("t")
    panes = instants.groupBy("pane").agg(
        F.sum("starts").alias("starts"), F.sum(F.col("starts") - F.col("ends")).alias("net"),
        F.sum(F.when(F.col("t") == F.col("pane"), F.col("ends")).otherwise(0)).alias("ends_first"),
        F.sum((F.col("starts") - F.col("ends")) * rest).alias("changed_us"))
    by_time = Window.orderBy("pane")  # over one row for each pane
    panes = panes.withColumn("before", F.coalesce(F.sum("net").over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).withColumn(
        "next", F.lead("pane").over(by_time))
    zero = lambda *names: [F.lit(0).cast("long").alias(name) for name in names]
    quiet = panes.where((F.col("before") + F.col("net") > 0) & (F.col("next") > F.col("pane") + pane_us)).select(
        F.explode(F.sequence(F.col("pane") + pane_us, F.col("next") - pane_us, F.lit(pane_us))).alias("pane"),
        *zero("starts", "ends_first", "changed_us"), (F.col("before") + F.col("net")).alias("before"))
    panes = panes.select(*quiet.columns).unionByName(quiet)
    # The load at each instant with a change, and as the pane begins.
    steps = instants.select("pane", "t", (F.col("starts") - F.col("ends")).alias("net")).unionByName(
        panes.select("pane", F.col("pane").alias("t"), F.col("before").alias("net")))
    running = F.sum("net").over(Window.partitionBy("pane").orderBy("t").rangeBetween(Window.unboundedPreceding, 0))
    peaks = steps.select("pane", "t", running.alias("load")).groupBy("pane").agg(F.min(F.struct((-F.col("load")).alias("low"), "t")).alias("peak"))
    busy = F.col("before") * pane_us + F.col("changed_us")
    windows = panes.join(peaks, "pane").select(
        "*", busy.alias("busy_us"), F.posexplode(F.array(*[F.col("pane") - k * pane_us for k in range(n_panes)])).alias("nth", "start"))
    n_rides = F.col("starts") + F.when(F.col("nth") == 0, F.col("before") - F.col("ends_first")).otherwise(0)
    return (windows.groupBy("start").agg(F.sum(n_rides).alias("n_rides"), F.min("peak").alias("peak"), F.sum("busy_us").alias("busy_us"))
            .where("n_rides > 0")
            .select(F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + n_panes * pane_us).alias("window_end"),
                    "n_rides", (-F.col("peak.low")).alias("peak"), F.timestamp_micros("peak.t").alias("peak_time"),
                    F.expr("busy_us div 1000000").alias("busy_s")))


# The same results stated in SQL.

PLACED_FARES_SQL = _WALK_SQL + """,
completed AS (
  SELECT f.driver_id, epoch_us(f.start_time) AS t, coalesce(f.total_fare, 0) AS fare,
         greatest(f.ingest_time, r.ingest_time) AS done
  FROM pairs p JOIN fares f ON f.rid = p.fare_rid JOIN rides r ON r.rid = p.ride_rid),
marked AS (
  SELECT *, max(t) OVER (ORDER BY done RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mark
  FROM completed),
placed AS (
  SELECT t - t % 1800000000 + k * 1800000000 AS we, driver_id, fare, coalesce(we <= mark, false) AS late
  FROM marked, range(1, 3) AS w(k))"""

LATE_REVENUE_SQL = PLACED_FARES_SQL + """
SELECT make_timestamp(we) AS window_end, driver_id, count(*) FILTER (late) AS n_late,
       CAST(sum(fare) FILTER (late) AS DECIMAL(22,2)) AS late_total,
       CAST(coalesce(sum(fare) FILTER (NOT late), 0) AS DECIMAL(22,2)) AS on_time_total
FROM placed GROUP BY we, driver_id HAVING count(*) FILTER (late) > 0
"""

PLACE_DEMAND_SQL = """
WITH places AS (
  SELECT ride_id, is_start, epoch_us(CASE WHEN is_start THEN start_time ELSE end_time END) AS t,
         CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
         CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat
  FROM taxi_rides),
placed AS (
  SELECT t - t % 1800000000 + k * 1800000000 AS we, ride_id, is_start,
         CAST(floor(lon * 100) AS INTEGER) AS cell_lon, CAST(floor(lat * 100) AS INTEGER) AS cell_lat
  FROM places, range(1, 3) AS w(k)
  WHERE lon >= -180 AND lon <= 180 AND lat >= -90 AND lat <= 90 AND (lon <> 0 OR lat <> 0)),
counted AS (
  SELECT we, cell_lon, cell_lat, count(DISTINCT ride_id) FILTER (is_start) AS n_pickups,
         count(DISTINCT ride_id) FILTER (NOT is_start) AS n_dropoffs
  FROM placed GROUP BY ALL)
SELECT make_timestamp(we - 3600000000) AS window_start, make_timestamp(we) AS window_end, cell_lon, cell_lat,
       n_pickups, n_dropoffs, n_pickups - n_dropoffs AS net_outflow
FROM counted
"""

DRIVER_SHIFTS_SQL = f"""
WITH completed AS ({COMPLETED_RIDES_SQL}),
rides AS (
  SELECT driver_id, epoch_us(start_time) // 1000000 AS s, epoch_us(end_time) // 1000000 AS e,
         max(greatest(s, e)) OVER (PARTITION BY driver_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         row_number() OVER (PARTITION BY driver_id ORDER BY s, e) AS i
  FROM completed),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR s - before > {SHIFT_GAP_S}) OVER (PARTITION BY driver_id ORDER BY i) AS shift
  FROM rides)
SELECT driver_id, make_timestamp(min(s) * 1000000) AS shift_start, make_timestamp(max(greatest(s, e)) * 1000000) AS shift_end,
       count(*) AS n_rides, CAST(sum(greatest(0, e - greatest(s, coalesce(before, s)))) AS BIGINT) AS busy_s
FROM numbered GROUP BY driver_id, shift
"""
