"""How long a ride will take, forecast at its start from rides completed before that day.

Rides are told apart by the distance between their start and the place they are bound for, in whole
kilometres.  A forecast is the geometric mean duration of known rides of that distance, which long rides
do not distort, drawn towards that of all known rides where few are of that distance.

A ride is known from the day after both of its events have arrived.  What is learned
from a day's rides are counts and sums for each distance, so the model of any day is a running sum
over small tables, and no ride is looked at again for later days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kilometres per degree of latitude.
DEGREE_KM = 111.2
#: All known rides together count as much as this many rides of the same distance.
PRIOR_RIDES = 10
#: Logarithms are summed as whole numbers of this many parts, so that sums do not depend on the order of rides.
PARTS = 1_000_000
#: Stands for the distance of rides without usable coordinates.  It is greater than any, so of repeated events one with coordinates counts.
NO_PLACE = 1_000_000


def distance_km(start_lon: Column, start_lat: Column, end_lon: Column, end_lat: Column) -> Column:
    """Distance in whole kilometres, ``NO_PLACE`` if a coordinate is missing, out of range or both are 0."""
    usable = lambda lon, lat: lon.between(-180, 180) & lat.between(-90, 90) & ((lon != 0) | (lat != 0))
    east = (end_lon - start_lon) * F.cos(F.radians(start_lat))
    km = F.round(DEGREE_KM * F.sqrt(east * east + (end_lat - start_lat) * (end_lat - start_lat))).cast("int")
    return F.when(usable(start_lon, start_lat) & usable(end_lon, end_lat), km).otherwise(NO_PLACE)


def started_rides(rides: DataFrame) -> DataFrame:
    """Each ride with a START event: its distance, its day, its duration if it has ended, and the day from which that is known."""
    km = distance_km(*[F.col(place).cast("double") for place in ("start_lon", "start_lat", "end_lon", "end_lat")])
    start = F.struct("ingest_time", "driver_id", "taxi_id", "start_time", km.alias("km"))
    end = F.struct("ingest_time", "driver_id", "taxi_id", "start_time", "end_time")
    both = rides.groupBy("ride_id").agg(F.min(F.when(F.col("is_start"), start)).alias("s"),
                                        F.min(F.when(~F.col("is_start"), end)).alias("e"))
    arrived = F.when(F.col("e").isNotNull(), F.greatest("s.ingest_time", "e.ingest_time"))
    return both.where("s IS NOT NULL").select(
        "ride_id", F.col("s.start_time").alias("start_time"), F.to_date("s.start_time").alias("day"), F.col("s.km").alias("km"),
        (F.unix_seconds("e.end_time") - F.unix_seconds("s.start_time")).alias("duration_s"),
        F.date_add(F.to_date(arrived), 1).alias("known_from"))


def daily_models(started: DataFrame) -> DataFrame:
    """The forecast for each day and distance that rides ask for, where any ride is known."""
    learned = F.struct(F.col("known_from").alias("day"), F.lit(1).alias("n"), F.lit(0).alias("asked"),
                       F.round(F.ln("duration_s") * PARTS).cast("long").alias("parts"))
    asked = F.struct("day", F.lit(0).alias("n"), F.lit(1).alias("asked"), F.lit(0).cast("long").alias("parts"))
    both = F.when(F.col("duration_s") > 0, F.array(asked, learned)).otherwise(F.array(asked))
    sums = lambda *keys: [F.sum(name).alias(name) for name in keys]
    days = started.select("km", F.inline(both)).groupBy("km", "day").agg(*sums("n", "asked", "parts"))
    so_far = lambda name, window: F.sum(name).over(window.orderBy("day"))
    of_km = Window.partitionBy("km")
    by_km = days.select("km", "day", "asked", so_far("n", of_km).alias("n"), so_far("parts", of_km).alias("parts")).where("asked > 0")
    # One row for each day.
    every = days.groupBy("day").agg(*sums("n", "parts"))
    overall = every.select("day", F.try_divide(so_far("parts", Window), so_far("n", Window)).alias("usual")).where("usual IS NOT NULL")
    mean = (F.col("parts") + PRIOR_RIDES * F.col("usual")) / (F.col("n") + PRIOR_RIDES)
    return by_km.join(overall, "day").select("day", "km", F.exp(mean / PARTS).alias("forecast_s"))


def ride_time_forecast(rides: DataFrame) -> DataFrame:
    """Each started ride's expected duration in seconds, beside the real one once it has ended.

    Rides that start before any ride is known have no forecast and are left out.
    """
    started = started_rides(rides)
    return started.join(daily_models(started), ["day", "km"]).select("ride_id", "start_time", "forecast_s", "duration_s")


# The same forecasts stated in SQL: each day's model is taken anew from all rides known by then.
RIDE_TIME_FORECAST_SQL = f"""
WITH events AS (
  SELECT *, CAST(start_lon AS DOUBLE) AS x, CAST(start_lat AS DOUBLE) AS y, CAST(end_lon AS DOUBLE) AS u, CAST(end_lat AS DOUBLE) AS v,
         CASE WHEN abs(x) <= 180 AND abs(y) <= 90 AND abs(u) <= 180 AND abs(v) <= 90 AND (x <> 0 OR y <> 0) AND (u <> 0 OR v <> 0)
              THEN round({DEGREE_KM} * sqrt(pow((u - x) * cos(radians(y)), 2) + pow(v - y, 2))) ELSE {NO_PLACE} END AS km
  FROM taxi_rides),
s AS (
  SELECT ride_id, min(struct_pack(ingest_time, driver_id, taxi_id, start_time, km)) AS s FROM events WHERE is_start GROUP BY 1),
e AS (
  SELECT ride_id, min(struct_pack(ingest_time, driver_id, taxi_id, start_time, end_time)) AS e FROM events WHERE NOT is_start GROUP BY 1),
started AS (
  SELECT ride_id, epoch_us(s.start_time) AS t, epoch_us(s.start_time) // 86400000000 AS day, s.km AS km,
         CAST((epoch_us(e.end_time) - epoch_us(s.start_time)) // 1000000 AS BIGINT) AS duration_s,
         greatest(epoch_us(s.ingest_time), epoch_us(e.ingest_time)) AS arrived, e IS NOT NULL AS ended
  FROM s LEFT JOIN e USING (ride_id)),
known AS (
  SELECT d.day, r.km, CAST(round(ln(r.duration_s) * {PARTS}) AS BIGINT) AS l
  FROM (SELECT DISTINCT day FROM started) d JOIN started r ON r.ended AND r.duration_s > 0 AND r.arrived < d.day * 86400000000),
overall AS (SELECT day, avg(l) AS usual FROM known GROUP BY day),
near AS (SELECT day, km, count(*) AS n, sum(l) AS l FROM known GROUP BY day, km)
SELECT ride_id, make_timestamp(t) AS start_time,
       exp((coalesce(near.l, 0) + {PRIOR_RIDES} * usual) / (coalesce(near.n, 0) + {PRIOR_RIDES}) / {PARTS}) AS forecast_s, duration_s
FROM started JOIN overall USING (day) LEFT JOIN near USING (day, km)
"""
