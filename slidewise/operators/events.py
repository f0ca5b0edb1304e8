"""Row filters and event-time stamping of ride and fare events.

All of these are narrow: they never shuffle, and their predicates reach the
Parquet scan as pushed filters where the source allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rides whose id is a multiple of this are left out of the leaderboard, a
# deterministic sample by key.
DEFAULT_MODULUS = 1000


def drop_key_multiples(df: DataFrame, key: str = "ride_id", m: int = DEFAULT_MODULUS) -> DataFrame:
    """Rows whose ``key`` is not a multiple of ``m``.

    The same key is always kept or always dropped, in every table and run.
    """
    if m <= 0:
        raise ValueError("the modulus must be a positive integer")
    return df.where(F.pmod(F.col(key), F.lit(m)) != 0)


def start_events(rides: DataFrame) -> DataFrame:
    """START events only."""
    return rides.where(F.col("is_start"))


def start_rides(rides: DataFrame, m: int = DEFAULT_MODULUS) -> DataFrame:
    """The ride side of the leaderboard: START events not dropped by key."""
    return drop_key_multiples(start_events(rides), "ride_id", m)


def ride_event_time(rides: DataFrame | None = None) -> Column:
    """Start time for START events, end time for END events."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def ride_event_times(rides: DataFrame) -> DataFrame:
    """Each ride event with its event time and its UTC epoch milliseconds."""
    t = ride_event_time()
    return rides.select("ride_id", "is_start", t.alias("event_time"), F.unix_millis(t).alias("event_ms"))


def fare_event_times(fares: DataFrame) -> DataFrame:
    """Each fare with its event time, the ride start it reports."""
    return fares.select("ride_id", "driver_id", F.col("start_time").alias("event_time"),
                        F.unix_millis("start_time").alias("event_ms"))


# SQL over the taxi tables (DuckDB dialect) stating what the filters and
# event-time queries return; times are given as UTC wall times.

START_RIDES_SQL = """
SELECT ride_id, is_start, make_timestamp(epoch_us(start_time)) AS start_time,
       make_timestamp(epoch_us(end_time)) AS end_time, start_lon, start_lat, end_lon, end_lat,
       passenger_cnt, taxi_id, driver_id, make_timestamp(epoch_us(ingest_time)) AS ingest_time
FROM taxi_rides
WHERE is_start AND ride_id % 1000 <> 0
"""

DROP_KEY_MULTIPLES_SQL = """
SELECT ride_id, taxi_id, driver_id, make_timestamp(epoch_us(start_time)) AS start_time, payment_type,
       tip, tolls, total_fare, make_timestamp(epoch_us(ingest_time)) AS ingest_time
FROM taxi_fares
WHERE ride_id % 1000 <> 0
"""

RIDE_EVENT_TIMES_SQL = """
SELECT ride_id, is_start,
       make_timestamp(epoch_us(CASE WHEN is_start THEN start_time ELSE end_time END)) AS event_time,
       epoch_ms(CASE WHEN is_start THEN start_time ELSE end_time END) AS event_ms
FROM taxi_rides
"""

FARE_EVENT_TIMES_SQL = """
SELECT ride_id, driver_id, make_timestamp(epoch_us(start_time)) AS event_time, epoch_ms(start_time) AS event_ms
FROM taxi_fares
"""
