"""Forecast ride times: held-out accuracy, and that nothing is learned from what came later."""

from __future__ import annotations

import datetime as dt
import statistics

from slidewise.plans import forecast
from slidewise.sources.tables import read_table


def test_forecasts_are_nearer_than_the_usual_duration(spark, medium):
    rows = forecast.ride_time_forecast(read_table(spark, medium, "taxi_rides")).collect()
    assert all(r.forecast_s > 0 for r in rows)
    ended = [r for r in rows if r.duration_s is not None and r.duration_s > 0]
    usual = statistics.median(r.duration_s for r in ended)
    later = [r for r in ended if r.start_time >= min(r.start_time for r in rows) + dt.timedelta(days=6)]
    error = lambda guess: statistics.fmean(abs(guess(r) - r.duration_s) for r in later)
    assert error(lambda r: r.forecast_s) < 0.95 * error(lambda r: usual)


def test_later_events_change_no_forecast(spark, small):
    rides = read_table(spark, small, "taxi_rides")
    day = dt.datetime(2024, 3, 15)
    found = lambda df: {r.ride_id: r.forecast_s for r in forecast.ride_time_forecast(df).collect() if r.start_time < day}
    # Only START events of the last day are left of what arrives from then on.
    before = found(rides.where((rides.ingest_time < day) | rides.is_start & (rides.start_time < day)))
    assert before and before == found(rides)


def test_rides_without_places_or_known_rides(spark):
    at = lambda day, minute=0: dt.datetime(2024, 3, day, 12, minute)
    ride = lambda ride_id, start, end, lon=None: [
        (ride_id, is_start, start, end, lon, 40.0, -74.0, 40.0, 1, 7, 5, start if is_start else end) for is_start in (True, False)]
    rows = [*ride(1, at(4), at(4, 10)), *ride(2, at(5), at(5, 20), float("nan")), *ride(3, at(6), at(6)), ride(4, at(7), at(7, 9), -74.0)[0]]
    table = spark.createDataFrame(rows, "ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
                                        "end_lon float, end_lat float, passenger_cnt smallint, taxi_id long, driver_id long, ingest_time timestamp")
    found = {r.ride_id: (round(r.forecast_s, 2), r.duration_s) for r in forecast.ride_time_forecast(table).collect()}
    # The first ride has none before it; 848.53 s is the geometric mean of ten and twenty minutes.
    assert found == {2: (600.0, 1200), 3: (848.53, 0), 4: (848.53, None)}
    assert forecast.ride_time_forecast(table.limit(0)).count() == 0
