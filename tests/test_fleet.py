"""Fleet load, trips and surging words against plain Python models, over made-up rides and lines."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random
from decimal import Decimal

from test_streaming import drop_file

from slidewise.plans import fleet, trips, words
from slidewise.streaming import history
from slidewise.streaming.runtime import run_available

T0 = dt.datetime(2024, 3, 4)
HALF = dt.timedelta(minutes=30)


def test_fleet_load_equals_a_look_at_every_second(spark):
    rng = random.Random(1)
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    rides = [(at(m), at(m + rng.choice([0, 1, 7, 30, 45]))) for m in [rng.randrange(0, 300) for _ in range(60)]]
    rides += [(at(30), at(60)), (at(60), at(90)), (at(600), at(900)), (at(650), at(640)), (at(1200), at(1230))]
    rides += [(T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=1, microseconds=900_000))] * 2
    found = {r.window_start: tuple(r)[1:] for r in fleet.fleet_load(spark.createDataFrame(rides, "start_time timestamp, end_time timestamp")).collect()}
    expected, start = {}, T0 - HALF
    rides = [(a, b) for a, b in rides if b > a]
    while start < at(1300):
        end = start + 2 * HALF
        own = [(max(a, start), min(b, end)) for a, b in rides if a < end and b > start]
        if own:
            load = {t: sum(a <= t < b for a, b in own) for t in [start, *[a for a, _ in own]]}
            peak = max(load.values())
            busy = sum((b - a for a, b in own), dt.timedelta())
            expected[start] = (end, len(own), peak, min(t for t, n in load.items() if n == peak), busy // dt.timedelta(seconds=1))
        start += HALF
    assert found == expected


def test_trips_take_the_last_line_whatever_order_files_arrive_in(spark, tmp_path):
    start = lambda ride, driver, lon="": f"{ride},START,2024-03-04 10:00:00,1970-01-01 00:00:00,{lon},1,2,3,1,7,{driver}\n"
    end = lambda ride, driver: f"{ride},END,2024-03-04 10:20:00,2024-03-04 10:00:00,5,1,2,3,2,7,{driver}\n"
    fare = lambda ride, total: f"{ride},7,30,2024-03-04 10:00:00,CSH,,1,{total}\n"
    files = {"d/rides-2.gz": start(1, 12) + "junk\n" + end(2, 20), "d/fares-2.gz": fare(1, "9.5") + fare(3, "4"),
             "d/rides-1.gz": start(1, 10) + start(1, 11) + end(1, 10) + start(2000, 9, "8"), "d/fares-1.gz": fare(1, "7") + fare(1, "oops")}
    for turn, names in enumerate([["d/rides-2.gz", "d/fares-2.gz"], ["d/rides-1.gz", "d/fares-1.gz"]]):
        for name in names:
            path = tmp_path / "feed" / name
            os.makedirs(path.parent, exist_ok=True)
            path.write_bytes(gzip.compress(files[name].encode()))
        found = trips.run(spark, str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck"), max_bytes_per_trigger=50)
        rows = {r.ride_id: r for r in found.collect()}
        assert set(rows) == ({1, 2, 3} if turn == 0 else {1, 2, 3, 2000})
    facts = {ride: (r.has_start, r.has_end, r.has_fare, r.driver_id, r.start_lon, r.passenger_cnt, r.total_fare and float(r.total_fare)) for ride, r in rows.items()}
    assert facts == {1: (True, True, True, 12, 0.0, 1, 9.5), 2: (False, True, False, 20, 5.0, 2, None),
                     3: (False, False, True, 30, None, None, 4.0), 2000: (True, False, False, 9, 8.0, 1, None)}
    assert rows[1].end_time == dt.datetime(2024, 3, 4, 10, 20) and rows[2].start_time == dt.datetime(2024, 3, 4, 10)


def test_fare_history_fits_in_fares_that_are_read_late(spark, scratch):
    src, out, ck = (os.path.join(scratch, name) for name in ("fares", "out", "ck"))
    os.makedirs(src)
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    fare = lambda ride, minute, total, kind="CSH": (ride, 7, 5, T0, kind, None, None, total and Decimal(total), at(minute))
    parts = [[fare(1, 1, "5.00"), fare(1, 9, "7.50"), fare(1, 9, "7.50"), fare(2, 1, None)],
             [fare(1, 4, "5.00"), fare(1, 5, "6.00"), fare(1, 8, "6.00", "csh"), fare(3, 1, "1.00")], [fare(2, 7, None), fare(2, 8, "3.00")]]
    for i, part in enumerate(parts):
        drop_file(spark, spark.createDataFrame(part, history.FARES_SCHEMA), src, i)
        run_available(history.start_history(spark, src, out, ck))
    rows = [(r.ride_id, r.version, r.payment_type, r.change, r.valid_from, r.valid_to) for r in history.fare_history(spark, out).collect()]
    dec = Decimal
    assert sorted(rows) == [
        (1, 1, "CSH", dec("5.00"), at(1), at(5)), (1, 2, "CSH", dec("1.00"), at(5), at(8)), (1, 3, "csh", dec("0.00"), at(8), at(9)),
        (1, 4, "CSH", dec("1.50"), at(9), None), (2, 1, "CSH", dec("0.00"), at(1), at(8)), (2, 2, "CSH", dec("3.00"), at(8), None),
        (3, 1, "CSH", dec("1.00"), at(1), None)]


def test_surges_of_very_large_counts(spark):
    many = 10 ** 12
    counts = spark.createDataFrame([(T0, T0 + HALF, "the", many), (T0, T0 + HALF, "new", 5000), (T0, T0 + HALF, "old", 10)],
                                   "window_start timestamp, window_end timestamp, word string, cnt long")
    usual = spark.createDataFrame([("the", 100 * many), ("new", 6000), ("old", 5000)], "word string, n_word long")
    found = words.surges(counts, usual, 1)
    assert [r.word for r in found.collect()] == ["new"]
    # Most rows of a window are dropped before they are brought together.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
