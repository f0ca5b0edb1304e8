"""Revenue, leaderboards, report lines and arrival-order analyses."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slidewise.functions.formatting import float_text
from slidewise.operators import ingest
from slidewise.operators.pairing import pairs_and_unmatched
from slidewise.operators.watermarks import behind_watermark, late_window_sums
from slidewise.plans import leaderboard, reports, taxi
from slidewise.sources.tables import read_table
from test_ingest import GOLDEN_FARES, GOLDEN_RIDES, lines_df


@pytest.fixture(scope="module")
def golden(spark):
    rides = ingest.parse_rides(lines_df(spark, GOLDEN_RIDES, "rides.csv.gz"))
    fares = ingest.parse_fares(lines_df(spark, GOLDEN_FARES, "fares.csv.gz"))
    walk = leaderboard.feed_walk(rides, fares)
    matched = walk.where("side = 'fare' and status = 'matched'").select("fare.*")
    return walk, taxi.driver_revenue(matched)


def hhmm(ts):
    return ts.strftime("%H:%M") if ts.day == 1 else "next"


def test_golden_revenue(spark, golden):
    _, revenue = golden
    got = defaultdict(dict)
    for r in revenue.collect():
        got[hhmm(r["window_end"])][r["driver_id"]] = r["total"]
    assert got["00:30"] == {11: Decimal("10.50"), 12: Decimal("20.00"), 13: Decimal("20.00"), 14: Decimal("5.25")}
    assert got["01:00"] == {11: Decimal("25.50"), 12: Decimal("20.00"), 13: Decimal("20.00"), 14: Decimal("5.25")}
    assert got["01:30"] == {11: Decimal("15.00")}


def ranked(df):
    got = defaultdict(list)
    for r in df.orderBy("window_end", "rnk").collect():
        got[hhmm(r["window_end"])].append(r["driver_id"])
    return dict(got)


def test_golden_leaderboards(spark, golden):
    _, revenue = golden
    assert ranked(taxi.top_drivers(revenue)) == {"00:30": [12, 11, 14], "01:00": [11, 12, 14], "01:30": [11]}
    assert ranked(taxi.top_drivers_ties_kept(revenue)) == {
        "00:30": [12, 13, 11], "01:00": [11, 12, 13], "01:30": [11]}


def test_golden_hidden_ties(spark, golden):
    _, revenue = golden
    got = sorted((hhmm(r["window_end"]), r["driver_id"], r["shown_driver_id"])
                 for r in taxi.collapsed_tie_drivers(revenue).collect())
    assert got == [("00:30", 13, 12), ("01:00", 13, 12)]


def test_golden_unmatched(spark, golden):
    walk, _ = golden
    outcomes = pairs_and_unmatched(walk)
    assert outcomes.where("fare IS NOT NULL AND ride IS NOT NULL").count() == walk.where("side = 'fare' AND status = 'matched'").count()
    waiting = outcomes.where("fare IS NULL OR ride IS NULL")
    lone = sorted((r["side"], r["ride_id"]) for r in leaderboard.unmatched_records(waiting).collect())
    assert lone == [("fare", 1000), ("ride", 6)]


def test_golden_report_line(spark, golden):
    _, revenue = golden
    lines = {(hhmm(r["window_end"]), r["rnk"]): r["line"]
             for r in reports.leaderboard_report(taxi.top_drivers(revenue)).collect()}
    assert lines[("01:00", 1)] == "driverId: 11 total：25.5 at 2013-01-01 01:00:00.0"


@pytest.mark.parametrize("amount, text", [
    ("25.50", "25.5"), ("10.00", "10.0"), ("0.10", "0.1"), ("5.25", "5.25"), ("-5.25", "-5.25"),
    ("123456.79", "123456.79"), ("1234567.89", "1234567.9"), ("10000000.00", "1.0E7"),
    ("16777217.00", "1.6777216E7"), ("0.00", "0.0"), ("99999.99", "99999.99"), ("1000.01", "1000.01"),
])
def test_float_text_prints_the_shortest_float(spark, amount, text):
    df = spark.createDataFrame([(Decimal(amount),)], "total decimal(22,2)")
    assert df.select(float_text(F.col("total")).alias("t")).first()["t"] == text


def test_float_text_round_trips_many_amounts(spark):
    df = spark.range(0, 200000, 7).select((F.col("id") * F.lit(Decimal("0.37"))).cast("decimal(22,2)").alias("x"))
    out = df.select("x", float_text(F.col("x")).alias("t"), F.col("x").cast("string").cast("float").alias("f"))
    bad = out.where(F.col("t").cast("float") != F.col("f")).count()
    assert bad == 0
    longest = out.select(F.max(F.length("t"))).first()[0]
    assert longest <= 12


def fare_arrivals(spark, rows):
    # Made-up fares: (minute of start time, total, arrival order).
    t0 = dt.datetime(2024, 1, 1)
    data = [(i, t0 + dt.timedelta(minutes=m), t0 + dt.timedelta(days=1, seconds=i), Decimal(v))
            for i, (m, v) in enumerate(rows)]
    return spark.createDataFrame(data, "ride_id long, start_time timestamp, ingest_time timestamp, "
                                       "total_fare decimal(12,2)")


def test_late_fares_miss_closed_windows(spark):
    fares = fare_arrivals(spark, [(5, "1"), (45, "2"), (46, "4"), (10, "8")])
    got = {r["window_end"].strftime("%H:%M"): (r["total"], r["n_fares"], r["n_late"])
           for r in late_window_sums(fares, "total_fare").collect()}
    assert got == {"00:30": (Decimal("1.00"), 1, 1), "01:00": (Decimal("15.00"), 4, 0),
                   "01:30": (Decimal("6.00"), 2, 0)}


def test_behind_watermark_matches_brute_force(spark, small):
    fares = read_table(spark, small, "taxi_fares", ["ride_id", "start_time", "ingest_time"])
    got = sorted((r["ride_id"], r["ingest_time"], r["behind_s"]) for r in
                 behind_watermark(fares).collect())
    rows = sorted(fares.collect(), key=lambda r: r["ingest_time"])
    expected = []
    for r in rows:
        earlier = [x["start_time"] for x in rows if x["ingest_time"] < r["ingest_time"]]
        if earlier and max(earlier) > r["start_time"]:
            expected.append((r["ride_id"], r["ingest_time"], int((max(earlier) - r["start_time"]).total_seconds())))
    assert got == sorted(expected)


def test_expiring_walk_on_documented_timers(spark):
    t0 = dt.datetime(2024, 1, 1)
    fare_cols = ("ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, "
                 "tip decimal(12,2), tolls decimal(12,2), total_fare decimal(12,2), ingest_time timestamp")
    ride_cols = ("ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, "
                 "start_lat float, end_lon float, end_lat float, passenger_cnt smallint, taxi_id long, "
                 "driver_id long, ingest_time timestamp")

    def at(minutes):
        return t0 + dt.timedelta(minutes=minutes)

    fares = spark.createDataFrame([(1, 1, 1, at(5), "CSH", None, None, None, at(5)),
                                   (2, 1, 1, at(6), "CSH", None, None, None, at(6))], fare_cols)
    rides = spark.createDataFrame([(3, True, at(7), t0, None, None, None, None, 1, 1, 1, at(7)),
                                   (1, True, at(8), t0, None, None, None, None, 1, 1, 1, at(8))], ride_cols)
    walk = taxi.pair_once_expiring(rides, fares)
    got = sorted((r["_key"], r["side"], r["status"]) for r in walk.collect())
    assert got == [(1, "fare", "matched"), (1, "ride", "matched"), (2, "fare", "unmatched"),
                   (3, "ride", "unmatched")]


def test_completed_rides_take_the_earliest_events(spark, small):
    rides = read_table(spark, small, "taxi_rides")
    got = {r["ride_id"]: r for r in taxi.completed_rides(rides).collect()}
    first = {}
    for r in rides.collect():
        key = (r["ride_id"], r["is_start"])
        rank = (r["ingest_time"], r["driver_id"], r["taxi_id"], r["start_time"])
        if key not in first or rank < first[key][0]:
            first[key] = (rank, r)
    ids = {k[0] for k in first if (k[0], True) in first and (k[0], False) in first}
    assert set(got) == ids
    for i in ids:
        s, e = first[(i, True)][1], first[(i, False)][1]
        g = got[i]
        assert (g["driver_id"], g["start_time"], g["end_time"]) == (s["driver_id"], s["start_time"], e["end_time"])
        assert g["duration_s"] == int((e["end_time"] - s["start_time"]).total_seconds())


def test_hidden_and_shown_drivers_cover_the_kept_totals(spark, medium):
    rides = read_table(spark, medium, "taxi_rides")
    fares = read_table(spark, medium, "taxi_fares")
    revenue = taxi.driver_revenue(taxi.matched_fares(rides, fares)).persist()
    top = {(r["window_end"], r["total"]): r["driver_id"] for r in taxi.top_drivers(revenue).collect()}
    hidden = {(r["window_end"], r["driver_id"]): r["shown_driver_id"]
              for r in taxi.collapsed_tie_drivers(revenue).collect()}
    for r in revenue.collect():
        key = (r["window_end"], r["total"])
        if key in top and top[key] != r["driver_id"]:
            assert hidden[(r["window_end"], r["driver_id"])] == top[key]
            assert top[key] < r["driver_id"]
    assert len(hidden) == sum(1 for r in revenue.collect()
                              if (r["window_end"], r["total"]) in top
                              and top[(r["window_end"], r["total"])] != r["driver_id"])
    revenue.unpersist()


def test_watermark_with_crowded_instants_matches_brute_force(spark):
    # Made-up arrivals: many rows share one instant, one second or one minute.
    t0 = dt.datetime(2024, 3, 4, 12, 0, 0)
    import random
    rng = random.Random(9)
    rows = []
    for i in range(600):
        arrival = t0 + dt.timedelta(microseconds=rng.choice([0, 0, 0, 5, 999_999, 1_000_000, 59_999_999,
                                                              60_000_000, 61_000_123, rng.randint(0, 10**9)]))
        start = t0 + dt.timedelta(seconds=rng.randint(-3600, 3600))
        rows.append((i, 1, start, arrival))
    fares = spark.createDataFrame(rows, "ride_id long, driver_id long, start_time timestamp, ingest_time timestamp")
    got = sorted((r["ride_id"], r["behind_s"]) for r in behind_watermark(fares).collect())
    expected = []
    for r in rows:
        earlier = [x[2] for x in rows if x[3] < r[3]]
        if earlier and max(earlier) > r[2]:
            expected.append((r[0], int((max(earlier) - r[2]).total_seconds())))
    assert got == sorted(expected)


def brute_duration_quantiles(completed, probs):
    """Exact per-window quantiles: the smallest duration with at least p of
    the window's rides at or below it."""
    half_hour = 1800
    by_window = defaultdict(list)
    for r in completed:
        t = int(r["end_time"].replace(tzinfo=dt.timezone.utc).timestamp())
        first = t - t % half_hour
        for start in (first - half_hour, first):
            by_window[start].append(r["duration_s"])
    out = {}
    for start, values in by_window.items():
        values.sort()
        n = len(values)
        out[start] = (n, values[0], *[values[max(1, math.ceil(p * n)) - 1] for p in probs], values[-1])
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_duration_quantiles_match_brute_force(spark, request, folder):
    rides = read_table(spark, request.getfixturevalue(folder), "taxi_rides")
    got = {int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()): tuple(r)[2:]
           for r in taxi.ride_duration_quantiles(rides).collect()}
    expected = brute_duration_quantiles(taxi.completed_rides(rides).collect(), taxi.DURATION_PROBS)
    assert got == expected


def test_duration_quantile_ranks_stay_within_the_sketch_bound(spark):
    # Made-up rides: 3000 completions in one hour with skewed durations,
    # more than the sketch's accuracy, so estimates are approximate.
    rows = []
    for i in range(3000):
        start = dt.datetime(2024, 5, 1, 10, 0) + dt.timedelta(seconds=i)
        end = start + dt.timedelta(seconds=(i * 7919) % 5000 + (40000 if i % 50 == 0 else 0))
        for is_start in (True, False):
            rows.append((i, is_start, start, end, 0.0, 0.0, 0.0, 0.0, 1, 7, 8, end))
    rides = spark.createDataFrame(rows, "ride_id bigint, is_start boolean, start_time timestamp, "
                                  "end_time timestamp, start_lon float, start_lat float, end_lon float, "
                                  "end_lat float, passenger_cnt smallint, taxi_id bigint, driver_id bigint, "
                                  "ingest_time timestamp")
    accuracy = 100
    got = taxi.ride_duration_quantiles(rides, accuracy=accuracy).collect()
    durations = sorted(r["duration_s"] for r in taxi.completed_rides(rides).collect())
    for row in got:
        lo = int(row["window_start"].replace(tzinfo=dt.timezone.utc).timestamp())
        ends = [r for r in rows if not r[1]]
        values = sorted(int((r[3] - r[2]).total_seconds()) for r in ends
                        if lo <= int(r[3].replace(tzinfo=dt.timezone.utc).timestamp()) < lo + 3600)
        n = len(values)
        assert row["n_rides"] == n and row["min_s"] == values[0] and row["max_s"] == values[-1]
        for p in taxi.DURATION_PROBS:
            v = row[f"p{int(round(p * 100))}_s"]
            assert v in durations
            at_or_below = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            assert below <= p * n + n / accuracy and at_or_below >= p * n - n / accuracy
