"""Alerts for overdue rides and the time-range join on streams, and the drivers'
day statement, against plain Python models over made-up feeds."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random
from collections import defaultdict
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F
from test_streaming import FARE_SCHEMA, RIDE_SCHEMA, T0, drop_file, folders, made_up_feeds, split_by_arrival
from walk_model import walk

from slidewise.plans import statement, taxi
from slidewise.sources.lines import read_lines
from slidewise.streaming import joining, overdue, pairing
from slidewise.streaming import words as stream_words
from slidewise.streaming.runtime import run_available

HOUR = dt.timedelta(hours=1)


def ride_event(ride, start, arrives, end=None, driver=7):
    return (ride, end is None, start, end or dt.datetime(1970, 1, 1), None, None, None, None, 1, 7, driver, arrives)


def overdue_by_hand(events):
    starts, ends = {}, {}
    for e in events:
        if e[1]:
            starts[e[0]] = min(starts.get(e[0], (dt.datetime.max,)), (e[11], e[10], e[9], e[2]))
        else:
            ends[e[0]] = min(ends.get(e[0], dt.datetime.max), e[3])
    return {(ride, driver, taxi_id, start, start + 2 * HOUR, ends.get(ride))
            for ride, (_, driver, taxi_id, start) in starts.items() if ride not in ends or ends[ride] > start + 2 * HOUR}


def test_alerts_are_raised_and_withdrawn_across_restarts(spark, scratch):
    src, ctl, out, ck = folders(scratch, "rides", "ctl", "out", "ck")
    os.makedirs(src)
    t = T0
    first = [ride_event(1, t, t), ride_event(2, t, t), ride_event(2, t, t), ride_event(3, t, t, t + 3 * HOUR), ride_event(4, t + 4 * HOUR, t + 4 * HOUR),
             ride_event(8, t, t + HOUR, driver=9)]
    second = [ride_event(1, t, t + 5 * HOUR, t + HOUR),  # in time, but its event comes late
              ride_event(2, t, t + 5 * HOUR, t + 4 * HOUR), ride_event(3, t, t + 5 * HOUR), ride_event(6, t, t + 5 * HOUR, t + HOUR),
              ride_event(8, t + 3 * HOUR, t, driver=5)]  # arrived before the other start of its ride
    third = [ride_event(6, t, t + 6 * HOUR), ride_event(7, t + 30 * HOUR, t + 30 * HOUR), ride_event(8, t + 3 * HOUR, t + 6 * HOUR, t + 4 * HOUR)]
    parts, seen = [first, second, third], []
    for i, part in enumerate(parts):
        drop_file(spark, spark.createDataFrame(part, RIDE_SCHEMA), src, i)
        run_available(overdue.start_watch(spark, src, ctl, out, ck))
        seen += part
        newest = max(e[2] if e[1] else e[3] for e in seen)
        due = {row for row in overdue_by_hand(seen) if row[4] <= newest}
        assert {tuple(r) for r in overdue.alerts(spark, out).collect()} == due
    overdue.flush(spark, ctl)
    run_available(overdue.start_watch(spark, src, ctl, out, ck))
    found = overdue.alerts(spark, out).collect()
    assert len(found) == len({r.ride_id for r in found}) and {tuple(r) for r in found} == overdue_by_hand(seen)
    changes = spark.read.parquet(out)
    assert [r.overdue for r in changes.where("ride_id = 1").orderBy("change").collect()] == [True, False]
    con = duckdb.connect()
    taxi_rides = spark.createDataFrame(seen, RIDE_SCHEMA).toPandas()
    assert taxi_rides.shape[0] == len(seen)
    assert {r[0] for r in con.execute(overdue.OVERDUE_RIDES_SQL).fetchall()} == {r.ride_id for r in found}


def test_each_event_is_kept_once_and_alerts_follow(spark, scratch):
    out, seen, clocks = folders(scratch, "out", "seen", "clocks")
    t = T0
    parts = [[ride_event(1, t, t), ride_event(2, t, t)], [ride_event(3, t + 3 * HOUR, t + 3 * HOUR)], [ride_event(2, t, t + 4 * HOUR, t + HOUR)]]
    for i, part in enumerate(parts):
        overdue._watch(spark.createDataFrame(part, RIDE_SCHEMA), i, out, seen, clocks, 2 * HOUR)
    assert sorted((r.batch, r.ride_id) for r in spark.read.parquet(seen).collect()) == [(0, 1), (0, 2), (1, 3), (2, 2)]
    changes = spark.read.parquet(out).collect()
    assert sorted((r.ride_id, r.change, r.overdue) for r in changes) == [(1, 1, True), (2, 1, True), (2, 2, False)]


def test_range_join_has_the_outcomes_of_the_batch_join(spark, scratch):
    fares, rides = made_up_feeds(spark, seed=3)
    fares, rides = ([*{r[0]: r for r in rows}.values()] for rows in (fares, rides))  # each ride once
    fsrc, rsrc, ctl, out, ck = folders(scratch, "fares", "rides", "ctl", "out", "ck")
    os.makedirs(fsrc)
    os.makedirs(rsrc)
    cuts = [T0 + 4 * HOUR]
    for i, (f, r) in enumerate(zip(split_by_arrival(fares, cuts), split_by_arrival(rides, cuts))):
        drop_file(spark, spark.createDataFrame(f, FARE_SCHEMA), fsrc, i)
        drop_file(spark, spark.createDataFrame(r, RIDE_SCHEMA), rsrc, i)
        query = joining.start_join(spark, fsrc, rsrc, ctl, out, ck)
        run_available(query)
        assert joining.dropped(query) == 0
    pairing.flush(spark, ctl)
    run_available(joining.start_join(spark, fsrc, rsrc, ctl, out, ck))
    got = taxi.pairing_status(**pairing.pair_results(spark, out)).select("status", "ride_id").collect()
    f, r = ({row[0]: row[time] for row in rows} for rows, time in ((fares, 3), (rides, 2)))
    near = {ride for ride in f.keys() & r.keys() if abs(f[ride] - r[ride]) <= dt.timedelta(minutes=10)}
    assert near and f.keys() & r.keys() - near
    assert sorted(map(tuple, got)) == sorted([("matched", i) for i in near] + [("unmatched_fare", i) for i in f.keys() - near]
                                             + [("unmatched_ride", i) for i in r.keys() - near])


def test_day_statement_adds_up_the_walk_by_hand(spark, scratch):
    rng = random.Random(2)
    stamp = lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
    rides, fares = [], []
    for ride in range(990, 1060):
        start = T0 + dt.timedelta(minutes=40 * (ride - 990))
        for _ in range(rng.choice([0, 1, 1, 2])):
            rides.append((start, ride, f"{ride},START,{stamp(start)},1970-01-01 00:00:00,,,,,1,7,{ride % 5}"))
        for _ in range(rng.choice([0, 1, 1, 2])):
            kind, tip, toll, total = rng.choice(["CSH", "csh ", "CRD", "", "CſH"]), rng.choice(["", "1.5"]), rng.choice(["", "2"]), rng.choice(["12.5", "-3", "7.25"])
            fares.append((start, ride, f"{ride},7,{ride % 5},{stamp(start)},{kind},{tip},{toll},{total}"))
    rides.append((T0, 0, "no ride"))
    root = os.path.join(scratch, "feed")
    for name, rows in (("rides", rides), ("fares", fares)):
        for delivery in ("monday", "again"):  # one half of the files comes twice
            for part in range(2 if delivery == "monday" else 1):
                path = os.path.join(root, delivery, "x", f"{name}-{part}.csv.gz")
                os.makedirs(os.path.dirname(path), exist_ok=True)
                with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
                    f.writelines(row[2] + "\n" for row in rows[part::2])
    lines = read_lines(spark, root, deliveries=True)
    assert {r.file_name for r in lines.select("file_name").distinct().collect()} == {f"x/{n}-{i}.csv.gz" for n in ("rides", "fares") for i in (0, 1)}
    assert lines.groupBy("file_name").agg(F.max("line_no").alias("n")).agg(F.sum("n")).first()[0] == len(rides) + len(fares)

    by_ride, text = defaultdict(list), {}
    for side, name, rows in ((0, "fare", fares), (1, "ride", rides[:-1])):
        for part in range(2):
            for copy in range(2 - part):
                for number, (start, ride, line) in enumerate(rows[part::2]):
                    key = (start, side, part, number, copy)
                    by_ride[ride].append((key, {"side": name, "id": key}))
                    text[key] = line
    days = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0), Decimal(0), 0, Decimal(0)])
    for rows in by_ride.values():
        for key, status in walk([row for _, row in sorted(rows, key=lambda r: r[0])])[1].items():
            if key[1] == 0 and status in ("matched", "unmatched"):
                _, _, driver, start, kind, tip, toll, total = text[key].split(",")
                day, tip, toll, total = days[int(driver), dt.date.fromisoformat(start[:10])], *(Decimal(x or 0) for x in (tip, toll, total))
                cash = total if kind in ("CSH", "csh ") else 0
                for i, value in enumerate([1, total, cash, tip, toll, 0, 0] if status == "matched" else [0, 0, 0, 0, 0, 1, total]):
                    day[i] += value
    found = statement.run(spark, root, os.path.join(scratch, "out"), deliveries=True)
    assert {tuple(r) for r in found["statement"].collect()} == {(*key, *values) for key, values in days.items()}
    assert found["unmatched_fares"].count() == sum(day[5] for day in days.values()) > 0


def test_a_backlog_of_text_files_is_taken_by_size_and_archived(spark, scratch):
    src, out, ck, done = folders(scratch, "texts", "totals", "ck", "done")
    os.makedirs(src)
    sizes = [40_000, 100, 100, 100, 40_000, 100]
    for i, size in enumerate(sizes):
        with open(os.path.join(src, f"{i}.txt"), "w") as f:
            f.write("tu mi\n" * (size // 6))
    lines = stream_words.text_stream(spark, src, max_bytes_per_trigger=41_000, archive=done)
    for turn in range(2):  # files are archived by the micro-batch after theirs
        query = stream_words.start_word_totals(spark, lines, out, ck)
        run_available(query)
        if turn == 0:
            read = [p.numInputRows for p in query.recentProgress if p.numInputRows]
            assert len(read) >= 2 and max(read) <= 41_000 // 6 + 1
            with open(os.path.join(src, "last.txt"), "w") as f:
                f.write("tu\n")
    n = sum(size // 6 for size in sizes)
    assert {r.word: r.cnt for r in stream_words.word_totals(spark, out).collect()} == {"tu": n + 1, "mi": n}
    assert any(files for _, _, files in os.walk(done))
