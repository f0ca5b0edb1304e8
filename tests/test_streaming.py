"""Streaming jobs against their batch forms, including a stop and restart
in the middle of the input."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slidewise.operators.pairing import consume_once, walk_pairs
from slidewise.plans import taxi, words
from slidewise.streaming import arrivals, pairing, revenue
from slidewise.streaming import words as stream_words
from slidewise.streaming.runtime import END_OF_INPUT, run_available

T0 = dt.datetime(2024, 3, 4)


def drop_file(spark, df, folder, i):
    """Add one arrival file to a source folder, newer than the ones before."""
    tmp = os.path.join(folder, f"_tmp{i}")
    df.coalesce(1).write.parquet(tmp)
    name = next(n for n in os.listdir(tmp) if n.endswith(".parquet"))
    target = os.path.join(folder, f"arrival-{i:04d}.parquet")
    os.rename(os.path.join(tmp, name), target)
    stamp = time.time() - 1000 + i
    os.utime(target, (stamp, stamp))


def folders(root, *names):
    return [os.path.join(root, n) for n in names]


@pytest.fixture(scope="module")
def text_batches(spark):
    # Made-up chat-like lines over three bursts, some stamped a little late.
    rng = random.Random(3)
    vocab = ["tu", "Tu", "mi", "velzen", "ob", "x_1", "café", "don't", "ÉTÉ", "zz"]
    batches = []
    t = T0
    for b in range(3):
        rows = []
        for _ in range(120):
            t += dt.timedelta(seconds=rng.randint(0, 4))
            stamp = t - dt.timedelta(seconds=rng.choice([0, 0, 0, 40]))
            rows.append((stamp, " ".join(rng.choice(vocab) for _ in range(rng.randint(0, 6)))))
        rows.append((T0 - dt.timedelta(days=9 * b, seconds=b), "mi tu very late"))
        rows.append((t, None))
        batches.append(spark.createDataFrame(rows, "ts timestamp, value string"))
    return batches


def union_all(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def same(got, expected):
    expected = expected.select(*got.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_word_streams_equal_batch_across_a_restart(spark, scratch, text_batches):
    src, ctl, out_c, ck_c, out_t, ck_t, out_l, ck_l, out_s, ck_s = folders(
        scratch, "src", "ctl", "counts", "ck_counts", "trend", "ck_trend", "live", "ck_live", "sums", "ck_sums")
    os.makedirs(src)
    runs = [
        (stream_words.start_counts, out_c, ck_c, {}),
        (stream_words.start_trending, out_t, ck_t, {}),
        (stream_words.start_counts, out_l, ck_l, {"rank": 2, "report": True}),
        (stream_words.start_totals, out_s, ck_s, {}),
    ]
    drop_file(spark, text_batches[0], src, 0)
    for start, out, ck, kw in runs:
        run_available(start(spark, src, ctl, out, ck, max_files_per_trigger=1, **kw))
    # The jobs stop here and resume from their checkpoints with more input.
    drop_file(spark, text_batches[1], src, 1)
    drop_file(spark, text_batches[2], src, 2)
    for start, out, ck, kw in runs:
        run_available(start(spark, src, ctl, out, ck, max_files_per_trigger=1, **kw))
    # Counts can be read before the input ends; nothing has closed yet.
    lines = union_all(text_batches)
    expected = words.word_count(lines)
    same(stream_words.current_counts(spark, out_l), expected)
    assert stream_words.closed(spark, out_c).count() == 0
    stream_words.flush(spark, ctl)
    for start, out, ck, kw in runs:
        run_available(start(spark, src, ctl, out, ck, max_files_per_trigger=1, **kw))

    same(stream_words.closed(spark, out_c), expected)
    same(stream_words.closed(spark, out_l, stream_words.TOP_SCHEMA), words.top_words(expected))
    same(stream_words.closed(spark, out_t, stream_words.TRENDING_SCHEMA), words.top_words_cascade(expected))
    sums = stream_words.closed(spark, out_s, stream_words.TOTALS_SCHEMA)
    same(sums, words.window_token_totals(lines))
    assert sum(r["n_lines"] for r in sums.collect()) == 6 * lines.where("ts IS NOT NULL").count()
    reported = spark.read.text(os.path.join(out_l, "report", "batch=2")).count()
    changed = words.word_count(text_batches[2]).count()
    assert reported == changed


def test_windows_close_while_the_stream_runs_and_late_lines_are_kept(spark, scratch, text_batches):
    src, ctl, out, ck, trend, ck_trend = folders(scratch, "src", "ctl", "counts", "ck", "trend", "ck_trend")
    os.makedirs(src)
    delay = dt.timedelta(minutes=1)
    seen, newest = [], None
    for i, batch in enumerate(text_batches):
        drop_file(spark, batch, src, i)
        run_available(stream_words.start_counts(spark, src, ctl, out, ck, delay=delay))
        run_available(stream_words.start_trending(spark, src, ctl, trend, ck_trend, delay=delay))
        seen += [(row, newest) for row in words.word_count(batch).collect()]
        newest = max(filter(None, (newest, *[r["ts"] - delay for r in batch.collect() if r["ts"]])))
        done = stream_words.closed(spark, out)
        in_time = {}
        for row, closed in seen:
            if (closed is None or row["window_end"] > closed) and row["window_end"] <= newest:
                in_time[row["window_end"], row["word"]] = in_time.get((row["window_end"], row["word"]), 0) + row["cnt"]
        assert in_time and {(r["window_end"], r["word"]): r["cnt"] for r in done.collect()} == in_time
        regrouped = words.top_words_cascade(done).where(words.F.col("window_end") <= newest)
        same(stream_words.closed(spark, trend, stream_words.TRENDING_SCHEMA), regrouped)
    # No line is lost: what did not count in its window is in the table of late counts.
    both = stream_words.current_counts(spark, out).unionByName(stream_words.late_counts(spark, out))
    total = both.groupBy("window_start", "window_end", "word").agg(words.F.sum("cnt").alias("cnt"))
    assert stream_words.late_counts(spark, out).count() > 0
    same(total, words.word_count(union_all(text_batches)))


def test_arrival_counts_hold_every_word_in_each_of_its_windows(spark, scratch, text_batches):
    src, out, ck = folders(scratch, "src", "out", "ck")
    os.makedirs(src)
    began = dt.datetime.now()
    for i, batch in enumerate(text_batches):
        drop_file(spark, batch, src, i)
        run_available(stream_words.start_arrival_counts(spark, src, out, ck))
    got = stream_words.current_counts(spark, out)
    expected = words.tokenize(union_all(text_batches)).groupBy("word").agg((6 * words.F.count("*")).alias("cnt"))
    same(got.groupBy("word").agg(words.F.sum("cnt").alias("cnt")), expected)
    ends = [r["window_end"] for r in got.collect()]
    assert min(ends) > began and max(ends) <= dt.datetime.now() + dt.timedelta(seconds=30)


FARE_SCHEMA = pairing.FARES_SCHEMA
RIDE_SCHEMA = pairing.RIDES_SCHEMA


def made_up_feeds(spark, n_rides=150, seed=11):
    """Made-up fares and ride events with repeats, late rows and gaps."""
    rng = random.Random(seed)
    fares, rides = [], []
    for ride in range(1, n_rides + 1):
        start = T0 + dt.timedelta(minutes=ride * 3)
        driver = 100 + rng.randint(0, 9)
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            arrive = start + dt.timedelta(minutes=rng.choice([1, 5, 30, 300]), seconds=rng.randint(0, 59))
            shift = dt.timedelta(minutes=rng.choice([0, 0, 0, 12]))
            fares.append((ride, 7, driver, start + shift, "CRD", None, None, Decimal(rng.randint(300, 4000)) / 100, arrive))
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            arrive = start + dt.timedelta(seconds=rng.randint(1, 600))
            rides.append((ride, True, start, dt.datetime(1970, 1, 1), None, None, None, None, 1, 7, driver, arrive))
    return fares, rides


def split_by_arrival(rows, cuts):
    parts = [[] for _ in range(len(cuts) + 1)]
    for r in rows:
        i = sum(1 for c in cuts if r[-1] > c)
        parts[i].append(r)
    return parts


def test_pairing_stream_equals_the_batch_walk_across_a_restart(spark, scratch):
    fares, rides = made_up_feeds(spark)
    # A pair that comes four days late.
    early, arrive = T0 - dt.timedelta(days=4), T0 + dt.timedelta(hours=7)
    fares.append((9001, 7, 105, early, "CRD", None, None, Decimal("12.50"), arrive))
    rides.append((9001, True, early, dt.datetime(1970, 1, 1), None, None, None, None, 1, 7, 105, arrive))
    cuts = [T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=6)]
    f_parts, r_parts = split_by_arrival(fares, cuts), split_by_arrival(rides, cuts)
    fsrc, rsrc, ctl, out, ck, rout, rck = folders(scratch, "fares", "rides", "ctl", "out", "ck", "rev", "rck")
    os.makedirs(fsrc)
    os.makedirs(rsrc)
    args = dict(fares_dir=fsrc, rides_dir=rsrc, control_dir=ctl, out=out, checkpoint=ck,
                order=taxi.TABLE_ARRIVAL, max_files_per_trigger=1)
    for i in range(3):
        drop_file(spark, spark.createDataFrame(f_parts[i], FARE_SCHEMA), fsrc, i)
        drop_file(spark, spark.createDataFrame(r_parts[i], RIDE_SCHEMA), rsrc, i)
        # Each round stops the query and restarts it from its checkpoint.
        pairing.pair_available(spark, **args)
        run_available(revenue.start_revenue(spark, os.path.join(out, "pairs"), rout, rck))
    pairing.flush(spark, ctl)
    pairing.pair_available(spark, **args)
    run_available(revenue.start_revenue(spark, os.path.join(out, "pairs"), rout, rck))

    fare_df = spark.createDataFrame(fares, FARE_SCHEMA)
    ride_df = spark.createDataFrame(rides, RIDE_SCHEMA)
    walk = consume_once(fare_df, ride_df, "ride_id", taxi.TABLE_ARRIVAL)
    expected = sorted((r["_key"], r["fare"]["ingest_time"], r["ride"]["ingest_time"])
                      for r in walk_pairs(walk).collect())
    res = pairing.pair_results(spark, out)
    got = sorted((r["ride_id"], r["fare"]["ingest_time"], r["ride"]["ingest_time"])
                 for r in res["pairs"].collect())
    assert got == expected
    for side in ("fare", "ride"):
        left = walk.where(f"status = 'unmatched' AND side = '{side}'").select(f"{side}.*")
        assert sorted(res[f"unmatched_{side}s"].collect(), key=str) == sorted(left.collect(), key=str)

    close = taxi.close_pairs(walk).select("fare.*")
    top = taxi.top_drivers(taxi.driver_revenue(close))
    streamed = revenue.revenue_results(spark, rout)["top"]
    assert streamed.count() == top.count()
    assert streamed.exceptAll(top).count() == 0


def test_expiring_stream_equals_the_batch_walk(spark, scratch):
    fares, rides = made_up_feeds(spark, seed=5)
    cuts = [T0 + dt.timedelta(hours=4)]
    f_parts, r_parts = split_by_arrival(fares, cuts), split_by_arrival(rides, cuts)
    fsrc, rsrc, ctl, out, ck = folders(scratch, "fares", "rides", "ctl", "out", "ck")
    os.makedirs(fsrc)
    os.makedirs(rsrc)
    for i in range(2):
        drop_file(spark, spark.createDataFrame(f_parts[i], FARE_SCHEMA), fsrc, i)
        drop_file(spark, spark.createDataFrame(r_parts[i], RIDE_SCHEMA), rsrc, i)
    pairing.run_to_end(spark, ctl, fares_dir=fsrc, rides_dir=rsrc, out=out, checkpoint=ck,
                       order=taxi.TABLE_ARRIVAL, timeout_s=600, max_files_per_trigger=1)
    fare_df = spark.createDataFrame(fares, FARE_SCHEMA)
    ride_df = spark.createDataFrame(rides, RIDE_SCHEMA)
    walk = taxi.pair_once_expiring(ride_df, fare_df)
    expected = sorted((r["_key"], r["fare"]["ingest_time"]) for r in walk_pairs(walk).collect())
    res = pairing.pair_results(spark, out)
    got = sorted((r["ride_id"], r["fare"]["ingest_time"]) for r in res["pairs"].collect())
    assert got == expected
    for side in ("fare", "ride"):
        left = walk.where(f"status IN ('expired', 'unmatched') AND side = '{side}'").select(f"{side}.*").drop("_wm")
        assert sorted(res[f"unmatched_{side}s"].collect(), key=str) == sorted(left.collect(), key=str)


def test_only_slots_that_change_are_written(spark, scratch):
    # Made-up records: ride 1 pairs in the second micro-batch, rides 2 and 3 go on waiting, 4 comes and goes.
    schema = arrivals.ordered_schema(spark)
    fare = lambda ride: (ride, 7, 100, T0, "CRD", None, None, Decimal("5.00"), T0)
    event = lambda ride: (ride, True, T0, T0, None, None, None, None, 1, 7, 100, T0)
    batches = [[(i, 0, 1, T0, T0, fare(i), None, 0) for i in (1, 2, 3)],
               [(1, 1, 1, T0, T0, None, event(1), 1), (4, 0, 1, T0, T0, fare(4), None, 1), (4, 1, 2, T0, T0, None, event(4), 1)]]
    for i, rows in enumerate(batches):
        pairing._pair(spark.createDataFrame(rows, schema), i, scratch, None, None)
    slots = spark.read.parquet(os.path.join(scratch, "waiting")).select("batch", "ride_id", "side").collect()
    assert sorted(map(tuple, slots), key=str) == [(0, 1, 0), (0, 2, 0), (0, 3, 0), (1, 1, None)]
    assert sorted(r.ride_id for r in pairing.pair_results(spark, scratch)["pairs"].collect()) == [1, 4]


def test_records_are_handed_on_without_a_shuffle(spark, scratch, monkeypatch):
    # Made-up records: two fares and two events of ride 1, all arriving at the same time.
    fares = [(1, 7, driver, T0, "CRD", None, None, Decimal("5.00"), T0) for driver in (101, 100)]
    rides = [(1, True, T0, T0, None, None, None, None, 1, 7, driver, T0) for driver in (201, 200)]
    both = arrivals._tag(spark.createDataFrame(fares, FARE_SCHEMA), 0, "fare", taxi.TABLE_ARRIVAL).unionByName(
        arrivals._tag(spark.createDataFrame(rides, RIDE_SCHEMA), 1, "ride", taxi.TABLE_ARRIVAL), allowMissingColumns=True)
    end = F.lit(END_OF_INPUT)
    plans, write_once = [], arrivals.write_once
    monkeypatch.setattr(arrivals, "write_once", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write_once(df, path))
    for i, batch in enumerate((both, both.withColumns({"ride_id": F.lit(arrivals.MARKER_KEY), "start_time": end, "ingest_time": end}))):
        arrivals._hand_on(batch, i, scratch, taxi.TABLE_ARRIVAL, exact_clock=False)
    assert len(plans) == 4 and not any("Exchange" in plan for plan in plans)
    ordered = spark.read.schema(arrivals.ordered_schema(spark)).parquet(os.path.join(scratch, "ordered")).where("ride_id = 1")
    pairing._pair(ordered, 0, scratch, None, None, taxi.TABLE_ARRIVAL[1:])
    # Fares come before rides and lower drivers first, so the second fare takes the place of the first.
    pairs = pairing.pair_results(spark, scratch)["pairs"].collect()
    assert [(r.fare.driver_id, r.ride.driver_id) for r in pairs] == [(101, 200)]


def test_a_lagging_feed_pairs_late_and_far_pairs_are_parted(spark, scratch):
    fsrc, rsrc, ctl, out, ck = folders(scratch, "fares", "rides", "ctl", "out", "ck")
    os.makedirs(fsrc)
    os.makedirs(rsrc)
    day = dt.timedelta(days=1)
    fares = [(i, 7, 100, T0 + i * day, "CRD", None, None, Decimal("5.00"), T0 + i * day) for i in (1, 2, 3)]
    # The second ride starts 11 minutes after its fare says; all rides come after the last fare.
    rides = [(i, True, T0 + i * day + dt.timedelta(minutes=11 * (i == 2)), dt.datetime(1970, 1, 1), None, None, None, None,
              1, 7, 100, T0 + i * day) for i in (1, 2, 4)]
    args = dict(fares_dir=fsrc, rides_dir=rsrc, control_dir=ctl, out=out, checkpoint=ck,
                order=taxi.TABLE_ARRIVAL, max_gap_s=600)
    drop_file(spark, spark.createDataFrame(fares, FARE_SCHEMA), fsrc, 0)
    pairing.pair_available(spark, **args)
    assert pairing.pair_results(spark, out)["unmatched_fares"].count() == 0
    drop_file(spark, spark.createDataFrame(rides, RIDE_SCHEMA), rsrc, 0)
    pairing.run_to_end(spark, **args)
    got = taxi.pairing_status(**pairing.pair_results(spark, out)).select("status", "ride_id").collect()
    assert sorted(map(tuple, got)) == [("matched", 1), ("unmatched_fare", 2), ("unmatched_fare", 3),
                                       ("unmatched_ride", 2), ("unmatched_ride", 4)]


def test_repeated_records_pair_as_in_batch_if_one_feed_is_a_day_behind(spark, scratch):
    fares, rides = made_up_feeds(spark, seed=9)
    fsrc, rsrc, ctl, out, ck = folders(scratch, "fares", "rides", "ctl", "out", "ck")
    os.makedirs(fsrc)
    os.makedirs(rsrc)
    args = dict(fares_dir=fsrc, rides_dir=rsrc, control_dir=ctl, out=out, checkpoint=ck,
                order=taxi.TABLE_ARRIVAL, max_files_per_trigger=1)
    cuts = [T0 + dt.timedelta(hours=h) for h in (2, 4, 6)]
    f_parts, r_parts = split_by_arrival(fares, cuts), split_by_arrival(rides, cuts)
    for i in range(6):  # the rides come two files later than the fares of their time
        if i < 4:
            drop_file(spark, spark.createDataFrame(f_parts[i], FARE_SCHEMA), fsrc, i)
        if i >= 2:
            drop_file(spark, spark.createDataFrame(r_parts[i - 2], RIDE_SCHEMA), rsrc, i)
        if i in (1, 3):
            pairing.pair_available(spark, **args)
    pairing.run_to_end(spark, **args)
    walk = taxi.pair_once_walk(spark.createDataFrame(rides, RIDE_SCHEMA), spark.createDataFrame(fares, FARE_SCHEMA))
    same(pairing.pair_results(spark, out)["pairs"], walk_pairs(walk).withColumnRenamed("_key", "ride_id"))


def test_word_totals_of_text_files_across_a_restart(spark, scratch):
    src, out, ck = folders(scratch, "texts", "totals", "ck")
    # Made-up lines; one ends without a newline, one file is plain and one gzipped.
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as f:
        f.write("tu mi tu\n\nÉté tu_1 Tu")
    run_available(stream_words.start_word_totals(spark, stream_words.text_stream(spark, src), out, ck))
    with gzip.open(os.path.join(src, "b.txt.gz"), "wt", encoding="utf-8") as f:
        f.write("mi mi, ob\r\ntu\n")
    run_available(stream_words.start_word_totals(spark, stream_words.text_stream(spark, src), out, ck))
    got = {r["word"]: r["cnt"] for r in stream_words.word_totals(spark, out).collect()}
    assert got == {"tu": 3, "mi": 3, "t": 1, "tu_1": 1, "Tu": 1, "ob": 1}


def test_a_micro_batch_tells_its_busiest_ride_in_one_reading(spark):
    # Made-up records: 20,000 of ride 7 and one each of 1,000 others.
    ids = F.when(F.col("id") < 20000, 7).otherwise(F.col("id"))
    batch = spark.range(21000).select(ids.alias("ride_id"), F.timestamp_seconds("id").alias("clock"))
    first, last, clock, most = pairing._extent(batch)
    assert (first, last, clock.timestamp() % 86400) == (7, 20999, 20999) and 100 < most < 300
    assert tuple(pairing._extent(batch.limit(0))) == (None, None, None, 0)
