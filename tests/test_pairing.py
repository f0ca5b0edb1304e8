"""The consume-once walk against a single-slot state machine."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from slidewise.operators import pairing
from slidewise.operators.events import start_rides
from slidewise.operators.pairing import SIDE, consume_once, walk_pairs
from slidewise.plans import taxi
from slidewise.sources.tables import read_table
from walk_model import walk

T0 = dt.datetime(2024, 1, 1)


def side_frames(spark, rows, with_time=False):
    """Fare and ride frames of ``rows``: (key, seq, side, id[, t, wm])."""
    schema = "key long, seq long, id long" + (", t timestamp, wm timestamp" if with_time else "")
    fares = [r[:2] + (r[3],) + tuple(r[4:]) for r in rows if r[2] == "fare"]
    rides = [r[:2] + (r[3],) + tuple(r[4:]) for r in rows if r[2] == "ride"]
    return spark.createDataFrame(fares, schema), spark.createDataFrame(rides, schema)


def spark_walk(spark, rows, timeout=None, **split):
    fares, rides = side_frames(spark, rows, timeout is not None)
    kwargs = dict(split)
    if timeout is not None:
        kwargs.update(timeout_seconds=timeout, time_col="t", watermark_col="wm")
    w = consume_once(fares, rides, "key", ["seq", SIDE], **kwargs)
    pairs = sorted((r["fare"]["id"], r["ride"]["id"]) for r in walk_pairs(w).collect())
    status = {(r["fare"] or r["ride"])["id"]: r["status"] for r in w.collect()}
    return pairs, status


def model_walk(rows, timeout=None):
    by_key = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        d = {"side": r[2], "id": r[3]}
        if timeout is not None:
            d["t"], d["wm"] = r[4], r[5]
        by_key[r[0]].append(d)
    pairs, status = [], {}
    for key_rows in by_key.values():
        p, s = walk(key_rows, None if timeout is None else dt.timedelta(seconds=timeout))
        pairs += p
        status.update(s)
    return sorted(pairs), status


def test_documented_sequences(spark):
    seqs = {"FR": [("F1", "R1")], "FFR": [("F2", "R1")], "FRR": [("F1", "R1")],
            "FRRF": [("F1", "R1"), ("F2", "R2")]}
    rows, ids = [], {}
    for k, seq in enumerate(seqs):
        counts = {"F": 0, "R": 0}
        for i, s in enumerate(seq):
            counts[s] += 1
            rid = len(ids)
            ids[rid] = (k, f"{s}{counts[s]}")
            rows.append((k, i, "fare" if s == "F" else "ride", rid))
    pairs, status = spark_walk(spark, rows)
    got = defaultdict(list)
    for f, r in pairs:
        got[ids[f][0]].append((ids[f][1], ids[r][1]))
    assert [sorted(got[k]) for k in range(len(seqs))] == [sorted(v) for v in seqs.values()]
    by_name = {ids[i]: s for i, s in status.items()}
    assert by_name[(1, "F1")] == "replaced"
    assert by_name[(2, "R2")] == "unmatched"


def test_every_short_sequence_matches_the_state_machine(spark):
    rows, rid = [], 0
    key = 0
    for n in range(1, 9):
        for seq in itertools.product("FR", repeat=n):
            for i, s in enumerate(seq):
                rows.append((key, i, "fare" if s == "F" else "ride", rid))
                rid += 1
            key += 1
    assert spark_walk(spark, rows) == model_walk(rows)


# Every key counts as hot; chunks of a few rows cut the keys at ever other places.
SPLIT_EVERY_KEY = [dict(hot_key_rows=1, sample_fraction=1.0, rows_per_chunk=5),
                   dict(hot_key_rows=1, sample_fraction=1.0, rows_per_chunk=7)]


def all_sequences(max_len):
    rows, rid, key = [], 0, 0
    for n in range(1, max_len + 1):
        for seq in itertools.product("FR", repeat=n):
            for i, s in enumerate(seq):
                rows.append((key, i, "fare" if s == "F" else "ride", rid))
                rid += 1
            key += 1
    return rows


@pytest.mark.parametrize("split", SPLIT_EVERY_KEY)
def test_chunked_hot_keys_match_the_state_machine(spark, split):
    rows = all_sequences(8)
    assert spark_walk(spark, rows, **split) == model_walk(rows)


def random_timed_rows(seed, n_keys=300, max_rows=7):
    rng = random.Random(seed)
    rows, rid = [], 0
    for key in range(n_keys):
        t = T0
        for i in range(rng.randint(1, max_rows)):
            t = t + dt.timedelta(minutes=rng.randint(0, 9))
            wm = None if rng.random() < 0.1 else t + dt.timedelta(minutes=rng.randint(-5, 25))
            rows.append((key, i, rng.choice(["fare", "ride"]), rid, t, wm))
            rid += 1
    return rows


@pytest.mark.parametrize("split", SPLIT_EVERY_KEY)
def test_chunked_hot_keys_with_expiry_match_the_state_machine(spark, split):
    rows = random_timed_rows(23, n_keys=200, max_rows=12)
    assert spark_walk(spark, rows, timeout=600, **split) == model_walk(rows, timeout=600)


def test_one_hot_key_among_small_ones(spark):
    rng = random.Random(5)
    rows = [(0, i, rng.choice(["fare", "ride"]), i) for i in range(400)]
    rows += [(k, j, s, 1000 + 2 * k + j) for k in range(1, 60) for j, s in enumerate(["fare", "ride"])]
    split = dict(hot_key_rows=100, sample_fraction=1.0, rows_per_chunk=37)
    assert spark_walk(spark, rows, **split) == model_walk(rows)


def test_expiry_matches_the_state_machine(spark):
    rng = random.Random(7)
    rows, rid = [], 0
    for key in range(300):
        t = T0
        for i in range(rng.randint(1, 7)):
            t = t + dt.timedelta(minutes=rng.randint(0, 9))
            wm = None if rng.random() < 0.1 else t + dt.timedelta(minutes=rng.randint(-5, 25))
            rows.append((key, i, rng.choice(["fare", "ride"]), rid, t, wm))
            rid += 1
    assert spark_walk(spark, rows, timeout=600) == model_walk(rows, timeout=600)


def test_pair_once_on_the_tables_matches_the_state_machine(spark, small):
    rides = read_table(spark, small, "taxi_rides")
    fares = read_table(spark, small, "taxi_fares")
    got = taxi.pair_once(rides, fares)
    cols = ["ride_id", "f_driver_id", "f_start_time", "total_fare", "f_ingest_time", "r_driver_id",
            "r_start_time", "r_ingest_time"]
    got_rows = sorted(tuple(r) for r in got.select(*cols).collect())

    starts = [r for r in rides.collect() if r["is_start"] and r["ride_id"] % 1000 != 0]
    all_fares = fares.collect()
    by_key = defaultdict(list)
    for r in all_fares:
        by_key[r["ride_id"]].append(("fare", r))
    for r in starts:
        by_key[r["ride_id"]].append(("ride", r))
    expected = []
    for key, items in by_key.items():
        items.sort(key=lambda x: (x[1]["ingest_time"], 0 if x[0] == "fare" else 1,
                                  x[1]["start_time"], x[1]["driver_id"]))
        model_rows = [{"side": s, "id": i} for i, (s, _) in enumerate(items)]
        pairs, _ = walk(model_rows)
        for fi, ri in pairs:
            f, r = items[fi][1], items[ri][1]
            expected.append((key, f["driver_id"], f["start_time"], f["total_fare"], f["ingest_time"],
                             r["driver_id"], r["start_time"], r["ingest_time"]))
    assert got_rows == sorted(expected)


def test_statuses_add_up(spark, medium):
    rides = read_table(spark, medium, "taxi_rides")
    fares = read_table(spark, medium, "taxi_fares")
    counts = {(r["side"], r["status"]): r["count"]
              for r in taxi.reconcile_status(rides, fares).groupBy("side", "status").count().collect()}
    n_fares = fares.count()
    n_rides = start_rides(rides).count()
    assert sum(v for (s, _), v in counts.items() if s == "fare") == n_fares
    assert counts[("fare", "matched")] == counts[("ride", "matched")]
    assert sum(v for (s, _), v in counts.items() if s == "ride") == n_rides


def test_unique_keys_pair_like_the_join(spark):
    rows = [(k, 0, "fare", 2 * k) for k in range(50)] + [(k, 1, "ride", 2 * k + 1) for k in range(0, 50, 2)]
    pairs, status = spark_walk(spark, rows)
    assert pairs == [(2 * k, 2 * k + 1) for k in range(0, 50, 2)]
    assert sum(1 for s in status.values() if s == "unmatched") == 25


def test_pair_field_mismatches_report_text_values(spark):
    t = dt.datetime(2024, 3, 4, 1, 2, 3)
    fares = spark.createDataFrame(
        [(1, 7, 11, t, "CSH", None, None, None, t)],
        "ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, "
        "tip decimal(12,2), tolls decimal(12,2), total_fare decimal(12,2), ingest_time timestamp")
    rides = spark.createDataFrame(
        [(1, True, t + dt.timedelta(seconds=60), dt.datetime(1970, 1, 1), None, None, None, None, 1, 7, 12,
          t + dt.timedelta(seconds=1))],
        "ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, "
        "start_lat float, end_lon float, end_lat float, passenger_cnt smallint, taxi_id long, "
        "driver_id long, ingest_time timestamp")
    got = sorted(tuple(r) for r in taxi.pair_field_mismatches(rides, fares).collect())
    assert got == [(1, "driver_id", "11", "12"), (1, "start_time", "2024-03-04 01:02:03", "2024-03-04 01:03:03")]


def test_walk_plan_shuffles_once_by_key(spark, small):
    rides = read_table(spark, small, "taxi_rides")
    fares = read_table(spark, small, "taxi_fares")
    plan = taxi.pair_once(rides, fares)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("split", SPLIT_EVERY_KEY)
def test_rows_without_a_time_come_first_in_split_keys(spark, split):
    rows = [(1, None, "fare", 1), (1, 1, "fare", 2), (1, 2, "ride", 3), (1, 6, "ride", 4)]
    split = {**split, "rows_per_chunk": 2}
    assert spark_walk(spark, rows, **split) == spark_walk(spark, rows)


def test_a_burst_of_one_key_is_cut_into_equal_chunks(spark, monkeypatch):
    # All rows but a few share one moment, so only whole rows tell them apart.
    rows = [(0, 5 if i < 380 else i, "fare" if i % 3 else "ride", i) for i in range(400)]
    sizes = []
    local_walk = pairing._local_walk

    def seen(both, parts, spec):
        if "_chunk" in parts:
            sizes.extend(r["count"] for r in both.groupBy(*parts).count().collect())
        return local_walk(both, parts, spec)

    monkeypatch.setattr(pairing, "_local_walk", seen)
    got = spark_walk(spark, rows, hot_key_rows=100, sample_fraction=1.0, rows_per_chunk=50)
    assert len(sizes) == 8 and max(sizes) < 100
    monkeypatch.undo()
    assert got == spark_walk(spark, rows)


def test_statuses_shuffle_only_keys_and_arrival_columns(spark, small):
    rides, fares = read_table(spark, small, "taxi_rides"), read_table(spark, small, "taxi_fares")
    plan = taxi.reconcile_status(rides, fares)._jdf.queryExecution().executedPlan().toString()
    assert "payment_type" not in plan and "start_lon" not in plan
