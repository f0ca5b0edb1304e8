"""Published and corrected leaderboards against a plain Python model, over made-up pairs."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from slidewise.streaming import revisions
from slidewise.streaming.pairing import FARES_SCHEMA, RIDES_SCHEMA, _struct_type
from slidewise.streaming.runtime import END_OF_INPUT, run_available

T0 = dt.datetime(2024, 3, 4)
HALF = dt.timedelta(minutes=30)


def pair(ride, driver, start, done, total):
    fare = (ride, 7, driver, start, "CSH", None, None, None if total is None else Decimal(total), done)
    return (ride, fare, (ride, True, start, start, None, None, None, None, 1, 7, driver, start))


def board(sums):
    """The three largest totals, each with its smallest driver."""
    best = {}
    for driver, total in sorted(sums.items(), reverse=True):
        best[total] = driver
    return [(best[total], total) for total in sorted(best, reverse=True)[:3]]


def by_hand(pairs, delay):
    first, final = defaultdict(lambda: defaultdict(Decimal)), defaultdict(lambda: defaultdict(Decimal))
    for _, fare, _ in pairs:
        driver, start, total, done = fare[2], fare[3], fare[7] or Decimal(0), fare[8]
        mark = max((f[3] for _, f, _ in pairs if f[8] < done), default=dt.datetime.min + delay) - delay
        pane = T0 + (start - T0) // HALF * HALF
        for end in (pane + HALF, pane + 2 * HALF):
            final[end][driver] += total
            if end > mark:
                first[end][driver] += total
    rows = set()
    for end in final:
        old, new = board(first[end]), board(final[end])
        for i in range(max(len(old), len(new))):
            a, b = ((x[i] if i < len(x) else (None, None)) for x in (old, new))
            rows.add((end, i + 1, *a, *b, a != b))
    return rows


@pytest.mark.parametrize("delay", [dt.timedelta(0), dt.timedelta(minutes=45)])
def test_leaderboards_are_published_early_and_corrected(spark, scratch, delay):
    rng = random.Random(5)
    source, out, checkpoint = (os.path.join(scratch, name) for name in ("pairs", "out", "ck"))
    pairs = []
    for ride in range(200):
        start = T0 + dt.timedelta(minutes=2 * ride)
        done = start + dt.timedelta(minutes=rng.choice([1, 1, 1, 8, 50, 200]))
        # Few different amounts, so that totals tie; some are missing and some are taken back.
        pairs.append(pair(ride, rng.randrange(6), start, done, rng.choice(["5.00", "10.00", "10.00", "-5.00", None])))
    pairs.sort(key=lambda p: p[1][8])
    schema = f"ride_id bigint, fare {_struct_type(spark, FARES_SCHEMA)}, ride {_struct_type(spark, RIDES_SCHEMA)}"
    cuts = [0, next(i for i in range(90, 200) if pairs[i][1][8] != pairs[i - 1][1][8]), 200]
    parts = [pairs[a:b] for a, b in zip(cuts, cuts[1:])] + [[pair(-1, -1, END_OF_INPUT, END_OF_INPUT, None)]]
    expected = by_hand(pairs, delay)
    for i, part in enumerate(parts):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(source, f"batch={i}"))
        run_available(revisions.start_revisions(spark, source, out, checkpoint, delay))
        found = {tuple(r) for r in revisions.leaderboard_revisions(spark, out).collect()}
        # What is published first stays, while the stream goes on.
        assert found and {r[:4] for r in found if r[2] is not None} <= {r[:4] for r in expected}
    assert found == expected
    assert any(r[-1] for r in expected)
    versions = revisions.published(spark, out, "first")
    assert versions.count() == versions.select("window_end").distinct().count()
