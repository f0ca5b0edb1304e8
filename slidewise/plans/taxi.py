"""Taxi fleet analytics: pairing fares with ride starts, revenue per driver
over sliding hours and the per-window leaderboard.

Plan shape at scale: one shuffle by ride to pair fares with rides, one by
(window, driver) to sum revenue with a partial aggregate before it, and one
by window end to rank, where a partial ``WindowGroupLimit`` sends at most a
few rows per window and map task.  A fleet account that holds a large share
of all fares is summed map-side before the shuffle, so it never lands in one
task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidewise.functions.fields import format_time
from slidewise.operators.events import start_rides
from slidewise.operators.pairing import (
    SIDE,
    consume_once,
    pair_all,
    pairs_layout,
    side_rows,
    walk_pairs,
)
from slidewise.operators.ranking import collapsed_ties, top_distinct, top_rows
from slidewise.operators.windows import assign_windows, sliding_sum
from slidewise.operators.watermarks import with_watermark_before

REVENUE_SIZE, REVENUE_SLIDE = "1 hour", "30 minutes"
LEADERBOARD_N = 3
# Arrival order of the landed tables: ingest time, fares first, then start
# time and driver.
TABLE_ARRIVAL = ["ingest_time", SIDE, "start_time", "driver_id"]
# Arrival order of the raw feed files: start time, fares first, then position.
FILE_ARRIVAL = ["start_time", SIDE, "file_name", "line_no"]
MATCH_TOLERANCE_S = 600
FARE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls",
                "total_fare", "ingest_time"]
RIDE_COLUMNS = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat", "end_lon",
                "end_lat", "passenger_cnt", "taxi_id", "driver_id", "ingest_time"]


# ---------------------------------------------------------------- pairing

def ride_fare_join(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Every fare with every START ride of the same ride, no time condition."""
    return pair_all(fares, start_rides(rides), "ride_id")


def pair_once_walk(rides: DataFrame, fares: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The consume-once walk of fares and START rides per ride."""
    return consume_once(fares, start_rides(rides), "ride_id", order or TABLE_ARRIVAL)


def pair_once(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Fares and START rides paired one to one in arrival order."""
    return pairs_layout(walk_pairs(pair_once_walk(rides, fares)))


def _arrival_only(df: DataFrame, order: list[str]) -> DataFrame:
    """The key and arrival-order columns of one side.

    A walk that returns only the other side's rows needs no more: statuses
    follow from the sequence of sides per ride, and trimming can only
    reorder rows of this side that tie on every order column, which sit
    next to each other.  The ride-id shuffle then carries a few columns of
    this side instead of whole rows.
    """
    return df.select("ride_id", *[c for c in order if c != SIDE])


def _fare_walk(rides: DataFrame, fares: DataFrame) -> DataFrame:
    return consume_once(fares, _arrival_only(start_rides(rides), TABLE_ARRIVAL), "ride_id", TABLE_ARRIVAL)


def matched_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """The fare of each consume-once pair, fare columns unchanged."""
    return side_rows(_fare_walk(rides, fares), "fare", ["matched"])


def unmatched_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Fares still waiting when all input is seen."""
    return side_rows(_fare_walk(rides, fares), "fare", ["unmatched"])


def unmatched_rides(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """START rides still waiting when all input is seen."""
    walk = consume_once(_arrival_only(fares, TABLE_ARRIVAL), start_rides(rides), "ride_id", TABLE_ARRIVAL)
    return side_rows(walk, "ride", ["unmatched"])


def _walk_fields(walk: DataFrame, *names: str) -> list:
    return [F.coalesce(F.col("fare")[n], F.col("ride")[n]).alias(n) for n in names]


def _status_walk(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """The walk of both sides without the columns that no status needs."""
    return consume_once(_arrival_only(fares, TABLE_ARRIVAL), _arrival_only(start_rides(rides), TABLE_ARRIVAL),
                        "ride_id", TABLE_ARRIVAL)


def reconcile_status(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Every fare and START ride with its walk status."""
    walk = _status_walk(rides, fares)
    return walk.select("side", *_walk_fields(walk, "ride_id", "driver_id", "ingest_time"), "status")


def unmatched_by_window(rides: DataFrame, fares: DataFrame, size: str = REVENUE_SIZE,
                        slide: str = REVENUE_SLIDE) -> DataFrame:
    """Per sliding window and side, rows matched, replaced and unmatched,
    each row placed by its own start time."""
    walk = _status_walk(rides, fares)
    rows = walk.select("side", "status", *_walk_fields(walk, "start_time"))
    counted = sliding_sum(
        rows, "start_time", ["side"],
        {
            "n_matched": F.when(F.col("status") == "matched", 1).otherwise(0).cast("bigint"),
            "n_replaced": F.when(F.col("status") == "replaced", 1).otherwise(0).cast("bigint"),
            "n_unmatched": F.when(F.col("status") == "unmatched", 1).otherwise(0).cast("bigint"),
        },
        size, slide,
    )
    total = F.col("n_matched") + F.col("n_replaced") + F.col("n_unmatched")
    return counted.select("window_end", "side", "n_matched", "n_replaced", "n_unmatched",
                          (F.col("n_unmatched") / total).cast("double").alias("unmatched_share"))


def pair_field_mismatches(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per pair and field among driver, taxi and start time where
    the fare and the ride disagree, both values as text."""
    pairs = walk_pairs(pair_once_walk(rides, fares))
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                text(F.col("fare")[name]).alias("fare_value"),
                text(F.col("ride")[name]).alias("ride_value"),
                (~F.col("fare")[name].eqNullSafe(F.col("ride")[name])).alias("differs"),
            )
            for name, text in (
                ("driver_id", lambda c: c.cast("string")),
                ("taxi_id", lambda c: c.cast("string")),
                ("start_time", format_time),
            )
        ]
    )
    return (
        pairs.select(F.col("_key").alias("ride_id"), F.inline(checks))
        .where("differs")
        .select("ride_id", "field", "fare_value", "ride_value")
    )


def completed_rides(rides: DataFrame) -> DataFrame:
    """Each ride with a START and an END event as one row with its duration.

    One aggregation by ride: the earliest-arriving START and END are
    struct minimums, so no join is needed.
    """
    start = F.struct("ingest_time", "driver_id", "taxi_id", "start_time", "passenger_cnt")
    end = F.struct("ingest_time", "driver_id", "taxi_id", "start_time", "end_time")
    agg = rides.groupBy("ride_id").agg(
        F.min(F.when(F.col("is_start"), start)).alias("s"),
        F.min(F.when(~F.col("is_start"), end)).alias("e"),
    )
    return agg.where(F.col("s").isNotNull() & F.col("e").isNotNull()).select(
        "ride_id",
        F.col("s.driver_id").alias("driver_id"),
        F.col("s.taxi_id").alias("taxi_id"),
        F.col("s.start_time").alias("start_time"),
        F.col("e.end_time").alias("end_time"),
        F.col("s.passenger_cnt").alias("passenger_cnt"),
        (F.unix_seconds(F.col("e.end_time")) - F.unix_seconds(F.col("s.start_time"))).alias("duration_s"),
    )


DURATION_PROBS = (0.5, 0.9, 0.99)
DURATION_ACCURACY = 10_000


def ride_duration_quantiles(rides: DataFrame, size: str = REVENUE_SIZE, slide: str = REVENUE_SLIDE,
                            probs: tuple[float, ...] = DURATION_PROBS,
                            accuracy: int = DURATION_ACCURACY) -> DataFrame:
    """Per sliding window of completion time (the END event's end time), the
    number of completed rides and quantiles of their duration in seconds.

    Quantiles come from ``percentile_approx``, a mergeable sketch built as a
    partial aggregate in each map task, so an hour holding a large share of
    all rides is combined map-side and the shuffle carries one sketch per
    window and task.  With ``accuracy`` a, a returned value's rank is within
    n / a of the exact one; below a rides per window it is exact: the
    smallest duration with at least ``p`` of the window's rides at or below it.
    Output: ``window_start``, ``window_end``, ``n_rides``, ``min_s``, one
    ``p<percent>_s`` column per probability and ``max_s``.
    """
    done = assign_windows(completed_rides(rides), "end_time", size, slide)
    agg = done.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.min("duration_s").alias("min_s"),
        F.percentile_approx("duration_s", list(probs), accuracy).alias("_q"),
        F.max("duration_s").alias("max_s"),
    )
    names = [f"p{int(round(p * 100))}_s" for p in probs]
    return agg.select("window_start", "window_end", "n_rides", "min_s",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "max_s")


def payment_type(col: str = "payment_type"):
    """The payment type as a grouping value: spaces trimmed, upper case, an
    empty value taken as not given (NULL)."""
    t = F.upper(F.trim(F.col(col)))
    return F.when(t != "", t)


def fare_payment_mix(fares: DataFrame, size: str = REVENUE_SIZE, slide: str = REVENUE_SLIDE) -> DataFrame:
    """Per sliding window of fare start time and normalised payment type:
    fares, their share of the window's fares, revenue, tips and tolls (NULL
    amounts as 0).

    One aggregation with a partial sum before the shuffle by window and
    type; the share is a window function over the few aggregated rows of
    each window, so no second pass over the fares.
    """
    zero = F.lit(0).cast("decimal(12,2)")
    mix = sliding_sum(
        fares.select("start_time", payment_type().alias("payment_type"), "total_fare", "tip", "tolls"),
        "start_time", ["payment_type"],
        {"n_fares": F.lit(1).cast("bigint"),
         "revenue": F.coalesce(F.col("total_fare"), zero),
         "tips": F.coalesce(F.col("tip"), zero),
         "tolls": F.coalesce(F.col("tolls"), zero)},
        size, slide,
    )
    per_window = Window.partitionBy("window_end")
    return mix.select(
        "window_start", "window_end", "payment_type", "n_fares",
        (F.col("n_fares") / F.sum("n_fares").over(per_window)).cast("double").alias("fare_share"),
        *[F.col(c).cast("decimal(22,2)").alias(c) for c in ("revenue", "tips", "tolls")],
    )


# ---------------------------------------------------------------- revenue

def driver_revenue(fares: DataFrame, size: str = REVENUE_SIZE, slide: str = REVENUE_SLIDE) -> DataFrame:
    """Sum of ``total_fare`` (NULL as 0) and fare count per driver and window,
    by the fare's driver and start time."""
    out = sliding_sum(
        fares, "start_time", ["driver_id"],
        {"total": F.coalesce(F.col("total_fare"), F.lit(0).cast("decimal(12,2)")),
         "n_fares": F.lit(1).cast("bigint")},
        size, slide,
    )
    return out.select("window_start", "window_end", "driver_id",
                      F.col("total").cast("decimal(22,2)").alias("total"), "n_fares")


def top_drivers(revenue: DataFrame, n: int = LEADERBOARD_N) -> DataFrame:
    """Per window end, the ``n`` largest distinct totals with the smallest
    driver having each."""
    top = top_distinct(revenue.select("window_end", "driver_id", "total"), ["window_end"], "total",
                       "driver_id", n)
    return top.select("window_end", F.col("rnk").cast("int").alias("rnk"), "driver_id", "total")


def top_drivers_ties_kept(revenue: DataFrame, n: int = LEADERBOARD_N) -> DataFrame:
    """Per window end, the first ``n`` rows by total, then driver."""
    top = top_rows(revenue.select("window_end", "driver_id", "total"), ["window_end"],
                   [F.col("total").desc(), F.col("driver_id")], n)
    return top.select("window_end", F.col("rnk").cast("int").alias("rnk"), "driver_id", "total")


def collapsed_tie_drivers(revenue: DataFrame, n: int = LEADERBOARD_N) -> DataFrame:
    """Drivers hidden from the leaderboard only by an equal total of a
    smaller driver id."""
    hidden = collapsed_ties(revenue.select("window_end", "driver_id", "total"), ["window_end"],
                            "total", "driver_id", n, shown_col="shown_driver_id")
    return hidden.select("window_end", F.col("rnk").cast("int").alias("rnk"), "driver_id",
                         "shown_driver_id", "total")


def leaderboard_appearances(top: DataFrame) -> DataFrame:
    """Per driver: leaderboard rows, first places, best total, first window."""
    return top.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count(F.when(F.col("rnk") == 1, 1)).alias("n_first"),
        F.max("total").alias("best_total"),
        F.min("window_end").alias("first_window_end"),
    )


# ---------------------------------------------------------------- time-bounded pairing

def pair_once_expiring(rides: DataFrame, fares: DataFrame, timeout_s: int = MATCH_TOLERANCE_S) -> DataFrame:
    """The consume-once walk where a waiting row expires once the watermark
    (greatest start time of earlier arrivals, both sides, any ride) reaches
    its start time plus ``timeout_s``."""
    starts = start_rides(rides)
    both = fares.select(
        "ingest_time", "start_time", F.struct(*FARE_COLUMNS).alias("fare")
    ).unionByName(
        starts.select("ingest_time", "start_time", F.struct(*RIDE_COLUMNS).alias("ride")),
        allowMissingColumns=True,
    )
    marked = with_watermark_before(both, "ingest_time", "start_time", "_wm")
    f = marked.where(F.col("fare").isNotNull()).select("fare.*", "_wm")
    r = marked.where(F.col("ride").isNotNull()).select("ride.*", "_wm")
    return consume_once(f, r, "ride_id", TABLE_ARRIVAL, timeout_seconds=timeout_s,
                        time_col="start_time", watermark_col="_wm")


def start_gap():
    """Seconds between the start times that fare and ride of a pair report."""
    return F.abs(F.unix_seconds(F.col("fare.start_time")) - F.unix_seconds(F.col("ride.start_time")))


def close_pairs(walk: DataFrame, tolerance_s: int = MATCH_TOLERANCE_S) -> DataFrame:
    """Pairs of a walk whose fare and ride start times are at most
    ``tolerance_s`` apart."""
    return walk_pairs(walk).where(start_gap() <= tolerance_s)


def pairing_status(pairs: DataFrame, unmatched_fares: DataFrame, unmatched_rides: DataFrame) -> DataFrame:
    """Outcomes of a pairing stream as one table.

    ``status`` is ``matched``, ``unmatched_fare`` or ``unmatched_ride``;
    ``driver_id`` is the fare's where there is a fare.
    """
    fare = [F.col("start_time").alias("fare_start_time"), F.lit(None).cast("timestamp").alias("ride_start_time"), "total_fare"]
    ride = [F.lit(None).cast("timestamp").alias("fare_start_time"), F.col("start_time").alias("ride_start_time"),
            F.lit(None).cast("decimal(12,2)").alias("total_fare")]
    return (
        pairs.select(F.lit("matched").alias("status"), "ride_id", "fare.driver_id",
                     F.col("fare.start_time").alias("fare_start_time"),
                     F.col("ride.start_time").alias("ride_start_time"), "fare.total_fare")
        .unionByName(unmatched_fares.select(F.lit("unmatched_fare").alias("status"), "ride_id", "driver_id", *fare))
        .unionByName(unmatched_rides.select(F.lit("unmatched_ride").alias("status"), "ride_id", "driver_id", *ride))
    )


def assign_revenue_windows(df: DataFrame) -> DataFrame:
    return assign_windows(df, "start_time", REVENUE_SIZE, REVENUE_SLIDE)


# SQL over taxi_rides and taxi_fares (DuckDB dialect) stating the pairing
# queries.  The consume-once walk is written as a recursive state machine:
# per ride, step i reads the slot left by step i - 1 and the i-th arrival,
# then waits, replaces or pairs.  Everything after the walk is plain SQL.

_WALK_SQL = """
WITH RECURSIVE
fares AS (SELECT *, row_number() OVER () AS rid FROM taxi_fares),
rides AS (SELECT *, row_number() OVER () AS rid FROM taxi_rides WHERE is_start AND ride_id % 1000 <> 0),
arrivals AS (
  SELECT ride_id, 'fare' AS side, rid,
         row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time, 0, start_time, driver_id,
             taxi_id NULLS FIRST, payment_type NULLS FIRST, tip NULLS FIRST, tolls NULLS FIRST,
             total_fare NULLS FIRST) AS fare_seq,
         ingest_time, start_time, driver_id, 0 AS side_order
  FROM fares
  UNION ALL
  SELECT ride_id, 'ride' AS side, rid,
         row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time, 1, start_time, driver_id,
             end_time NULLS FIRST, start_lon NULLS FIRST, start_lat NULLS FIRST, end_lon NULLS FIRST,
             end_lat NULLS FIRST, passenger_cnt NULLS FIRST, taxi_id NULLS FIRST),
         ingest_time, start_time, driver_id, 1 AS side_order
  FROM rides),
seq AS (
  SELECT ride_id, side, rid,
         row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time, side_order, start_time, driver_id,
                                                          fare_seq) AS i
  FROM arrivals),
walk(ride_id, i, slot_side, slot_rid, kind, side, rid, other_rid) AS (
  SELECT ride_id, 0, NULL::VARCHAR, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::BIGINT, NULL::BIGINT
  FROM (SELECT DISTINCT ride_id FROM seq)
  UNION ALL
  SELECT s.ride_id, s.i,
         CASE WHEN w.slot_side IS NULL OR w.slot_side = s.side THEN s.side END,
         CASE WHEN w.slot_side IS NULL OR w.slot_side = s.side THEN s.rid END,
         CASE WHEN w.slot_side IS NULL THEN 'wait' WHEN w.slot_side = s.side THEN 'replace' ELSE 'pair' END,
         s.side, s.rid, w.slot_rid
  FROM walk w JOIN seq s ON s.ride_id = w.ride_id AND s.i = w.i + 1),
last_step AS (SELECT ride_id, max(i) AS i FROM walk GROUP BY 1),
pairs AS (
  SELECT ride_id, CASE WHEN side = 'fare' THEN rid ELSE other_rid END AS fare_rid,
         CASE WHEN side = 'ride' THEN rid ELSE other_rid END AS ride_rid
  FROM walk WHERE kind = 'pair'),
status AS (
  SELECT side, rid, 'matched' AS status FROM walk WHERE kind = 'pair'
  UNION ALL
  SELECT CASE WHEN side = 'fare' THEN 'ride' ELSE 'fare' END, other_rid, 'matched' FROM walk WHERE kind = 'pair'
  UNION ALL
  SELECT side, other_rid, 'replaced' FROM walk WHERE kind = 'replace'
  UNION ALL
  SELECT w.slot_side, w.slot_rid, 'unmatched' FROM walk w JOIN last_step USING (ride_id, i)
  WHERE w.slot_rid IS NOT NULL)
"""


def _ts(col: str) -> str:
    return f"make_timestamp(epoch_us({col}))"


_FARE_OUT = (f"f.ride_id, f.taxi_id, f.driver_id, {_ts('f.start_time')} AS start_time, f.payment_type, f.tip, "
             f"f.tolls, f.total_fare, {_ts('f.ingest_time')} AS ingest_time")
_RIDE_OUT = (f"r.ride_id, r.is_start, {_ts('r.start_time')} AS start_time, {_ts('r.end_time')} AS end_time, "
             "r.start_lon, r.start_lat, r.end_lon, r.end_lat, r.passenger_cnt, r.taxi_id, r.driver_id, "
             f"{_ts('r.ingest_time')} AS ingest_time")

RIDE_FARE_JOIN_SQL = f"""
SELECT f.ride_id, f.taxi_id AS f_taxi_id, f.driver_id AS f_driver_id, {_ts('f.start_time')} AS f_start_time,
       f.payment_type, f.tip, f.tolls, f.total_fare, {_ts('f.ingest_time')} AS f_ingest_time,
       r.taxi_id AS r_taxi_id, r.driver_id AS r_driver_id, {_ts('r.start_time')} AS r_start_time,
       r.passenger_cnt, {_ts('r.ingest_time')} AS r_ingest_time
FROM taxi_fares f JOIN taxi_rides r ON f.ride_id = r.ride_id
WHERE r.is_start AND r.ride_id % 1000 <> 0
"""

PAIR_ONCE_SQL = _WALK_SQL + f"""
SELECT p.ride_id, f.taxi_id AS f_taxi_id, f.driver_id AS f_driver_id, {_ts('f.start_time')} AS f_start_time,
       f.payment_type, f.tip, f.tolls, f.total_fare, {_ts('f.ingest_time')} AS f_ingest_time,
       r.taxi_id AS r_taxi_id, r.driver_id AS r_driver_id, {_ts('r.start_time')} AS r_start_time,
       r.passenger_cnt, {_ts('r.ingest_time')} AS r_ingest_time
FROM pairs p JOIN fares f ON f.rid = p.fare_rid JOIN rides r ON r.rid = p.ride_rid
"""

MATCHED_FARES_SQL = _WALK_SQL + f"""
SELECT {_FARE_OUT} FROM status s JOIN fares f ON s.side = 'fare' AND s.rid = f.rid WHERE s.status = 'matched'
"""

UNMATCHED_FARES_SQL = _WALK_SQL + f"""
SELECT {_FARE_OUT} FROM status s JOIN fares f ON s.side = 'fare' AND s.rid = f.rid WHERE s.status = 'unmatched'
"""

UNMATCHED_RIDES_SQL = _WALK_SQL + f"""
SELECT {_RIDE_OUT} FROM status s JOIN rides r ON s.side = 'ride' AND s.rid = r.rid WHERE s.status = 'unmatched'
"""

RECONCILE_STATUS_SQL = _WALK_SQL + f"""
SELECT 'fare' AS side, f.ride_id, f.driver_id, {_ts('f.ingest_time')} AS ingest_time, s.status
FROM status s JOIN fares f ON s.side = 'fare' AND s.rid = f.rid
UNION ALL
SELECT 'ride' AS side, r.ride_id, r.driver_id, {_ts('r.ingest_time')} AS ingest_time, s.status
FROM status s JOIN rides r ON s.side = 'ride' AND s.rid = r.rid
"""

PAIR_FIELD_MISMATCHES_SQL = _WALK_SQL + """
SELECT p.ride_id, 'driver_id' AS field, CAST(f.driver_id AS VARCHAR) AS fare_value,
       CAST(r.driver_id AS VARCHAR) AS ride_value
FROM pairs p JOIN fares f ON f.rid = p.fare_rid JOIN rides r ON r.rid = p.ride_rid
WHERE f.driver_id IS DISTINCT FROM r.driver_id
UNION ALL
SELECT p.ride_id, 'taxi_id', CAST(f.taxi_id AS VARCHAR), CAST(r.taxi_id AS VARCHAR)
FROM pairs p JOIN fares f ON f.rid = p.fare_rid JOIN rides r ON r.rid = p.ride_rid
WHERE f.taxi_id IS DISTINCT FROM r.taxi_id
UNION ALL
SELECT p.ride_id, 'start_time', strftime(timezone('UTC', f.start_time), '%Y-%m-%d %H:%M:%S'),
       strftime(timezone('UTC', r.start_time), '%Y-%m-%d %H:%M:%S')
FROM pairs p JOIN fares f ON f.rid = p.fare_rid JOIN rides r ON r.rid = p.ride_rid
WHERE f.start_time IS DISTINCT FROM r.start_time
"""

_REVENUE_SQL = _WALK_SQL + """,
matched AS (SELECT f.* FROM status s JOIN fares f ON s.side = 'fare' AND s.rid = f.rid WHERE s.status = 'matched'),
revenue AS (
  SELECT epoch_us(start_time) - epoch_us(start_time) % 1800000000 + k * 1800000000 AS we, driver_id,
         CAST(sum(coalesce(total_fare, 0)) AS DECIMAL(22,2)) AS total, CAST(count(*) AS BIGINT) AS n_fares
  FROM matched, range(1, 3) AS t(k) GROUP BY ALL),
collapsed AS (
  SELECT we, total, min(driver_id) AS driver_id,
         CAST(row_number() OVER (PARTITION BY we ORDER BY total DESC) AS INTEGER) AS rnk
  FROM revenue GROUP BY we, total),
top AS (SELECT * FROM collapsed WHERE rnk <= 3)
"""

DRIVER_REVENUE_SQL = _REVENUE_SQL + """
SELECT make_timestamp(we - 3600000000) AS window_start, make_timestamp(we) AS window_end, driver_id, total, n_fares
FROM revenue
"""

TOP_DRIVERS_SQL = _REVENUE_SQL + """
SELECT make_timestamp(we) AS window_end, rnk, driver_id, total FROM top
"""

TOP_DRIVERS_TIES_KEPT_SQL = _REVENUE_SQL + """
SELECT make_timestamp(we) AS window_end,
       CAST(row_number() OVER (PARTITION BY we ORDER BY total DESC, driver_id) AS INTEGER) AS rnk,
       driver_id, total
FROM revenue QUALIFY rnk <= 3
"""

COLLAPSED_TIE_DRIVERS_SQL = _REVENUE_SQL + """
SELECT make_timestamp(r.we) AS window_end, t.rnk, r.driver_id, t.driver_id AS shown_driver_id, r.total
FROM revenue r JOIN top t ON r.we = t.we AND r.total = t.total AND r.driver_id <> t.driver_id
"""

DRIVER_LEADERBOARD_APPEARANCES_SQL = _REVENUE_SQL + """
SELECT driver_id, CAST(count(*) AS BIGINT) AS n_windows, CAST(count(*) FILTER (WHERE rnk = 1) AS BIGINT) AS n_first,
       max(total) AS best_total, make_timestamp(min(we)) AS first_window_end
FROM top GROUP BY driver_id
"""

LEADERBOARD_REPORT_SQL = _REVENUE_SQL + """
SELECT make_timestamp(we) AS window_end, rnk,
       'driverId: ' || driver_id || ' total' || chr(65306) || CAST(CAST(total AS FLOAT) AS VARCHAR) || ' at '
       || strftime(make_timestamp(we), '%Y-%m-%d %H:%M:%S') || '.0' AS line
FROM top
"""

UNMATCHED_BY_WINDOW_SQL = _WALK_SQL + """,
placed AS (
  SELECT s.side, s.status, coalesce(f.start_time, r.start_time) AS t
  FROM status s LEFT JOIN fares f ON s.side = 'fare' AND s.rid = f.rid
  LEFT JOIN rides r ON s.side = 'ride' AND s.rid = r.rid),
windows AS (
  SELECT epoch_us(t) - epoch_us(t) % 1800000000 + k * 1800000000 AS we, side, status
  FROM placed, range(1, 3) AS t(k))
SELECT make_timestamp(we) AS window_end, side,
       CAST(count(*) FILTER (WHERE status = 'matched') AS BIGINT) AS n_matched,
       CAST(count(*) FILTER (WHERE status = 'replaced') AS BIGINT) AS n_replaced,
       CAST(count(*) FILTER (WHERE status = 'unmatched') AS BIGINT) AS n_unmatched,
       count(*) FILTER (WHERE status = 'unmatched') / count(*) AS unmatched_share
FROM windows GROUP BY we, side
"""

COMPLETED_RIDES_SQL = """
WITH s AS (
  SELECT ride_id, arg_min(struct_pack(driver_id, taxi_id, start_time, passenger_cnt),
                          struct_pack(ingest_time, driver_id, taxi_id, start_time, passenger_cnt)) AS v
  FROM taxi_rides WHERE is_start GROUP BY 1),
e AS (
  SELECT ride_id, arg_min(end_time, struct_pack(ingest_time, driver_id, taxi_id, start_time, end_time)) AS end_time
  FROM taxi_rides WHERE NOT is_start GROUP BY 1)
SELECT ride_id, v.driver_id, v.taxi_id, make_timestamp(epoch_us(v.start_time)) AS start_time,
       make_timestamp(epoch_us(e.end_time)) AS end_time, v.passenger_cnt,
       CAST((epoch_us(e.end_time) - epoch_us(v.start_time)) // 1000000 AS BIGINT) AS duration_s
FROM s JOIN e USING (ride_id)
"""

# Fares and amounts per sliding hour and normalised payment type.
FARE_PAYMENT_MIX_SQL = """
WITH typed AS (
  SELECT epoch_us(start_time) AS us,
         CASE WHEN upper(trim(payment_type)) <> '' THEN upper(trim(payment_type)) END AS payment_type,
         coalesce(total_fare, 0) AS revenue, coalesce(tip, 0) AS tips, coalesce(tolls, 0) AS tolls
  FROM taxi_fares),
mix AS (
  SELECT us - us % 1800000000 - k * 1800000000 AS ws, payment_type, count(*) AS n_fares,
         sum(revenue) AS revenue, sum(tips) AS tips, sum(tolls) AS tolls
  FROM typed, range(0, 2) AS t(k)
  GROUP BY ALL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end, payment_type,
       n_fares, n_fares / sum(n_fares) OVER (PARTITION BY ws) AS fare_share, revenue, tips, tolls
FROM mix
"""
