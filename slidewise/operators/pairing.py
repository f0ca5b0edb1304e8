"""Pairing fares with rides by key.

Two pairings are offered:

* :func:`pair_all` is the plain equi-join: every fare with every ride of
  the same key.
* :func:`consume_once` walks each key's rows of both sides in arrival order
  with one waiting slot.  A row that finds the slot empty waits; a row of
  the waiting row's side replaces it (the old one is lost); a row of the
  other side pairs with it and empties the slot.  Optionally a waiting row
  expires when a row of its key arrives with a watermark at or past its
  event time plus a timeout.

The walk is sequential per key, but it has a closed form that window
functions compute in one shuffle by key and one sort.  After a row of side
S is handled, the slot holds that row or nothing, so a row that repeats the
previous row's side (or whose predecessor expired) starts a fresh *run*:
the slot holds it whatever came before.  Inside a run sides alternate, so
rows 1-2, 3-4, ... of the run pair up.  An odd row left at the end of a run
was replaced (or expired) by the next row, or is still waiting when it is
the key's last row.  The run start is a running maximum and the partner is
``lead``; nothing is buffered per key beyond what the window operator
spills.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slidewise.session import shared_dir

SIDE = "_side"  # token for the side code inside an ordering list
FARE_SIDE, RIDE_SIDE = 0, 1  # fares sort before rides at equal arrival

MATCHED, REPLACED, UNMATCHED, EXPIRED = "matched", "replaced", "unmatched", "expired"


def pair_all(fares: DataFrame, rides: DataFrame, key: str = "ride_id") -> DataFrame:
    """Every fare with every ride of the same key, in the pair layout."""
    f = fares.select(key, *[F.col(c).alias(f"_f_{c}") for c in fares.columns if c != key])
    r = rides.select(key, *[F.col(c).alias(f"_r_{c}") for c in rides.columns if c != key])
    joined = f.join(r, key)
    return pair_columns(joined, lambda c: F.col(f"_f_{c}"), lambda c: F.col(f"_r_{c}"), key)


def pair_columns(df: DataFrame, fare, ride, key: str = "ride_id") -> DataFrame:
    """The pair layout: fare fields prefixed ``f_``, ride fields ``r_``."""
    return df.select(
        F.col(key).alias("ride_id"),
        fare("taxi_id").alias("f_taxi_id"),
        fare("driver_id").alias("f_driver_id"),
        fare("start_time").alias("f_start_time"),
        fare("payment_type").alias("payment_type"),
        fare("tip").alias("tip"),
        fare("tolls").alias("tolls"),
        fare("total_fare").alias("total_fare"),
        fare("ingest_time").alias("f_ingest_time"),
        ride("taxi_id").alias("r_taxi_id"),
        ride("driver_id").alias("r_driver_id"),
        ride("start_time").alias("r_start_time"),
        ride("passenger_cnt").alias("passenger_cnt"),
        ride("ingest_time").alias("r_ingest_time"),
    )


# A key whose rows pass this many is walked in chunks on many tasks.
HOT_KEY_ROWS = 5_000_000
# Share of rows sampled to find hot keys, and rows per chunk of a hot key.
HOT_KEY_SAMPLE = 0.01
ROWS_PER_CHUNK = 1_000_000


def consume_once(
    fares: DataFrame,
    rides: DataFrame,
    key: str,
    order: list[str],
    timeout_seconds: int | None = None,
    time_col: str | None = None,
    watermark_col: str | None = None,
    hot_key_rows: int | None = HOT_KEY_ROWS,
    sample_fraction: float = HOT_KEY_SAMPLE,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """The consume-once walk of both sides, one output row per input row.

    ``order`` lists columns present on both sides, in priority order, with
    :data:`SIDE` marking where fares-before-rides applies; whole rows break
    any remaining ties so the walk is deterministic.  With
    ``timeout_seconds`` each row needs ``time_col`` (its event time) and
    ``watermark_col`` (the watermark at its arrival).

    Keys found by a sample to hold more than ``hot_key_rows`` rows are cut
    into chunks of about ``rows_per_chunk`` rows in walking order, and the
    chunks are walked in parallel (see :func:`_chunked_walk`);
    ``hot_key_rows=None`` walks every key in one task.

    Output columns: ``_key``, ``side`` (``fare`` or ``ride``), ``fare`` and
    ``ride`` (the row as a struct on its side, NULL on the other), ``status``
    (``matched``, ``replaced``, ``expired`` or ``unmatched`` for a row still
    waiting at the end), and for the first row of each pair
    ``opens_pair`` with the partner in ``next_fare`` / ``next_ride``.
    """
    expiring = timeout_seconds is not None
    extra = [c for c in (time_col, watermark_col) if expiring and c]
    common = [c for c in order if c != SIDE] + [c for c in extra if c not in order]

    def tagged(df: DataFrame, side: int, name: str) -> DataFrame:
        return df.select(
            F.col(key).alias("_key"),
            F.lit(side).alias(SIDE),
            *[F.col(c).alias(f"_o_{c}") for c in common],
            F.struct(*df.columns).alias(name),
        )

    both = tagged(fares, FARE_SIDE, "fare").unionByName(
        tagged(rides, RIDE_SIDE, "ride"), allowMissingColumns=True)
    return walk_once(both, order, timeout_seconds, time_col, watermark_col, hot_key_rows, sample_fraction, rows_per_chunk)


def walk_once(
    both: DataFrame,
    order: list[str],
    timeout_seconds: int | None = None,
    time_col: str | None = None,
    watermark_col: str | None = None,
    hot_key_rows: int | None = HOT_KEY_ROWS,
    sample_fraction: float = HOT_KEY_SAMPLE,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """:func:`consume_once` for rows of both sides in one table: ``_key``, :data:`SIDE`, ``fare``, ``ride``
    and, with ``_o_`` before its name, every column that the order and the timeout need."""
    spec = _WalkSpec(order, timeout_seconds, time_col, watermark_col)
    hot = _hot_keys(both, hot_key_rows, sample_fraction) if hot_key_rows else {}
    if not hot:
        return _finish(_local_walk(both, ["_key"], spec))
    hot_df = both.sparkSession.createDataFrame([(k,) for k in hot], both.select("_key").schema)
    n_chunks = math.ceil(sum(hot.values()) / rows_per_chunk)
    normal = both.join(F.broadcast(hot_df), "_key", "left_anti")
    heavy = both.join(F.broadcast(hot_df), "_key", "left_semi")
    return _finish(_local_walk(normal, ["_key"], spec)).unionByName(
        _chunked_walk(heavy, spec, n_chunks))


class _WalkSpec:
    def __init__(self, order, timeout_seconds, time_col, watermark_col):
        self.order = order
        self.timeout = timeout_seconds
        self.time_col = time_col
        self.watermark_col = watermark_col

    @property
    def expiring(self) -> bool:
        return self.timeout is not None

    def sort_cols(self) -> list[Column]:
        cols = [F.col(SIDE) if c == SIDE else F.col(f"_o_{c}") for c in self.order]
        return [*cols, F.col("fare"), F.col("ride")]

    def deadline(self, t: Column) -> Column:
        return t + F.expr(f"INTERVAL {int(self.timeout)} SECONDS")


def _hot_keys(both: DataFrame, hot_key_rows: int, fraction: float) -> dict:
    """Keys whose sampled count marks them as holding more than
    ``hot_key_rows`` rows, with about how many they hold.  The list is at most rows / ``hot_key_rows``
    long, so it is safe to collect and broadcast."""
    sampled = both.select("_key").sample(withReplacement=False, fraction=fraction, seed=11)
    limit = max(1.0, hot_key_rows * fraction)
    counts = sampled.groupBy("_key").count().where(F.col("count") >= limit)
    return {r["_key"]: r["count"] / fraction for r in counts.collect()}


def _local_walk(both: DataFrame, parts: list[str], spec: _WalkSpec) -> DataFrame:
    """The closed-form walk inside each group of ``parts``, with its
    intermediate columns: row index, run start, boundary and expiry flags
    and the next row."""
    w = Window.partitionBy(*parts).orderBy(*spec.sort_cols())
    boundary = (F.col("_idx") == 1) | (F.lag(SIDE).over(w) == F.col(SIDE))
    expired = F.lit(False)
    if spec.expiring:
        prev_t = F.lag(F.col(f"_o_{spec.time_col}")).over(w)
        expired = F.coalesce(spec.deadline(prev_t) <= F.col(f"_o_{spec.watermark_col}"), F.lit(False))
    walk = (
        both.withColumn("_idx", F.row_number().over(w))
        .withColumn("_expired", expired)
        .withColumn("_boundary", boundary | F.col("_expired"))
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return walk.select(
        "*",
        F.max(F.when(F.col("_boundary"), F.col("_idx"))).over(running).alias("_start"),
        F.lead("_boundary").over(w).alias("_next_boundary"),
        F.lead("_expired").over(w).alias("_next_expired"),
        F.lead("fare").over(w).alias("next_fare"),
        F.lead("ride").over(w).alias("next_ride"),
    )


def _side_name() -> Column:
    return F.when(F.col(SIDE) == FARE_SIDE, F.lit("fare")).otherwise(F.lit("ride"))


def _finish(walk: DataFrame) -> DataFrame:
    """Statuses of a walk whose groups are whole keys."""
    pos = F.col("_idx") - F.col("_start") + 1
    even = (pos % 2) == 0
    last_in_run = F.coalesce(F.col("_next_boundary"), F.lit(True))
    status = (
        F.when(even, F.lit(MATCHED))
        .when(~last_in_run, F.lit(MATCHED))
        .when(F.col("_next_boundary").isNull(), F.lit(UNMATCHED))
        .when(F.col("_next_expired"), F.lit(EXPIRED))
        .otherwise(F.lit(REPLACED))
    )
    return walk.select(
        "_key",
        _side_name().alias("side"),
        "fare",
        "ride",
        status.alias("status"),
        (~even & ~last_in_run).alias("opens_pair"),
        "next_fare",
        "next_ride",
    )


def _chunked_walk(both: DataFrame, spec: _WalkSpec, n_chunks: int) -> DataFrame:
    """The walk of hot keys, cut into ``n_chunks`` chunks of about equal row
    counts in walking order, so a key's rows spread over many tasks even where
    they all come at once.

    Every chunk is walked as if it started with an empty slot.  Only one
    thing crosses a chunk border: whether the chunk's last row is still
    waiting.  If it is, and the next chunk's first row is of the other side
    and does not expire it, the two pair and the parity of the next chunk's
    first run flips.  Whether chunk ``c`` ends with a waiting row is, as a
    function of whether chunk ``c - 1`` did, a constant, the identity or a
    negation, so a running "last constant, then parity of negations" over
    the chunk table (one row per chunk) settles every border.
    """
    spark = both.sparkSession
    chunked = both.repartitionByRange(n_chunks, "_key", *spec.sort_cols()).withColumn("_chunk", F.spark_partition_id())
    # Range borders come from a sample; a written table fixes them for all later steps.
    path = shared_dir(spark, "pairing", "hot_keys", fresh=True)
    chunked.write.parquet(path)
    chunked = spark.read.schema(chunked.schema).parquet(path)
    local = _local_walk(chunked, ["_key", "_chunk"], spec)

    p = F.col("_idx") - F.col("_start") + 1
    t_col = F.col(f"_o_{spec.time_col}") if spec.expiring else F.lit(None).cast("timestamp")
    wm_col = F.col(f"_o_{spec.watermark_col}") if spec.expiring else F.lit(None).cast("timestamp")
    summary = local.groupBy("_key", "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct(F.col(SIDE).alias("side"), wm_col.alias("wm"), "fare", "ride"), "_idx").alias("_first"),
        F.max_by(F.struct(F.col(SIDE).alias("side"), t_col.alias("t"), ((p % 2) == 1).alias("waiting")),
                 "_idx").alias("_last"),
        F.count(F.when(F.col("_boundary") & (F.col("_idx") > 1), 1)).alias("_inner_bounds"),
    )
    w = Window.partitionBy("_key").orderBy("_chunk")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_side, prev_t = F.lag("_last.side").over(w), F.lag("_last.t").over(w)
    expired = F.lit(False)
    if spec.expiring:
        expired = F.coalesce(spec.deadline(prev_t) <= F.col("_first.wm"), F.lit(False))
    chain = summary.select(
        "*",
        expired.alias("_exp"),
        (prev_side.isNotNull() & ~expired & (prev_side != F.col("_first.side"))).alias("_m"),
    )
    single_run = F.col("_inner_bounds") == 0
    is_const = ~(single_run & F.col("_m"))
    waiting_local = F.col("_last.waiting")
    chain = chain.select(
        "*",
        F.last(F.when(is_const, waiting_local), ignorenulls=True).over(running).alias("_const"),
        F.sum(F.when(~is_const & waiting_local, 1).otherwise(0)).over(running).alias("_negs"),
    ).select(
        "*",
        F.max(F.when(is_const, F.col("_negs"))).over(running).alias("_negs_at_const"),
    )
    odd_negs = ((F.col("_negs") - F.coalesce(F.col("_negs_at_const"), F.lit(0))) % 2) == 1
    waiting = F.coalesce(F.col("_const"), F.lit(False)) != odd_negs
    chain = chain.withColumn("_waiting", waiting)
    incoming = F.coalesce(F.lag("_waiting").over(w), F.lit(False))
    border = (
        F.when(~incoming, F.lit(None).cast("string"))
        .when(F.col("_exp"), F.lit(EXPIRED))
        .when(~F.col("_m"), F.lit(REPLACED))
        .otherwise(F.lit(MATCHED))
    )
    chain = chain.select("_key", "_chunk", "_n", (incoming & F.col("_m")).alias("_flip"),
                         border.alias("_border"), "_first")
    chunk_info = chain.select(
        "_key", "_chunk", "_n", "_flip",
        F.lead("_border").over(w).alias("_next_border"),
        F.lead("_first.fare").over(w).alias("_next_first_fare"),
        F.lead("_first.ride").over(w).alias("_next_first_ride"),
        F.lead("_chunk").over(w).isNull().alias("_last_chunk"),
    )
    rows = local.join(chunk_info, ["_key", "_chunk"])
    in_first_run = F.col("_start") == 1
    eff = p + F.when(F.col("_flip") & in_first_run, 1).otherwise(0)
    even = (eff % 2) == 0
    chunk_last = F.col("_idx") == F.col("_n")
    last_in_run = F.coalesce(F.col("_next_boundary"), F.lit(True))
    status = (
        F.when(even, F.lit(MATCHED))
        .when(~last_in_run, F.lit(MATCHED))
        .when(~chunk_last, F.when(F.col("_next_expired"), F.lit(EXPIRED)).otherwise(F.lit(REPLACED)))
        .when(F.col("_last_chunk"), F.lit(UNMATCHED))
        .otherwise(F.col("_next_border"))
    )
    return rows.select(
        "_key",
        _side_name().alias("side"),
        "fare",
        "ride",
        status.alias("status"),
        (~even & (status == MATCHED)).alias("opens_pair"),
        F.when(chunk_last, F.col("_next_first_fare")).otherwise(F.col("next_fare")).alias("next_fare"),
        F.when(chunk_last, F.col("_next_first_ride")).otherwise(F.col("next_ride")).alias("next_ride"),
    )


def walk_pairs(walk: DataFrame) -> DataFrame:
    """One row per pair of a walk: ``_key``, ``fare`` and ``ride`` structs."""
    return walk.where("opens_pair").select(
        "_key",
        F.coalesce("fare", "next_fare").alias("fare"),
        F.coalesce("ride", "next_ride").alias("ride"),
    )


def pairs_and_unmatched(walk: DataFrame) -> DataFrame:
    """What a walk comes to: a row with ``fare`` and ``ride`` for each pair, and one with
    either of them for each record left waiting."""
    opens = F.coalesce("opens_pair", F.lit(False))
    return walk.where(opens | (F.col("status") == UNMATCHED)).select(
        *[F.when(opens, F.coalesce(side, f"next_{side}")).otherwise(F.col(side)).alias(side) for side in ("fare", "ride")])


def pairs_layout(pairs: DataFrame, key: str = "_key") -> DataFrame:
    """Pairs of ``fare`` and ``ride`` structs in the pair layout of
    :func:`pair_all`."""
    return pair_columns(pairs, lambda c: F.col("fare")[c], lambda c: F.col("ride")[c], key)


def side_rows(walk: DataFrame, side: str, statuses: list[str]) -> DataFrame:
    """The original rows of one side whose walk status is in ``statuses``."""
    return walk.where((F.col("side") == side) & F.col("status").isin(*statuses)).select(f"{side}.*")


def record_field(walk_col: str = "fare", other: str = "ride", name: str = "driver_id") -> Column:
    """A field of whichever side a walk row holds."""
    return F.coalesce(F.col(walk_col)[name], F.col(other)[name])
