"""Sliding time windows aligned to the UTC epoch.

A window of ``size`` starting every ``slide`` holds times ``t`` with
``start <= t < end``; each time falls in about ``size / slide`` windows.

Two plans compute a sliding sum:

* **direct** (the default): ``F.window`` copies each row into its windows
  (``Expand``) inside the map task, a partial hash aggregate combines them
  there, and one shuffle feeds the final aggregate.
* **panes**: rows are first summed into panes of ``gcd(size, slide)``, which are then
  dealt out by stretch of time and share of the keys and summed up in order of time
  where they lie.  It has a second shuffle, but neither carries a row more than once, so it moves
  much less where windows overlap a lot and most keys are rare, as words are.

Both are built-in expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": 86_400_000_000, "week": 604_800_000_000,
}


def duration_us(text: str) -> int:
    """``"30 seconds"``, ``"1 hour"``, ... in microseconds."""
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not m or m.group(2) not in _UNITS_US:
        raise ValueError(f"not a duration: {text!r}")
    return int(m.group(1)) * _UNITS_US[m.group(2)]


def floor_to(ts: Column, step_us: int) -> Column:
    """``ts`` rounded down to a multiple of ``step_us`` since the epoch."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def window_starts_of(pane: Column, size_us: int, slide_us: int) -> Column:
    """Array of the starts (epoch microseconds) of every window holding the
    pane that starts at ``pane``, when panes divide both size and slide."""
    p = F.unix_micros(pane)
    last = p - F.pmod(p, F.lit(slide_us))
    low = p - F.lit(size_us)
    first = low - F.pmod(low, F.lit(slide_us)) + F.lit(slide_us)
    return F.when(first <= last, F.sequence(last, first, F.lit(-slide_us))).otherwise(
        F.array().cast("array<bigint>"))


def sliding_sum(
    df: DataFrame,
    time_col: str,
    keys: list[str],
    measures: dict[str, Column],
    size: str,
    slide: str,
    panes: bool = False,
) -> DataFrame:
    """Sum each measure per window and key.

    Output: ``window_start``, ``window_end``, the keys and one column per
    measure.  Only windows holding at least one row appear.  ``panes``
    picks the plan (see the module notes).
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    names = list(measures)
    if not panes:
        w = F.window(F.col(time_col), size, slide)
        return (
            df.groupBy(w.alias("_w"), *keys)
            .agg(*[F.sum(measures[n]).alias(n) for n in names])
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    *keys, *names)
        )
    return sum_panes(pane_sums(df, time_col, keys, measures, size, slide), keys, {n: F.col(n) for n in names}, size, slide)


def pane_sums(df: DataFrame, time_col: str, keys: list[str], measures: dict[str, Column], size: str, slide: str) -> DataFrame:
    """Sum each measure per key and ``pane``, the start of a stretch of time that lies whole in each of its windows."""
    pane = floor_to(F.col(time_col), math.gcd(duration_us(size), duration_us(slide)))
    return df.groupBy(pane.alias("pane"), *keys).agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])


# Windows that begin in one stretch of time are summed in one place, for each key.
STRETCH_WINDOWS = 20
# Into how many parts the keys of a stretch are dealt.  More spread a busy stretch further; fewer let a ranking
# or total of a window drop more rows before they are shuffled again.
KEY_SHARES = 16


PLACE = ["_stretch", "_share"]


def _stretch_of(start: Column, size_us: int) -> Column:
    return start - F.pmod(start, F.lit(STRETCH_WINDOWS * size_us))


def _deal_out(panes: DataFrame, keys: list[str], size_us: int, step_us: int) -> DataFrame:
    """Rows by ``pane`` in the task of every stretch of time in which one of their windows begins."""
    pane = F.unix_micros("pane")
    first_and_last = F.array(_stretch_of(pane - F.lit(size_us - step_us), size_us), _stretch_of(pane, size_us))
    dealt = panes.select("*", F.explode(F.array_distinct(first_and_last)).alias("_stretch"),
                         F.pmod(F.xxhash64(*keys), F.lit(KEY_SHARES)).alias("_share") if keys else F.lit(0).alias("_share"))
    return dealt.repartition(int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions")), *PLACE)


def sum_panes(panes: DataFrame, keys: list[str], measures: dict[str, Column], size: str, slide: str, within: Column | None = None) -> DataFrame:
    """Sum rows by ``pane`` into windows, in the layout of :func:`sliding_sum`.

    All panes of a key and stretch of time meet in one task.  There each row sums up the panes behind it, and
    gives the windows that it is the last row of, so a window is made once and rows are not copied into it.
    A pane gives a row for each of its windows there, so small partitions are not put together before.

    ``within`` picks what counts, by ``window_end`` and the columns of ``panes``.  It may differ between the windows
    of a row, so rows are then copied into their windows, after the shuffle, and summed there.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    step_us = math.gcd(size_us, slide_us)
    dealt = _deal_out(panes, keys, size_us, step_us)
    if within is None:
        found = _sums_behind(dealt.withColumn("_pane", F.unix_micros("pane")), [*PLACE, *keys], measures, size_us, step_us)
        sums = found.where((F.pmod("_start", F.lit(slide_us)) == 0) & (_stretch_of(F.col("_start"), size_us) == F.col("_stretch")))
    else:
        copies = dealt.select("*", F.explode(window_starts_of(F.col("pane"), size_us, slide_us)).alias("_start")).where(
            _stretch_of(F.col("_start"), size_us) == F.col("_stretch")).withColumn("window_end", F.timestamp_micros(F.col("_start") + F.lit(size_us)))
        sums = copies.where(within).groupBy(*PLACE, "_start", *keys).agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
    return sums.select(F.timestamp_micros("_start").alias("window_start"), F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
                       *keys, *measures)


def total_panes(panes: DataFrame, key: str, measures: dict[str, Column], n_keys: str, size: str, slide: str) -> DataFrame:
    """Sum rows by ``pane`` into windows over all keys, and count in ``n_keys`` the distinct ones that are not null.

    A window has a key once, at the last of its rows there.  How many windows that holds for follows from the
    time of the key's next row, so no row is made for each key and window.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    dealt = _deal_out(panes, [key], size_us, math.gcd(size_us, slide_us)).withColumn("_pane", F.unix_micros("pane"))
    following = F.lead("_pane").over(Window.partitionBy(*PLACE, key).orderBy("_pane"))
    # The latest window in which no row of the key follows; later ones hold the next row too.
    until = F.least(F.col("_pane"), following - F.lit(size_us))
    rows = dealt.withColumn("_until", F.greatest(until, F.col("_pane") - F.lit(size_us)))
    totals = rows.groupBy(*PLACE, "pane", "_until").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()], F.count(key).alias("_keys"))
    copies = totals.withColumn("_start", F.explode(window_starts_of(F.col("pane"), size_us, slide_us))).where(
        _stretch_of(F.col("_start"), size_us) == F.col("_stretch"))
    found = copies.groupBy("_start").agg(*[F.sum(name).alias(name) for name in measures],
                                         F.sum(F.when(F.col("_start") <= F.col("_until"), F.col("_keys")).otherwise(0)).alias(n_keys))
    return found.select(F.timestamp_micros("_start").alias("window_start"),
                        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"), *measures, n_keys)


def _sums_behind(rows: DataFrame, groups: list[str], measures: dict[str, Column], size_us: int, step_us: int) -> DataFrame:
    """The sum of every span of ``size_us`` that begins at a pane, ``_start``, and holds rows of a group."""
    order = Window.partitionBy(*groups).orderBy("_pane")
    behind = [F.struct(*[F.sum(measure).over(order.rangeBetween(-back, 0)).alias(name) for name, measure in measures.items()])
              for back in range(0, size_us, step_us)]
    summed = rows.select(*groups, "_pane", F.lead("_pane").over(order).alias("_next"), F.array(*behind).alias("_behind"))
    spans = summed.select(*groups, "_pane", "_next", F.posexplode("_behind").alias("_steps", "_sums")).withColumn(
        "_start", F.col("_pane") - F.col("_steps") * F.lit(step_us).cast("bigint"))
    is_last = F.col("_next").isNull() | (F.col("_next") >= F.col("_start") + F.lit(size_us))
    return spans.where(is_last).select(*groups, "_start", "_sums.*")


def assign_windows(df: DataFrame, time_col: str, size: str, slide: str) -> DataFrame:
    """Each row once per window holding it, with ``window_start`` and
    ``window_end`` added."""
    w = F.window(F.col(time_col), size, slide)
    return df.select("*", w.alias("_w")).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")
