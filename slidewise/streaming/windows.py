"""Sums over event-time windows of a stream, kept in an append-only table.

Each micro-batch sums its own rows and appends one row for each window and key to
``sums/batch=<id>``.  The sum of a window is that of its rows, so it can be read at any time,
and the query itself has no state, however many windows are open.

A window closes once an event is newer than its end by the ``delay``, or at the end of
input.  It is then summed up and written once, by the micro-batch that closes it.
Rows that come for a closed window are late: they go to ``late=true`` below the
micro-batch's folder and change no result, but none is lost (:func:`late_sums`).

Where windows overlap a lot, sums are kept by pane instead (:func:`pane_sums_of`): each row is stored once,
with the time up to which windows had closed when it came, and summed into its windows when they are read.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.windows import duration_us, sum_panes
from slidewise.streaming import marks
from slidewise.streaming.runtime import END_OF_INPUT, exists, write_once

MARK_SCHEMA = "newest timestamp, closed timestamp"


def sums_of(spark: SparkSession, out: str, schema: str, keys: list[str], late: bool = False, last_batch: int | None = None,
            after: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """The sum of every window and key so far, of windows that end in (``after``, ``until``]."""
    path = os.path.join(out, "sums")
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch int, late boolean").option("basePath", path).parquet(path).where(F.col("late") == late)
    if last_batch is not None:
        rows = rows.where(F.col("batch") <= last_batch)
    # Batches mostly hold windows of their own time, so these limits skip the files of most others.
    if after is not None:
        rows = rows.where(F.col("window_end") > F.lit(after))
    if until is not None:
        rows = rows.where(F.col("window_end") <= F.lit(until))
    groups = ["window_start", "window_end", *keys]
    summed = [f for f in spark.createDataFrame([], schema).schema if f.name not in groups]
    found = rows.groupBy(*groups).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in summed])
    return found.select(*groups, *[f.name for f in summed])


def pane_sums_of(spark: SparkSession, out: str, schema: str, keys: list[str], panes: tuple[str, str], late: bool = False,
                 last_batch: int | None = None, after: dt.datetime | None = None, until: dt.datetime | None = None,
                 changed_by: int | None = None, total: Callable[..., DataFrame] | None = None) -> DataFrame:
    """:func:`sums_of` for sums kept by pane, of windows with the size and slide of ``panes``; with
    ``changed_by`` only those to which this micro-batch added.  ``total`` sums up whole windows instead, from rows
    by pane, the size, the slide and what counts (see :func:`slidewise.operators.windows.sum_panes`)."""
    path, (size, slide) = os.path.join(out, "sums"), panes
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    fields = [f for f in spark.createDataFrame([], schema).schema if f.name not in ("window_start", "window_end")]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    rows = spark.read.schema(f"pane timestamp, {columns}, closed timestamp, batch int").option("basePath", path).parquet(path)
    if last_batch is not None:
        rows = rows.where(F.col("batch") <= last_batch)
    limits = F.lit(True)
    if after is not None:
        rows = rows.where(F.col("pane") > F.lit(after) - F.expr(f"INTERVAL {duration_us(size)} MICROSECONDS"))
        limits &= F.col("window_end") > F.lit(after)
    if until is not None:
        rows = rows.where(F.col("pane") < F.lit(until))
        limits &= F.col("window_end") <= F.lit(until)
    within = None
    if late or not rows.where("closed IS NOT NULL").isEmpty():  # else nothing came late, as no window had closed
        came_late = F.coalesce(F.col("window_end") <= F.col("closed"), F.lit(False))
        within = came_late if late else ~came_late
    if total:
        return total(rows, size, slide, within).where(limits)
    measures = {f.name: F.col(f.name) for f in fields if f.name not in keys}
    if changed_by is not None:
        measures["_changed"] = F.when(F.col("batch") == changed_by, 1)
    found = sum_panes(rows, keys, measures, size, slide, within).where(limits)
    if changed_by is not None:
        found = found.where("_changed > 0")
    return found.select("window_start", "window_end", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def late_sums(spark: SparkSession, out: str, schema: str, keys: list[str]) -> DataFrame:
    """What came too late, by window and key."""
    return sums_of(spark, out, schema, keys, late=True)


def add(sums: DataFrame, newest: dt.datetime | None, batch_id: int, out: str, schema: str, keys: list[str], delay: dt.timedelta | None,
        results: Callable[[Callable[..., DataFrame], dt.datetime | None, dt.datetime], dict[str, DataFrame]],
        panes: tuple[str, str] | None = None) -> None:
    """Appends the ``sums`` of a micro-batch, whose newest event is ``newest``, and writes what it closes.

    ``results`` gets a function that reads sums by their window ends, and the range (from, to] of ends that
    close now; it names the tables to write below ``out``.  With ``panes``, a size and a slide, ``sums`` are by pane.
    """
    spark = sums.sparkSession
    mark = marks.before(spark, os.path.join(out, "marks"), batch_id, MARK_SCHEMA)
    newest = max((t for t in (mark.newest, newest) if t is not None), default=None)
    closed = mark.closed
    if newest is not None and newest >= END_OF_INPUT:
        closed = END_OF_INPUT
    elif newest is not None and delay is not None:
        closed = max(t for t in (mark.closed, newest - delay) if t is not None)
    path = os.path.join(out, "sums", f"batch={batch_id}")
    if panes:
        write_once(sums.withColumn("closed", F.lit(mark.closed).cast("timestamp")), path)
    else:
        late = F.lit(False) if mark.closed is None else F.col("window_end") <= F.lit(mark.closed)
        write_once(sums.withColumn("late", late), path, "late")

    def read(after: dt.datetime | None = None, until: dt.datetime | None = None, **kwargs) -> DataFrame:
        limits = dict(last_batch=batch_id, after=after, until=until, **kwargs)
        return pane_sums_of(spark, out, schema, keys, panes, **limits) if panes else sums_of(spark, out, schema, keys, **limits)

    if closed != mark.closed:
        for name, table in results(read, mark.closed, closed).items():
            write_once(table, os.path.join(out, name, f"batch={batch_id}"))
    marks.write(spark, os.path.join(out, "marks"), batch_id, MARK_SCHEMA, newest, closed)
