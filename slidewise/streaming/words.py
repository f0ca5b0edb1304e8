"""Word counts, top words and trending words on a text-line stream.

All jobs count the words of each micro-batch by 5-second pane and keep the counts in an
append-only table (:mod:`slidewise.streaming.windows`), so current counts can be read while
the stream runs and late lines still count.  A window's results are written once, when it closes:

* :func:`start_counts`: every count, or the top words of each window,
* :func:`start_totals`: lines, word occurrences and distinct words,
* :func:`start_trending`: the top rows over overlapping windows.

By default windows close at the end of input; with a ``delay`` they close as soon as
the newest line is so much later, and lines that come after that are kept apart.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.functions.text import words as line_words
from slidewise.operators.windows import duration_us, pane_sums
from slidewise.plans import words
from slidewise.session import ensure_utc
from slidewise.streaming import windows
from slidewise.streaming.runtime import (
    END_OF_INPUT,
    end_of_input,
    file_stream,
    is_marker,
    make_dirs,
    read_batches,
    with_control,
    write_once,
)

LINES_SCHEMA = "ts timestamp, value string"
COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, word string, cnt bigint"
TOP_SCHEMA = "window_start timestamp, window_end timestamp, rnk int, word string, cnt bigint"
TRENDING_SCHEMA = f"{TOP_SCHEMA}, source_window_end timestamp"
PANES = (words.WORD_SIZE, words.WORD_SLIDE)
TOTALS_SCHEMA = "window_start timestamp, window_end timestamp, n_lines bigint, n_tokens bigint, n_words bigint"


def line_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines as a stream with ``ts`` and ``value``: the Parquet files arriving in
    a folder, or any streaming DataFrame that has both columns."""
    if isinstance(source, DataFrame):
        return source.select("ts", "value")
    return file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None, archive: str | None = None) -> DataFrame:
    """Lines of the plain or gzipped text files arriving in ``folder``, stamped when they are read.

    A micro-batch takes files up to a number or, so that a backlog of uneven files gives even
    micro-batches, up to so many bytes.  Files that are done are moved to ``archive``, if named.
    """
    options = {"maxFilesPerTrigger": max_files_per_trigger, "maxBytesPerTrigger": max_bytes_per_trigger}
    if archive:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive}
    reader = spark.readStream.options(**{name: value for name, value in options.items() if value})
    return reader.text(make_dirs(spark, folder)).select(F.current_timestamp().alias("ts"), "value")


def start_word_totals(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Occurrences of each word over all lines so far.

    Each micro-batch writes the counts of its own words; see :func:`word_totals`.
    """
    ensure_utc(spark)
    lines = line_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch.select(F.explode(line_words(F.col("value"))).alias("word"))
        write_once(found.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")), os.path.join(out, f"batch={batch_id}"))

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def word_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current total of each word."""
    return read_batches(spark, out, "word string, cnt bigint").groupBy("word").agg(F.sum("cnt").alias("cnt"))


def flush(spark: SparkSession, control_dir: str) -> None:
    """End of input: a line without words, later than any other, closes all windows."""
    end_of_input(control_dir, spark.createDataFrame([(END_OF_INPUT, "")], LINES_SCHEMA))


def _start(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, delay: dt.timedelta | None, available_now: bool,
           results: Callable[..., dict[str, DataFrame]], rows_of=words.tokenize, report: bool = False):
    """Counts the words that ``rows_of`` finds in ``lines`` and writes the ``results`` of the windows that close."""
    ensure_utc(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("ts")).first()[0]
        found = rows_of(batch.where(~is_marker("ts")))
        counts = pane_sums(found, "ts", ["word"], {"cnt": F.lit(1).cast("bigint")}, *PANES)
        windows.add(counts, newest, batch_id, out, COUNTS_SCHEMA, ["word"], delay, results, PANES)
        if report:
            _report(batch.sparkSession, batch_id, out)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _report(spark: SparkSession, batch_id: int, out: str) -> None:
    """Report lines of all counts that a micro-batch has changed."""
    changed = spark.read.schema("pane timestamp").parquet(os.path.join(out, "sums", f"batch={batch_id}"))
    first, last = changed.agg(F.min("pane"), F.max("pane")).first()
    if first is not None:
        size = dt.timedelta(microseconds=duration_us(words.WORD_SIZE))
        counts = windows.pane_sums_of(spark, out, COUNTS_SCHEMA, ["word"], PANES, last_batch=batch_id, after=first, until=last + size, changed_by=batch_id)
        lines = words.word_report(counts).select("line")
        lines.write.mode("overwrite").text(os.path.join(out, "report", f"batch={batch_id}"), compression="gzip")


def start_counts(spark: SparkSession, source: str | DataFrame, control_dir: str, out: str, checkpoint: str,
                 delay: dt.timedelta | None = None, rank: int | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True, report: bool = False):
    """Final counts per window and word to ``out/closed``; with ``rank`` only the top ``rank`` words of each
    window.  With ``report``, the counts that a micro-batch changes are also written as report lines."""
    def results(read, after, until):
        counts = read(after, until)
        return {"closed": words.top_words(counts, rank) if rank else counts}

    lines = with_control(spark, line_stream(spark, source, max_files_per_trigger), control_dir)
    return _start(spark, lines, out, checkpoint, delay, available_now, results, report=report)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """Every count so far, of open and closed windows."""
    return windows.pane_sums_of(spark, out, COUNTS_SCHEMA, ["word"], PANES)


def late_counts(spark: SparkSession, out: str) -> DataFrame:
    """Occurrences that came after their window had closed."""
    return windows.pane_sums_of(spark, out, COUNTS_SCHEMA, ["word"], PANES, late=True)


def start_totals(spark: SparkSession, source: str | DataFrame, control_dir: str, out: str, checkpoint: str,
                 delay: dt.timedelta | None = None, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Lines, word occurrences and distinct words per window to ``out/closed``."""
    lines = with_control(spark, line_stream(spark, source, max_files_per_trigger), control_dir)
    return _start(spark, lines, out, checkpoint, delay, available_now,
                  lambda read, after, until: {"closed": read(after, until, total=words.token_totals)}, words.lines_and_words)


def start_trending(spark: SparkSession, source: str | DataFrame, control_dir: str, out: str, checkpoint: str,
                   delay: dt.timedelta | None = None, n: int = words.TOP_WORDS_N, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Trending words to ``out/closed``.  A regrouped window closes with the last of its source windows,
    whose counts are read again from the table for as many windows as overlap."""
    size = dt.timedelta(microseconds=duration_us(words.WORD_SIZE))

    def results(read, after, until):
        regrouped = words.top_words_cascade(read(after - size if after else None, until), n)
        if after:
            regrouped = regrouped.where(F.col("window_end") > F.lit(after))
        return {"closed": regrouped.where(F.col("window_end") <= F.lit(until))}

    lines = with_control(spark, line_stream(spark, source, max_files_per_trigger), control_dir)
    return _start(spark, lines, out, checkpoint, delay, available_now, results)


def closed(spark: SparkSession, out: str, schema: str = COUNTS_SCHEMA) -> DataFrame:
    """The results of all windows closed so far."""
    return read_batches(spark, os.path.join(out, "closed"), schema)


def start_arrival_counts(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Word counts over sliding windows of arrival wall-clock time; see :func:`current_counts`.

    Each line is stamped with the time of its micro-batch, as a live socket job
    counts by processing time.
    """
    lines = line_stream(spark, source, max_files_per_trigger).select(F.current_timestamp().alias("ts"), "value")
    return _start(spark, lines, out, checkpoint, None, available_now, lambda read, after, until: {})
