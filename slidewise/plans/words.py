"""Word analytics on a text-line stream: sliding word counts, per-window
top words, trending words over overlapping windows and window totals.

Plan shape: words are extracted in the JVM (``regexp_extract_all``) and
counted in 5-second panes, partly inside the map task, so a hot word leaves each task as
one row per pane.  Panes are summed into their six 30-second windows after the
shuffle (:func:`slidewise.operators.windows.sum_panes`).  Rankings use
``WindowGroupLimit``, so a window is never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewise.functions.formatting import word_line
from slidewise.functions.text import ASCII_WORD, UNICODE_WORD, words
from slidewise.operators.ranking import top_rows
from slidewise.operators.windows import (
    assign_windows,
    duration_us,
    floor_to,
    pane_sums,
    sliding_sum,
    sum_panes,
    total_panes,
    window_starts_of,
)

WORD_SIZE, WORD_SLIDE = "30 seconds", "5 seconds"
TOP_WORDS_N = 2
# Items each frequent-words sketch tracks; its count error stays below
# 3.5 / 16384 of the window's word occurrences.
SKETCH_ITEMS = 10000


def tokenize(lines: DataFrame, text_col: str = "value", time_col: str = "ts",
             pattern: str = ASCII_WORD) -> DataFrame:
    """One row per word occurrence: ``ts`` and ``word``.

    The time column passes through unchanged, so an event-time watermark
    set on the lines still applies to the words.
    """
    time = F.col(time_col) if time_col == "ts" else F.col(time_col).alias("ts")
    return lines.select(time, F.explode(words(F.col(text_col), pattern)).alias("word"))


def word_count(lines: DataFrame, size: str = WORD_SIZE, slide: str = WORD_SLIDE,
               pattern: str = ASCII_WORD, time_col: str = "ts", text_col: str = "value") -> DataFrame:
    """Occurrences per window and word."""
    tokens = tokenize(lines, text_col, time_col, pattern)
    counts = sliding_sum(tokens, "ts", ["word"], {"cnt": F.lit(1).cast("bigint")}, size, slide, panes=True)
    return counts.select("window_start", "window_end", "word", "cnt")


def _by_count(extra: list[Column] | None = None) -> list[Column]:
    return [F.col("cnt").desc(), *(extra or []), F.col("word").asc()]


def top_words(counts: DataFrame, n: int = TOP_WORDS_N) -> DataFrame:
    """Per window, the ``n`` highest counts, ties by word."""
    top = top_rows(counts, ["window_end"], _by_count(), n)
    return top.select("window_start", "window_end", F.col("rnk").cast("int").alias("rnk"), "word", "cnt")


def top_words_cascade(counts: DataFrame, n: int = TOP_WORDS_N, size: str = WORD_SIZE,
                      slide: str = WORD_SLIDE) -> DataFrame:
    """Top ``n`` count rows over overlapping windows, without merging rows.

    Each count row is stamped at its window end minus 1 microsecond and
    regrouped into windows of ``size`` sliding by ``slide``; each regrouped
    window ranks its rows by count, then source window end (latest first),
    then word.  Only each source window's own top ``n`` can reach a
    regrouped top ``n``, so those are ranked first and only they are copied
    into the regrouped windows.
    """
    return regroup_top(source_top(counts, n), n, size, slide)


def source_top(counts: DataFrame, n: int = TOP_WORDS_N) -> DataFrame:
    """Each window's top ``n`` count rows as ``source_window_end, word, cnt``."""
    return top_rows(counts, ["window_end"], _by_count(), n, "_src_rank").select(
        F.col("window_end").alias("source_window_end"), "word", "cnt")


def regroup_top(rows: DataFrame, n: int = TOP_WORDS_N, size: str = WORD_SIZE,
                slide: str = WORD_SLIDE) -> DataFrame:
    """Regroup source count rows by their stamp (window end minus 1
    microsecond) and keep each regrouped window's top ``n`` rows."""
    stamped = rows.withColumn("_stamp", F.col("source_window_end") - F.expr("INTERVAL 1 MICROSECOND"))
    regrouped = assign_windows(stamped, "_stamp", size, slide)
    top = top_rows(regrouped, ["window_end"], _by_count([F.col("source_window_end").desc()]), n)
    return top.select("window_start", "window_end", F.col("rnk").cast("int").alias("rnk"), "word", "cnt",
                      "source_window_end")


def surging_words(lines: DataFrame, n: int = TOP_WORDS_N, size: str = WORD_SIZE, slide: str = WORD_SLIDE) -> DataFrame:
    """Per window, the ``n`` words furthest above the count that their share of all words leads to expect.

    Excesses are compared as whole numbers, multiplied by the number of all
    word occurrences, so equal ones tie exactly.
    """
    panes = pane_sums(tokenize(lines), "ts", ["word"], {"cnt": F.lit(1).cast("bigint")}, size, slide)
    usual = tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    summed = {"cnt": F.col("cnt")}
    # Usual counts join the panes, which are fewer than their copies in windows.
    counts = sum_panes(panes.join(usual, "word"), ["word", "n_word"], summed, size, slide)
    totals = sum_panes(panes.groupBy("pane").agg(F.sum("cnt").alias("cnt")), [], summed, size, slide)
    return _furthest_above(counts, totals.select("window_end", F.col("cnt").alias("n_window")), usual, n)


def surges(counts: DataFrame, usual: DataFrame, n: int = TOP_WORDS_N) -> DataFrame:
    """:func:`surging_words` from the ``counts`` of windows and the ``usual`` count ``n_word`` of every word."""
    return _furthest_above(counts.join(usual, "word"), counts.groupBy("window_end").agg(F.sum("cnt").alias("n_window")), usual, n)


def _furthest_above(counts: DataFrame, totals: DataFrame, usual: DataFrame, n: int) -> DataFrame:
    """Ranks ``counts``, which have ``n_word``.  Window totals, one small row for each window, are broadcast, so the
    ranking drops most rows of a window before it brings them together."""
    n_all = usual.agg(F.sum("n_word")).scalar()
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    judged = counts.join(F.broadcast(totals), "window_end").withColumn("n_all", n_all).withColumn(
        "excess", whole("cnt") * whole("n_all") - whole("n_word") * whole("n_window"))
    top = top_rows(judged, ["window_end"], [F.col("excess").desc(), F.col("word").asc()], n)
    return top.select("window_start", "window_end", F.col("rnk").cast("int").alias("rnk"), "word", "cnt",
                      (F.col("n_word").cast("double") * F.col("n_window") / F.col("n_all")).alias("expected"))


def word_phrases(lines: DataFrame, text_col: str = "value", pattern: str = UNICODE_WORD) -> DataFrame:
    """Every pair of neighbouring words in a line, and how much more often than by chance they meet.

    Pairs are counted once; how often a word comes first or second is summed from these counts.
    """
    row = words(F.col(text_col), pattern)
    pair = F.arrays_zip(F.slice("row", 1, F.size("row") - 1).alias("first_word"), F.slice("row", 2, F.size("row") - 1).alias("second_word"))
    pairs = lines.select(row.alias("row")).where(F.size("row") > 1).select(F.inline(pair))
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt"))
    n_first = counts.groupBy("first_word").agg(F.sum("cnt").alias("n_first"))
    n_second = counts.groupBy("second_word").agg(F.sum("cnt").alias("n_second"))
    expected = F.col("n_first").cast("double") * F.col("n_second") / counts.agg(F.sum("cnt")).scalar()
    return (counts.join(n_first, "first_word").join(n_second, "second_word")
            .select("first_word", "second_word", "cnt", expected.alias("expected"))
            .withColumn("lift", F.col("cnt") / F.col("expected")))


def line_and_word_counts(lines: DataFrame, size: str = WORD_SIZE, slide: str = WORD_SLIDE) -> DataFrame:
    """:func:`word_count` with one more row for each window, without a word, that counts its lines.

    """
    counts = sliding_sum(lines_and_words(lines), "ts", ["word"], {"cnt": F.lit(1).cast("bigint")}, size, slide, panes=True)
    return counts.select("window_start", "window_end", "word", "cnt")


def lines_and_words(lines: DataFrame) -> DataFrame:
    """For each line one row without a word for itself and one for each word, so the lines are read once."""
    found = F.coalesce(words(F.col("value")), F.array().cast("array<string>"))  # a null line has no words, but counts
    return lines.select("ts", F.explode(F.concat(F.array(F.lit(None).cast("string")), found)).alias("word"))


def token_totals(panes: DataFrame, size: str = WORD_SIZE, slide: str = WORD_SLIDE, within: Column | None = None) -> DataFrame:
    """Lines, word occurrences and distinct words of each window, from the counts of :func:`lines_and_words` by pane.

    ``within`` is that of :func:`slidewise.operators.windows.sum_panes`.
    """
    is_word = F.col("word").isNotNull()
    measures = {"n_lines": F.when(~is_word, F.col("cnt")).otherwise(0), "n_tokens": F.when(is_word, F.col("cnt")).otherwise(0)}
    if within is None:
        return total_panes(panes, "word", measures, "n_words", size, slide)
    counts = sum_panes(panes, ["word"], {"cnt": F.col("cnt")}, size, slide, within)
    return counts.groupBy("window_start", "window_end").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()], F.count("word").alias("n_words"))


def window_token_totals(lines: DataFrame, size: str = WORD_SIZE, slide: str = WORD_SLIDE) -> DataFrame:
    """Per window: lines, word occurrences and distinct words."""
    panes = pane_sums(lines_and_words(lines), "ts", ["word"], {"cnt": F.lit(1).cast("bigint")}, size, slide)
    return token_totals(panes, size, slide)


def approx_top_words(lines: DataFrame, n: int = TOP_WORDS_N, size: str = WORD_SIZE,
                     slide: str = WORD_SLIDE, max_items: int = SKETCH_ITEMS,
                     pattern: str = ASCII_WORD) -> DataFrame:
    """The ``n`` heaviest words per window from bounded-memory sketches.

    Each pane of ``slide`` gets a frequent-items sketch of at most
    ``max_items`` counters (a partial aggregate, merged across map tasks);
    a window merges the sketches of its panes.  Estimates are upper bounds,
    above the true count by less than 3.5/16384 of the window's words with
    the default size; memory per window is fixed whatever the vocabulary.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    tokens = tokenize(lines, pattern=pattern)
    panes = tokens.groupBy(floor_to(F.col("ts"), slide_us).alias("_pane")).agg(
        F.call_function("approx_top_k_accumulate", F.col("word"), F.lit(max_items)).alias("_sketch"))
    windows = panes.select(F.explode(window_starts_of(F.col("_pane"), size_us, slide_us)).alias("_ws"),
                           "_sketch")
    merged = windows.groupBy("_ws").agg(
        F.call_function("approx_top_k_combine", F.col("_sketch"), F.lit(max_items)).alias("_sketch"))
    est = merged.select(
        "_ws",
        F.posexplode(F.call_function("approx_top_k_estimate", F.col("_sketch"), F.lit(n))).alias("_pos", "_item"),
    )
    return est.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
        (F.col("_pos") + 1).cast("int").alias("rnk"),
        F.col("_item.item").alias("word"),
        F.col("_item.count").cast("bigint").alias("est_cnt"),
    )


def word_report(counts: DataFrame, printed_at: Column | None = None) -> DataFrame:
    """Count rows with their printed report line, stamped at print time."""
    stamp = printed_at if printed_at is not None else F.current_timestamp()
    out = counts.withColumn("printed_at", stamp)
    return out.withColumn("line", word_line(F.col("printed_at"), F.col("word"), F.col("cnt")))


# SQL over the text_lines table (DuckDB dialect) stating what the word
# queries return, independently of the plans above: words are extracted per
# line, every occurrence is copied into each of its six windows and counted.

_WORD_ROWS_SQL = """
WITH occurrences AS (
  SELECT epoch_us(ts) AS us, unnest(regexp_extract_all(value, '{pattern}')) AS word
  FROM text_lines),
counted AS (
  SELECT us - us % 5000000 - k * 5000000 AS ws, word, count(*) AS cnt
  FROM occurrences, range(0, 6) AS t(k)
  GROUP BY ALL)
"""

TOKENIZE_SQL = """
SELECT make_timestamp(epoch_us(ts)) AS ts, unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word
FROM text_lines
"""

TOKENIZE_UNICODE_SQL = """
SELECT make_timestamp(epoch_us(ts)) AS ts,
       unnest(regexp_extract_all(value, '[\\p{L}\\p{M}\\p{Nd}_]+')) AS word
FROM text_lines
"""

WORD_PHRASES_SQL = """
WITH rows AS (SELECT regexp_extract_all(value, '[\\p{L}\\p{M}\\p{Nd}_]+') AS w FROM text_lines),
pairs AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM rows WHERE len(w) > 1),
counts AS (SELECT first_word, second_word, count(*) AS cnt FROM pairs GROUP BY ALL),
chance AS (
  SELECT *, CAST(sum(cnt) OVER (PARTITION BY first_word) AS DOUBLE) * CAST(sum(cnt) OVER (PARTITION BY second_word) AS DOUBLE)
            / CAST(sum(cnt) OVER () AS DOUBLE) AS expected
  FROM counts)
SELECT *, cnt / expected AS lift FROM chance
"""

WORD_COUNT_SQL = _WORD_ROWS_SQL.format(pattern="[A-Za-z0-9_]+") + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       word, CAST(cnt AS BIGINT) AS cnt
FROM counted
"""

TOP_WORDS_SQL = _WORD_ROWS_SQL.format(pattern="[A-Za-z0-9_]+") + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, word) AS INTEGER) AS rnk,
       word, CAST(cnt AS BIGINT) AS cnt
FROM counted
QUALIFY rnk <= 2
"""

TOP_WORDS_CASCADE_SQL = _WORD_ROWS_SQL.format(pattern="[A-Za-z0-9_]+") + """,
stamped AS (SELECT ws + 30000000 AS src_end, ws + 30000000 - 1 AS stamp, word, cnt FROM counted),
regrouped AS (
  SELECT stamp - stamp % 5000000 - k * 5000000 AS ws2, src_end, word, cnt
  FROM stamped, range(0, 6) AS t(k))
SELECT make_timestamp(ws2) AS window_start, make_timestamp(ws2 + 30000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws2 ORDER BY cnt DESC, src_end DESC, word) AS INTEGER) AS rnk,
       word, CAST(cnt AS BIGINT) AS cnt, make_timestamp(src_end) AS source_window_end
FROM regrouped
QUALIFY rnk <= 2
"""

WINDOW_TOKEN_TOTALS_SQL = _WORD_ROWS_SQL.format(pattern="[A-Za-z0-9_]+") + """,
line_windows AS (
  SELECT epoch_us(ts) - epoch_us(ts) % 5000000 - k * 5000000 AS ws, count(*) AS n_lines
  FROM text_lines, range(0, 6) AS t(k)
  GROUP BY 1),
token_windows AS (SELECT ws, sum(cnt) AS n_tokens, count(*) AS n_words FROM counted GROUP BY 1)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       CAST(n_lines AS BIGINT) AS n_lines, CAST(coalesce(n_tokens, 0) AS BIGINT) AS n_tokens,
       CAST(coalesce(n_words, 0) AS BIGINT) AS n_words
FROM line_windows LEFT JOIN token_windows USING (ws)
"""

SURGING_WORDS_SQL = _WORD_ROWS_SQL.format(pattern="[A-Za-z0-9_]+") + """,
usual AS (SELECT word, count(*) AS n_word, sum(count(*)) OVER () AS n_all FROM occurrences GROUP BY word),
judged AS (SELECT *, sum(cnt) OVER (PARTITION BY ws) AS n_window FROM counted JOIN usual USING (word))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt * n_all - n_word * n_window DESC, word) AS INTEGER) AS rnk,
       word, CAST(cnt AS BIGINT) AS cnt, CAST(n_word * n_window AS DOUBLE) / CAST(n_all AS DOUBLE) AS expected
FROM judged
QUALIFY rnk <= 2
"""

WORD_TOTALS_SQL = f"SELECT word, count(*) AS cnt FROM ({TOKENIZE_SQL}) GROUP BY word"
