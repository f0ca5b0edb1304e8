"""Word extraction, sliding counts, rankings and sketches."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from slidewise.functions.text import UNICODE_WORD
from slidewise.plans import words
from slidewise.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1)
LINES_SCHEMA = "ts timestamp, value string"


def lines(spark, rows):
    return spark.createDataFrame([(T0 + dt.timedelta(seconds=s), v) for s, v in rows], LINES_SCHEMA)


def end_s(ts):
    return int((ts - T0).total_seconds())


def test_ascii_words_split_on_everything_else(spark):
    df = lines(spark, [(0, "Hello, hello_1 café 学习 don't  x")])
    assert [r["word"] for r in words.tokenize(df).collect()] == ["Hello", "hello_1", "caf", "don", "t", "x"]


def test_unicode_words_keep_letters_of_every_script(spark):
    df = lines(spark, [(0, "café поток 学习 don't 😀x naïve")])
    got = [r["word"] for r in words.tokenize(df, pattern=UNICODE_WORD).collect()]
    assert got == ["café", "поток", "学习", "don", "t", "x", "naïve"]


def test_empty_and_blank_lines_give_no_words(spark):
    assert words.tokenize(lines(spark, [(0, ""), (1, "  \t ")])).count() == 0


GOLDEN = [(0, "a a a b"), (6, "b c, c")]


def test_golden_counts(spark):
    got = defaultdict(dict)
    for r in words.word_count(lines(spark, GOLDEN)).collect():
        got[end_s(r["window_end"])][r["word"]] = r["cnt"]
        assert end_s(r["window_end"]) - end_s(r["window_start"]) == 30
    assert got[5] == {"a": 3, "b": 1}
    for e in (10, 15, 20, 25, 30):
        assert got[e] == {"a": 3, "b": 2, "c": 2}
    assert got[35] == {"b": 1, "c": 2}
    assert set(got) == {5, 10, 15, 20, 25, 30, 35}


def test_golden_top_words(spark):
    top = words.top_words(words.word_count(lines(spark, GOLDEN)))
    got = defaultdict(list)
    for r in top.orderBy("window_end", "rnk").collect():
        got[end_s(r["window_end"])].append((r["word"], r["cnt"]))
    assert got[5] == [("a", 3), ("b", 1)]
    assert got[20] == [("a", 3), ("b", 2)]
    assert got[35] == [("c", 2), ("b", 1)]


def test_golden_cascade(spark):
    top = words.top_words_cascade(words.word_count(lines(spark, GOLDEN)))
    got = defaultdict(list)
    for r in top.orderBy("window_end", "rnk").collect():
        got[end_s(r["window_end"])].append((r["word"], r["cnt"]))
    assert got[5] == [("a", 3), ("b", 1)]
    for e in (10, 15, 20, 25, 30, 35, 40, 45, 50):
        assert got[e] == [("a", 3), ("a", 3)], e
    assert got[55] == [("a", 3), ("c", 2)]
    assert got[60] == [("c", 2), ("b", 1)]
    assert set(got) == set(range(5, 65, 5))


def test_counts_match_brute_force_on_the_table(spark, small):
    table = read_table(spark, small, "text_lines", ["ts", "value"])
    got = {(int(r["e"]), r["word"]): r["cnt"] for r in
           words.word_count(table).selectExpr("unix_micros(window_end) e", "word", "cnt").collect()}
    expected = Counter()
    for r in table.selectExpr("unix_micros(ts) us", "value").collect():
        pane = r["us"] - r["us"] % 5_000_000
        for word in re.findall(r"[A-Za-z0-9_]+", r["value"]):
            for k in range(6):
                expected[(pane - 5_000_000 * k + 30_000_000, word)] += 1
    assert expected
    assert got == dict(expected)


def test_window_totals_add_up(spark, small):
    table = read_table(spark, small, "text_lines", ["ts", "value"])
    counts = words.word_count(table)
    totals = {r["window_end"]: r for r in words.window_token_totals(table).collect()}
    per_window = defaultdict(lambda: [0, 0])
    for r in counts.collect():
        per_window[r["window_end"]][0] += r["cnt"]
        per_window[r["window_end"]][1] += 1
    for end, (n_tokens, n_words) in per_window.items():
        assert (totals[end]["n_tokens"], totals[end]["n_words"]) == (n_tokens, n_words)
    assert sum(r["n_lines"] for r in totals.values()) == 6 * table.count()


def test_window_totals_count_null_lines(spark):
    totals = words.window_token_totals(lines(spark, [(0, "a b a"), (1, None), (2, "")])).collect()
    assert {(r["n_lines"], r["n_tokens"], r["n_words"]) for r in totals} == {(3, 3, 2)}


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_sketch_estimates_stay_within_bounds(spark, folder, request):
    table = read_table(spark, request.getfixturevalue(folder), "text_lines", ["ts", "value"])
    counts = defaultdict(dict)
    for r in words.word_count(table).collect():
        counts[r["window_end"]][r["word"]] = r["cnt"]
    est = defaultdict(list)
    for r in words.approx_top_words(table).collect():
        est[r["window_end"]].append((r["rnk"], r["word"], r["est_cnt"]))
    assert set(est) == set(counts)
    for end, listed in est.items():
        true = counts[end]
        n = sum(true.values())
        ranked = sorted(true.values(), reverse=True) + [0, 0, 0]
        for _, word, e in listed:
            assert true[word] <= e <= true[word] + 0.001 * n
            assert true[word] >= ranked[1] - 0.002 * n
        names = {w for _, w, _ in listed}
        for word, c in true.items():
            if c > ranked[2] + 0.002 * n:
                assert word in names


def test_ranking_plans_limit_rows_before_the_shuffle(spark, small):
    table = read_table(spark, small, "text_lines", ["ts", "value"])
    plan = words.top_words(words.word_count(table))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_pane_plan_equals_the_direct_plan(spark, small):
    from pyspark.sql import functions as F

    from slidewise.operators.windows import sliding_sum
    tokens = words.tokenize(read_table(spark, small, "text_lines", ["ts", "value"]))
    one = {"cnt": F.lit(1).cast("bigint")}
    direct = sliding_sum(tokens, "ts", ["word"], one, "30 seconds", "5 seconds")
    panes = sliding_sum(tokens, "ts", ["word"], one, "30 seconds", "5 seconds", panes=True)
    assert direct.count() == panes.count()
    assert direct.exceptAll(panes).count() == 0
    uneven_direct = sliding_sum(tokens, "ts", ["word"], one, "25 seconds", "10 seconds")
    uneven_panes = sliding_sum(tokens, "ts", ["word"], one, "25 seconds", "10 seconds", panes=True)
    assert uneven_direct.exceptAll(uneven_panes).count() == 0 and uneven_panes.exceptAll(uneven_direct).count() == 0


def test_each_window_is_made_once(spark, small):
    from slidewise.operators.windows import sliding_sum, sum_panes
    plan = words.word_count(read_table(spark, small, "text_lines", ["ts", "value"]))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.partition("Exchange")[0]
    # Made-up counts: gaps of all lengths, several rows of one pane, and one without a count.
    start = dt.datetime(2024, 3, 4, 0, 9, 40)
    rows = [(start + dt.timedelta(seconds=5 * i), word, cnt) for i, word, cnt in (
        (0, "a", 1), (0, "a", 2), (1, "a", 4), (5, "a", 8), (11, "a", 16), (12, "a", None), (40, "a", 32), (2, "b", None), (2, "b", None))]
    panes = spark.createDataFrame(rows, "pane timestamp, word string, cnt bigint")
    cnt = {"cnt": F.col("cnt")}
    expected = sliding_sum(panes, "pane", ["word"], cnt, "30 seconds", "5 seconds")
    for found in (sum_panes(panes, ["word"], cnt, "30 seconds", "5 seconds"), sum_panes(panes, ["word"], cnt, "30 seconds", "5 seconds", F.lit(True))):
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_rows_are_copied_into_windows_after_the_last_shuffle(spark, small):
    lines = read_table(spark, small, "text_lines", ["ts", "value"])
    for counts in (words.word_count(lines), words.line_and_word_counts(lines)):
        plan = counts._jdf.queryExecution().executedPlan().toString()
        after, _, before = plan.partition("Exchange")
        assert "_start" in after and "_start" not in before and "Expand" not in plan


def test_printed_lines_are_stored_once_and_compressed(spark, small, scratch):
    import os

    from slidewise import jobs
    report = jobs.word_report(spark, small, scratch)
    assert "line" not in spark.read.parquet(os.path.join(scratch, "rows")).columns
    text = spark.read.text(os.path.join(scratch, "text"))
    assert all(name.endswith(".gz") for name in os.listdir(os.path.join(scratch, "text")) if name.startswith("part-"))
    assert text.count() == report.count() and text.exceptAll(report.select("line")).count() == 0


def test_words_of_a_window_meet_in_few_tasks(spark):
    from slidewise.operators.windows import KEY_SHARES, sum_panes

    # Made-up counts: 2,000 words in one pane.
    panes = spark.range(2000).select(F.lit(dt.datetime(2024, 3, 4)).alias("pane"), F.col("id").cast("string").alias("word"), F.lit(1).alias("cnt"))
    partitions, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(partitions, 64)
    try:
        found = sum_panes(panes, ["word"], {"cnt": F.col("cnt")}, "30 seconds", "5 seconds").withColumn("task", F.spark_partition_id())
        tasks = found.groupBy("window_end").agg(F.countDistinct("task").alias("n"), F.count("*").alias("rows")).collect()
    finally:
        spark.conf.set(partitions, before)
    assert len(tasks) == 6 and all(1 < r.n <= KEY_SHARES and r.rows == 2000 for r in tasks)


def test_window_totals_count_a_word_once_however_many_rows_it_has(spark):
    from slidewise.operators.windows import total_panes

    rng = random.Random(5)
    # Some rows repeat a word in the same five seconds, as those of several micro-batches do.
    rows = [(5 * rng.randrange(300), rng.choice(["a", "b", "c", None]), rng.randrange(1, 4)) for _ in range(400)]
    panes = spark.createDataFrame(rows, "s long, word string, cnt long").select(F.timestamp_seconds("s").alias("pane"), "word", "cnt")
    totals = total_panes(panes, "word", {"cnt": F.col("cnt")}, "n_words", "30 seconds", "5 seconds")
    expected = {}
    for start in range(-25, 1500, 5):
        inside = [r for r in rows if start <= r[0] < start + 30]
        if inside:
            expected[start] = (sum(r[2] for r in inside), len({r[1] for r in inside} - {None}))
    found = totals.select(F.unix_seconds("window_start").alias("start"), "cnt", "n_words").collect()
    assert {r.start: (r.cnt, r.n_words) for r in found} == expected and len(found) == len(expected)
    # Only whole windows are made, not a row for each word in each window.
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(CASE") < plan.index("count(word")
