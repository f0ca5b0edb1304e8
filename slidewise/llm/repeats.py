"""Passages that repeat across documents, from keys that their content selects.

Two documents share a passage if they share each of its windows of
``LEAST_WORDS`` words.  To compare the hashes of all windows would move far more
than the text, so each window gets a key first: the smallest hash among the
``KEY_WORDS`` words from each of its positions.  Neighbouring windows mostly have
the same key and form one run, a row of its own.  Equal windows have equal
keys, so only runs whose key occurs in several documents go on.

If all runs of a key hold the same words, which is so inside a passage, the
first and the last document of the key hold each of their windows.  Elsewhere,
as at the ends of passages or where only a phrase is shared, the windows are
hashed one by one, and the first and the last document of each hash are looked
up.  Both are minima and maxima, which combine before any shuffle, so a passage
may have any number of copies.

Words are runs of bytes other than space and tab to carriage return, compared
by 64-bit hashes of their bytes as they are.  Repeats within one document do not
count.  Documents without an id cannot be named and take no part; rows with the
same id count as one document.  Null, empty and short texts hold no passage.  An
empty table gives an empty result.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.llm.tables import free_names, stored
from slidewise.llm.text import Texts, Words, byte_sums, running, slices, span_hashes, texts_of, words_of
from slidewise.sources.tables import read_table

LEAST_WORDS = 50
KEY_WORDS = 20
WINDOW = LEAST_WORDS - KEY_WORDS + 1


def hashed(column: pa.Array) -> tuple[Texts, Words, np.ndarray]:
    """Texts, words and word hashes of a string column."""
    texts = texts_of(column)
    words = words_of(texts)
    return texts, words, span_hashes(byte_sums(texts), words.start, words.end)


def sliding(function: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``function`` (minimum or maximum) over every ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = function(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return function(values[:-rest], values[rest:]) if rest else values


def runs_of(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: first window and the one after the last, as places in ``hashes``, key, and hash of all words."""
    if len(hashes) < LEAST_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    total = running(hashes)
    start = np.arange(len(hashes) - KEY_WORDS + 1)
    least = sliding(np.minimum, span_hashes(total, start, start + KEY_WORDS) | np.uint64(1), WINDOW)
    # Windows must lie within one text.
    text_end = np.repeat(first[1:], np.diff(first))
    least[np.arange(len(least)) + LEAST_WORDS > text_end[: len(least)]] = 0
    begin = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    end = np.append(begin[1:], len(least))
    inside = least[begin] != 0
    begin, end = begin[inside], end[inside]
    return begin, end, least[begin], span_hashes(total, begin, end + LEAST_WORDS - 1)


def runs(docs: DataFrame) -> DataFrame:
    """Every run of ``docs`` (``doc`` and ``text``): its key, the hash of its words, its first window and how many it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, words, hashes = hashed(batch.column("text"))
            begin, end, keys, whole = runs_of(hashes, words.first)
            row = np.searchsorted(words.first, begin, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(whole.view(np.int64)), batch.column("doc").take(pa.array(row)),
                 pa.array((begin - words.first[row]).astype(np.int32)), pa.array((end - begin).astype(np.int32))],
                ["key", "whole", "doc", "pos", "n"])

    return docs.mapInArrow(run, "key long, whole long, doc long, pos int, n int")


def windows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The hash of each window in the ``chosen`` runs (``doc``, ``pos`` and ``n``)."""
    lists = chosen.groupBy("doc").agg(F.collect_list(F.struct("pos", "n")).alias("marks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, words, hashes = hashed(batch.column("text"))
            marks = batch.column("marks")
            row = np.repeat(np.arange(batch.num_rows), marks.value_lengths().to_numpy())
            pos, n = (marks.flatten().field(i).to_numpy() for i in range(2))
            # Another text with the same id may be shorter.
            n = np.clip(np.diff(words.first)[row] - LEAST_WORDS + 1 - pos, 0, n)
            take = np.repeat(np.arange(len(row)), n)
            row, pos = row[take], pos[take] + np.arange(len(take)) - np.repeat(np.cumsum(n) - n, n)
            at = words.first[row] + pos
            window = span_hashes(running(hashes), at, at + LEAST_WORDS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(window.view(np.int64)), batch.column("doc").take(pa.array(row)), pa.array(pos.astype(np.int32))],
                ["window", "doc", "pos"])

    return docs.join(lists, "doc").mapInArrow(run, "window long, doc long, pos int")


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins shared windows of one document that overlap or touch into passages."""
    for batch in batches:
        spans = batch.column("spans")
        row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy())
        pos, n, head, last = (spans.flatten().field(i).to_numpy() for i in range(4))
        doc = batch.column("doc").to_numpy()[row]
        for earlier, other, shared in ((True, head, head < doc), (False, last, last > doc)):
            if not shared.any():
                continue
            # Places in one line on which no two documents touch.
            begin = (row[shared] << 32) + pos[shared]
            order = np.argsort(begin, kind="stable")
            begin = begin[order]
            end = np.maximum.accumulate(begin + n[shared][order] + LEAST_WORDS - 1)
            opens = np.flatnonzero(np.concatenate([[True], begin[1:] > end[:-1]]))
            closes = np.append(opens[1:], len(begin)) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[shared][order][opens]), pa.array((begin[opens] & 0xFFFFFFFF).astype(np.int32)),
                 pa.array((end[closes] & 0xFFFFFFFF).astype(np.int32)), pa.array(np.minimum.reduceat(other[shared][order], opens)),
                 pa.array(np.full(len(opens), earlier))],
                ["doc_id", "first_word", "end_word", "other_doc_id", "repeats_earlier"])


def passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Words ``first_word`` to ``end_word`` (exclusive) of ``doc_id`` that other documents hold as well.

    ``repeats_earlier`` says that each part of the passage stands in a document
    with a smaller id; to remove such passages leaves one copy.  Then
    ``other_doc_id`` is the smallest document that holds a part of it.  Otherwise
    each part stands in a document with a larger id, and ``other_doc_id`` is one
    of those.  A passage between the first and the last copy has a row of either kind.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL AND text IS NOT NULL")
    ends = F.min("doc").alias("head"), F.max("doc").alias("last")
    found = stored(runs(docs), "runs")
    keys = (found.groupBy("key").agg(*ends, (F.min("whole") == F.max("whole")).alias("alike")).where("head < last"))
    # From files, the joins get shuffles of their own, which Spark can split where a key has very many rows.
    shared = stored(found.drop("whole").join(stored(keys, "keys"), "key").drop("key"), "shared_runs")
    single = stored(windows(docs, shared.where("NOT alike")), "windows")
    holders = stored(single.groupBy("window").agg(*ends).where("head < last"), "holders")
    columns = "doc", "pos", "n", "head", "last"
    spans = (shared.where("alike").select(*columns)
             .unionByName(single.join(holders, "window").withColumn("n", F.lit(1)).select(*columns)))
    return (spans.groupBy("doc").agg(F.collect_list(F.struct(*columns[1:])).alias("spans"))
            .mapInArrow(merge, "doc_id long, first_word int, end_word int, other_doc_id long, repeats_earlier boolean"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` without passages that an earlier document holds.

    A passage goes with the space after it.  A document of which nothing is
    left goes as well.  ``length``, if there is such a column, is counted anew
    for texts that change; all else stays.
    """
    names = docs.columns
    doc, marks = free_names(docs, "doc", "cuts")
    cuts = (passages(docs, key, text).where("repeats_earlier").groupBy("doc_id")
            .agg(F.collect_list(F.struct("first_word", "end_word")).alias(marks)).withColumnRenamed("doc_id", doc))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = texts_of(batch.column(text))
            words = words_of(texts)
            cuts = batch.column(marks).to_pylist()
            values = batch.column(text).to_pylist()
            for row, spans in enumerate(cuts):
                if not spans:
                    continue
                begin, end = texts.at[row], texts.at[row + 1]
                starts = np.append(words.start[words.first[row] : words.first[row + 1]], end)
                keep = np.ones(end - begin, bool)
                for span in spans:
                    keep[starts[span["first_word"]] - begin : starts[min(span["end_word"], len(starts) - 1)] - begin] = False
                values[row] = texts.data[begin:end][keep].tobytes().decode()
            stays = [not spans or not value.isspace() and value != "" for spans, value in zip(cuts, values)]
            new = {text: values}
            if length in names:
                old = batch.column(length).to_pylist()
                new[length] = [len(value) if spans else n for spans, value, n in zip(cuts, values, old)]
            columns = [pa.array(new[name], batch.column(name).type) if name in new else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(stays))

    joined = docs.join(cuts, docs[key].cast("long") == F.col(doc), "left").select(*names, marks)
    return joined.mapInArrow(cut, docs.schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of at least ``LEAST_WORDS`` words that documents share."""
    return passages(read_table(spark, folder, "documents", ["doc_id", "text"]))
