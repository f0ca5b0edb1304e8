"""Finding and removing benchmark items in training documents.

An item is known by its windows of ``WINDOW`` words in a row; a shorter item is
one window.  The distinct windows of all items form a hash set that every
task holds.  A task hashes all windows of its documents, looks them up and
compares the words of each hit, so equal hashes never count as equal text.

Benchmarks are small beside a corpus, but nothing bounds them.  So windows are
counted first, and a set takes at most ``SET_WINDOWS``; where there are more, the
documents are scanned once for each set.

Words are runs of ASCII letters, digits and characters outside ASCII; A-Z count
as a-z.  Null and empty texts have no words, as documents and as items.  Items that
share an id count as one, and one without an id has an empty name.  Repeated rows are
documents of their own; an empty table gives an empty result, and without items
nothing is hit.  A text is held whole by one task, with arrays of about 50 times its size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.llm.tables import free_names, stored
from slidewise.llm.text import BYTE_VALUES, Texts, Words, per_text, running, slices, span_hashes, texts_of, words_of
from slidewise.sources.tables import read_table

WINDOW = 10
SET_WINDOWS = 500_000
ITEM_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKS = "struct<n_words: bigint, n_hit: bigint, spans: array<struct<first_word: int, end_word: int>>, items: array<string>>"


class Windows(NamedTuple):
    """Windows in order of their hashes; texts and item names stand in lists cut at ``text_at`` and ``item_at``."""

    hashes: np.ndarray
    lengths: list[int]
    text: bytes
    text_at: np.ndarray
    item: np.ndarray
    item_at: np.ndarray
    names: pa.Array


def item_windows(items: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Each distinct ``window`` as words joined by spaces, its number of words ``n`` and the names of its ``items``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, value in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist()):
                words = ITEM_WORD.findall((value or "").encode().lower())
                n = min(width, len(words))
                if n:
                    rows += {(b" ".join(words[i : i + n]), n, name) for i in range(len(words) - n + 1)}
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), t) for x, t in zip(columns, (pa.binary(), pa.int32(), pa.string()))], ["window", "n", "item"])

    named = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"), F.col(text).alias("text"))
    return named.mapInArrow(run, "window binary, n int, item string").groupBy("window", "n").agg(F.collect_set("item").alias("items"))


def hash_set(table: pa.Table) -> Windows:
    """The hash set of collected rows of :func:`item_windows`."""
    texts = texts_of(table.column("window").combine_chunks())
    hashes = span_hashes(running(BYTE_VALUES[texts.data]), texts.at[:-1], texts.at[1:])
    order = np.argsort(hashes)
    table = table.take(pa.array(order))
    texts = texts_of(table.column("window").combine_chunks())
    items = table.column("items").combine_chunks()
    names = items.flatten().dictionary_encode()
    return Windows(hashes[order], sorted(set(table.column("n").to_pylist())), texts.data.tobytes(), texts.at,
                   names.indices.to_numpy(), np.append(0, np.cumsum(items.value_lengths().to_numpy())), names.dictionary)


def lower(texts: Texts) -> Texts:
    """The texts with A-Z as a-z."""
    return Texts(np.where(texts.data - np.uint8(65) < 26, texts.data | 32, texts.data), texts.at)


def in_words(data: np.ndarray) -> np.ndarray:
    """Bytes of words in lower-case texts."""
    return (data - np.uint8(97) < 26) | (data - np.uint8(48) < 10) | (data >= 128)


def matches(texts: Texts, words: Words, inside: np.ndarray, known: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``known`` in the texts: its first word, the word after it, and its place in ``known``."""
    # Words with one space after each, so that a window is one stretch of bytes.
    kept = inside.copy()
    gaps = words.end[words.end < len(kept)]
    kept[gaps[~inside[gaps]]] = True
    plain = np.where(inside, texts.data, np.uint8(32))[kept]
    moved = np.cumsum(kept) - kept
    begin, end = moved[words.start], moved[words.end - 1] + 1
    total = running(BYTE_VALUES[plain])
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    bits = min(24, max(8, len(known.hashes).bit_length() + 4))
    filled = np.zeros(1 << bits, bool)
    filled[known.hashes >> np.uint64(64 - bits)] = True
    plain = plain.tobytes()
    out = []
    for n in known.lengths:
        first = np.flatnonzero(np.arange(len(begin)) + n <= text_end)
        hashes = span_hashes(total, begin[first], end[first + n - 1])
        near = filled[hashes >> np.uint64(64 - bits)]
        first, hashes = first[near], hashes[near]
        place = np.searchsorted(known.hashes, hashes)
        while len(first):  # once more for each window that shares its hash with another
            equal = place < len(known.hashes)
            equal[equal] = known.hashes[place[equal]] == hashes[equal]
            first, hashes, place = first[equal], hashes[equal], place[equal]
            spans = zip(begin[first].tolist(), end[first + n - 1].tolist(), known.text_at[place].tolist(), known.text_at[place + 1].tolist())
            same = np.fromiter((plain[a:b] == known.text[c:d] for a, b, c, d in spans), bool, len(first))
            out.append((first[same], first[same] + n, place[same]))
            place = place + 1
    return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, np.int64),) * 3


def listed(values: pa.Array, rows: np.ndarray, n_rows: int) -> pa.Array:
    """``values`` as a list for each row; ``rows`` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)), values)


def marked(batch: pa.RecordBatch, text: str, known: Windows, before: str | None) -> pa.StructArray:
    """What :data:`MARKS` says of each text, with what the column ``before`` already holds."""
    texts = lower(texts_of(batch.column(text)))
    inside = in_words(texts.data)
    words = words_of(texts, inside)
    first, end, place = matches(texts, words, inside, known)
    rows = np.searchsorted(words.first, first, "right") - 1
    counts = np.diff(known.item_at)[place]
    at = np.repeat(known.item_at[place] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    own = np.unique(np.stack([np.repeat(rows, counts), known.item[at]]), axis=1)
    rows, names = own[0], known.names.take(pa.array(own[1]))
    if before:
        spans, items = batch.column(before).field("spans"), batch.column(before).field("items")
        shift = np.repeat(words.first[:-1], spans.value_lengths().to_numpy())
        first = np.concatenate([first, spans.flatten().field("first_word").to_numpy() + shift])
        end = np.concatenate([end, spans.flatten().field("end_word").to_numpy() + shift])
        both = {*zip(rows.tolist(), names.to_pylist()),
                *zip(np.repeat(np.arange(batch.num_rows), items.value_lengths().to_numpy()).tolist(), items.flatten().to_pylist())}
        rows, names = (list(x) for x in zip(*sorted(both))) if both else ([], [])
        rows, names = np.array(rows, np.int64), pa.array(names, pa.string())
    n = len(words.start)
    hit = np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0
    begins = hit & ~np.concatenate([[False], hit])[:n]
    starts = words.first[:-1][np.diff(words.first) > 0]
    begins[starts] = hit[starts]  # a stretch ends with its text
    begin = np.flatnonzero(begins)
    own_row = np.searchsorted(words.first, begin, "right") - 1
    length = np.add.reduceat(hit, begin) if len(begin) else np.zeros(0, np.int64)
    spans = pa.StructArray.from_arrays(
        [pa.array((x - words.first[own_row]).astype(np.int32)) for x in (begin, begin + length)], ["first_word", "end_word"])
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first)), pa.array(per_text(hit, words.first)),
         listed(spans, own_row, batch.num_rows), listed(names, rows, batch.num_rows)], ["n_words", "n_hit", "spans", "items"])


def mark(docs: DataFrame, items: DataFrame, name: str, text: str = "text", item_key: str = "item_id", item_text: str = "text",
         width: int = WINDOW, set_windows: int = SET_WINDOWS) -> DataFrame:
    """``docs`` with a column ``name`` of type :data:`MARKS`: the number of words, those hit, their stretches, and the items."""
    spark = docs.sparkSession
    windows = stored(item_windows(items, item_key, item_text, width), "item_windows")
    sets = max(1, -(-windows.count() // set_windows))
    columns = docs.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + f", `{name}` {MARKS}"
    for turn in range(sets):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(sets)) == turn)
        known = spark.sparkContext.broadcast(hash_set(own.toArrow()))  # about ``set_windows`` rows

        def run(batches: Iterator[pa.RecordBatch], known=known, before=name if turn else None) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), marked(batch, text, known.value, before)], [*columns, name])

        docs = (stored(docs, "marked") if turn else docs).mapInArrow(run, schema)
    return docs


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", length: str = "n_chars", most_hit: float = 0.5, **options) -> DataFrame:
    """``docs`` without benchmark items.

    Words that are hit go, with what parts them from the next word.  A document
    with more than ``most_hit`` of its words hit goes as a whole.  ``length``, if there is
    such a column, is counted anew for texts that change; all other columns stay.
    """
    names = docs.columns
    (marks,) = free_names(docs, "marks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = texts_of(batch.column(text))
            words = words_of(texts, in_words(lower(texts).data))
            values = batch.column(text).to_pylist()
            spans = batch.column(marks).field("spans").to_pylist()
            for row in np.flatnonzero(pc.list_value_length(batch.column(marks).field("spans")).to_numpy()):
                starts = np.append(words.start[words.first[row] : words.first[row + 1]], texts.at[row + 1])
                cuts = [texts.at[row], *(starts[x] for span in spans[row] for x in span.values()), texts.at[row + 1]]
                values[row] = b"".join(texts.data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])).decode()
            new = {text: values}
            if length in names:
                old = batch.column(length).to_pylist()
                new[length] = [len(value) if own else n for own, value, n in zip(spans, values, old)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[c], batch.column(c).type) if c in new else batch.column(c) for c in names], names)

    found = mark(docs, items, marks, text, **options)
    few = F.col(marks)["n_hit"] <= most_hit * F.col(marks)["n_words"]
    return found.where(few).mapInArrow(run, docs.schema)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = mark(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]), "marks").select("doc_id", "marks.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
