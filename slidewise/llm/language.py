"""Language identification with a string kernel.

Texts are compared by the letter n-grams of 1 to 3 bytes that they have in
common: the blended-spectrum presence kernel

    k(x, y) = |grams(x) & grams(y)| / sqrt(|grams(x)| |grams(y)|)

over the n-grams of the landmarks.  Landmarks are a few texts of each
language; the Nystrom method describes every text by its kernel values
against them, and ridge regression on these values learns a score for each
language against the rest.  As the kernel is a product of presence vectors,
landmarks and regression weights fold into one matrix, and whole batches of
texts are scored by a single matrix product.

Learning uses at most ``SAMPLED`` texts of each language, ``LANDMARKS`` of
them as landmarks; this bounds the model whatever the corpus.  Letters count
in lower case, and runs of anything else as one space.

A text that is null or has no letter is ``und`` with score 0, and so is every
text if nothing can be learned.  Repeated rows get equal results, and each counts
as a text to learn from; an empty table gives an empty result; other columns are not read.  A text is
held whole by one task, with arrays of about 20 times its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidewise.llm.text import is_letter, slices, texts_of
from slidewise.sources.tables import read_table

LANDMARKS = 24
SAMPLED = 400
RIDGE = 0.01
UNKNOWN = "und"
GRAM_BYTES = 3
#: Texts times n-grams that are held at once.
CELLS = 1 << 23


class Model(NamedTuple):
    """``grams`` are the sorted n-grams known; ``weights`` has a row for each and a column for each of ``names``."""

    grams: np.ndarray
    weights: np.ndarray
    names: list[str]


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of each text, words parted by one space, and the borders of texts."""
    data, at = texts_of(pc.utf8_lower(pc.fill_null(column, "")))
    letter = is_letter(data)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first byte after a word becomes its space
    total = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, data, np.uint8(32))[keep], total[at]


def grams(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all n-grams of each length, and the text that each belongs to."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    key = np.zeros(len(data), np.int32)
    for n in range(1, GRAM_BYTES + 1):
        key = (key[: len(data) - n + 1] << 8) | data[n - 1 :] if len(data) >= n else key[:0]
        inside = owner[: len(key)] == owner[n - 1 :]
        yield key[inside], owner[: len(key)][inside]


def presence(column: pa.Array, place: np.ndarray, size: int) -> np.ndarray:
    """A row for each text and a column for each known n-gram: 1 over the root of the row's number of ones, or 0."""
    data, at = letters(column)
    out = np.zeros((len(column), size + 1), np.float32)
    for key, owner in grams(data, at):
        out[owner, place[key]] = 1
    out = out[:, :size]
    return out / np.sqrt(np.maximum(out.sum(1, keepdims=True), 1))


def products(column: pa.Array, place: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The presence of known n-grams in each text times ``weights``, for as many texts at a time as ``CELLS`` allows."""
    step = max(1, CELLS // (len(weights) + 1))
    parts = [presence(column.slice(at, step), place, len(weights)) @ weights for at in range(0, len(column), step)]
    return np.concatenate(parts) if parts else np.zeros((0, weights.shape[1]), np.float32)


def places(known: np.ndarray) -> np.ndarray:
    """The column of every possible n-gram; unknown ones share the last."""
    place = np.full(1 << 8 * GRAM_BYTES, len(known), np.int32)
    place[known] = np.arange(len(known))
    return place


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> Model | None:
    """Learns from rows of ``docs`` with a language and a letter, chosen by a hash of their key."""
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(key).alias("mark"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("mark", "key"))
    # The greatest mark in the sample of each language comes from marks alone, so texts of few rows are sorted.
    most = usable.select("lang", "mark", "key").withColumn("turn", turn).where(F.col("turn") <= SAMPLED).groupBy("lang").agg(F.max("mark").alias("most"))
    sample = (usable.join(F.broadcast(most), "lang").where("mark <= most")  # a row for each language
              .withColumn("turn", turn).where(F.col("turn") <= SAMPLED))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = [key for key, _ in grams(*letters(batch.column(0).slice(row, 1)))]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, 1), pa.array([np.unique(np.concatenate(found))])], ["lang", "grams"])

    marks = sample.where(F.col("turn") <= LANDMARKS).select("text", "lang").mapInArrow(distinct, "lang string, grams array<int>").collect()
    if not marks:
        return None
    marks.sort()
    known = np.unique(np.concatenate([mark.grams for mark in marks])).astype(np.int32)
    landmark = np.zeros((len(marks), len(known)), np.float32)
    for row, mark in zip(landmark, marks):
        row[np.searchsorted(known, mark.grams)] = 1 / np.sqrt(len(mark.grams))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places(known)
        for batch in slices(batches, "text"):
            kernel = products(batch.column(0), place, landmark.T)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(kernel))], ["lang", "kernel"])

    rows = sample.select("text", "lang").mapInArrow(compare, "lang string, kernel array<float>").collect()
    rows.sort()
    names = sorted({row.lang for row in rows})
    kernel = np.array([row.kernel for row in rows], np.float64)
    wanted = np.array([[row.lang == name for name in names] for row in rows], np.float64)
    within = (landmark @ landmark.T).astype(np.float64)
    alpha = np.linalg.solve(kernel.T @ kernel + RIDGE * (within + np.eye(len(within))), kernel.T @ wanted)
    return Model(known, (landmark.T @ alpha).astype(np.float32), names)


def identify(docs: DataFrame, model: Model | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every row."""
    model = model or Model(np.zeros(0, np.int32), np.zeros((0, 1), np.float32), [UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places(model.grams)
        names = np.array([*model.names, UNKNOWN], object)
        for batch in slices(batches, text):
            column = batch.column(text)
            scores = products(column, place, model.weights)
            best, score = scores.argmax(1), np.clip(scores.max(1), 0, 1)
            none = ~pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
            best[none], score[none] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(names[best], pa.string()), pa.array(score.astype(np.float64))], [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
