"""Document quality by weak supervision.

Hand-written rules look at a document and vote that it is good, vote that it
is bad, or abstain.  No rule is trusted outright: expectation-maximisation
over the vote patterns of the whole corpus estimates how often each rule
votes which way on good and on bad documents, and a document is kept when
its posterior probability of being good is at least one half.

Two passes read the corpus.  The first counts vote patterns, of which there
are at most 3**rules; the estimation works on these counts alone.  The
second computes the votes again and looks up the posterior, so nothing is
joined or shuffled and any row, repeated or without an id, is judged alike.

Null texts count as empty.  Repeated rows get equal verdicts.  An empty table
gives an empty result.  Columns other than the id and the text are not read.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from slidewise.llm.text import (
    byte_sums, is_letter, is_space, mixed, per_text, repeated, slices, span_hashes, texts_of, words_of,
)
from slidewise.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
STOPS = b".!?"
LEAST_WORDS = 50

#: Columns measured for each document, all long.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper", "n_letters", "n_marks", "n_plain_words", "n_stops"]

#: Rule name -> (measure, share of which measure, bad from, good up to); between the two it abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1, 0.02),
    "repeated_windows": ("n_repeat_words", "n_words", 0.3, 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3, 0.0),
    "capitals": ("n_upper", "n_letters", 0.3, 0.1),
    "marks": ("n_marks", "word_chars", 0.25, 0.1),
    "words_without_letters": ("n_plain_words", "n_words", 0.2, 0.05),
    "sentence_ends": ("n_stops", "n_words", 0.5, 0.3),
}
N_PATTERNS = 3 ** (len(RULES) + 1)


def any_of(data: np.ndarray, wanted: bytes) -> np.ndarray:
    """Where ``data`` holds one of the ``wanted`` bytes."""
    return functools.reduce(np.logical_or, (data == byte for byte in wanted))


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text of a string column, by the names in ``MEASURES``."""
    texts = texts_of(column)
    data, at = texts
    words = words_of(texts)
    n_words = np.diff(words.first)
    sums = byte_sums(texts)
    hashes = span_hashes(sums, words.start, words.end)
    owner = np.repeat(np.arange(len(at) - 1), n_words)

    # Three-word windows of one text; the text's number in the key keeps texts apart.
    window = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, np.int64)
    keys = mixed(mixed(mixed(hashes[window]) + hashes[window + 1]) + hashes[window + 2]) + owner[window].astype(np.uint64)
    again = window[repeated(mixed(keys))]
    in_repeat = np.zeros(len(owner), bool)
    for k in range(3):
        in_repeat[again + k] = True

    # Lines of one text that hold a word; a line equal to an earlier one counts as repeated.
    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([at[:-1], breaks + 1]))
    begin = begin[begin < len(data)]
    line_of = np.searchsorted(at, begin, "right") - 1
    close = np.searchsorted(breaks, begin)
    end = np.minimum(np.append(breaks, len(data))[close], at[line_of + 1]) if len(begin) else begin
    with_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end, line_of = begin[with_word], end[with_word], line_of[with_word]
    lines = mixed(span_hashes(sums, begin, end) + line_of.astype(np.uint64))
    first = np.zeros(len(lines), bool)
    first[np.unique(lines, return_index=True)[1]] = True
    n_lines = np.bincount(line_of, minlength=len(at) - 1)

    letter, space = is_letter(data), is_space(data)
    lettered = np.logical_or.reduceat(letter, words.start) if len(owner) else owner > 0
    leads = (data & 0xC0) != 0x80  # the first byte of each character
    word_chars, n_letters = per_text(leads & ~space, at), per_text(leads & letter, at)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": per_text(any_of(data, SYMBOLS), at),
        "n_dup_lines": n_lines - np.bincount(line_of[first], minlength=len(at) - 1),
        "n_repeat_words": per_text(in_repeat, words.first),
        "n_lines": n_lines,
        "n_upper": per_text(data - np.uint8(65) < 26, at),
        "n_letters": n_letters,
        "n_marks": word_chars - n_letters,
        "n_plain_words": per_text(~lettered, words.first),
        "n_stops": per_text(any_of(data, STOPS), at),
    }



def votes(measures: dict[str, np.ndarray]) -> np.ndarray:
    """The vote pattern of each document as one number, a base-3 digit for
    each rule: 0 abstains, 1 votes good, 2 votes bad."""
    n = measures["n_words"]
    pattern = np.where(n < LEAST_WORDS, 2, 0)
    for share, whole, bad, good in RULES.values():
        ratio = measures[share] / np.maximum(measures[whole], 1)
        pattern = pattern * 3 + np.where(ratio > bad, 2, np.where(ratio <= good, 1, 0))
    return pattern


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that a document is good, for every possible pattern.

    ``counts`` says how many documents show each of ``patterns``.  Documents
    are a mixture of good and bad ones in which rules vote independently.
    Estimation starts from "bad if any rule says so" and alternates between
    vote frequencies by class and class probabilities by pattern.
    """
    digits = np.arange(N_PATTERNS)[:, None] // 3 ** np.arange(len(RULES), -1, -1) % 3
    seen = np.eye(3)[digits] * [0, 1, 1]  # pattern, rule, vote; to abstain says nothing
    weight = np.zeros(N_PATTERNS)
    weight[patterns] = counts
    good = (digits != 2).all(1).astype(float)
    for _ in range(rounds):
        belongs = np.stack([good, 1 - good]) * weight
        frequency = np.einsum("cp,prv->crv", belongs, seen) + [0, 0.1, 0.1]
        frequency /= frequency.sum(2, keepdims=True)
        prior = (belongs.sum(1) + 1) / (weight.sum() + 2)
        fit = np.log(prior)[:, None] + np.einsum("crv,prv->cp", np.log(np.maximum(frequency, 1e-300)), seen)
        new = 1 / (1 + np.exp(np.clip(fit[1] - fit[0], -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def fit(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Posterior by vote pattern, estimated over all rows of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_PATTERNS, np.int64)
        for batch in slices(batches, text):
            total += np.bincount(votes(measure(batch.column(text))), minlength=N_PATTERNS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pattern", "n"])

    rows = (docs.select(text).mapInArrow(count, "pattern long, n long")
            .groupBy("pattern").sum("n").toPandas())  # at most N_PATTERNS rows
    return posteriors(rows["pattern"].to_numpy(np.int64), rows["sum(n)"].to_numpy(np.float64))


def assess(docs: DataFrame, model: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, its ``MEASURES`` and ``p_good``."""
    fields = "".join(f", {name} long" for name in MEASURES)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = measure(batch.column(text))
            columns = [batch.column(key), *(pa.array(found[name], pa.int64()) for name in MEASURES),
                       pa.array(model[votes(found)])]
            yield pa.RecordBatch.from_arrays(columns, [key, *MEASURES, "p_good"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(judge, f"`{key}` {kind}{fields}, p_good double")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is probably good, all columns as they are."""
    model = fit(docs, text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = measure(batch.column(text))
            yield batch.filter(pa.array((model[votes(found)] >= 0.5) & ~fails_base(found)))

    return docs.mapInArrow(keep, docs.schema)


def fails_base(found: dict[str, np.ndarray]) -> np.ndarray:
    """Documents rejected whatever the rules say: under ``LEAST_WORDS``
    words, or more than half of the words in repeated three-word windows."""
    return (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > 50 * found["n_words"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return assess(docs, fit(docs)).selectExpr(
        "doc_id", *MEASURES[:5],
        f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        f"NOT (n_words < {LEAST_WORDS} OR 100 * n_repeat_words > 50 * n_words) AND p_good >= 0.5 AS kept",
        "p_good")
