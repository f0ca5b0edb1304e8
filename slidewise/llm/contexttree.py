"""Scoring texts with context-tree weighting over bytes.

A byte is eight binary decisions.  Each decision has its own tree of
contexts: the root sees all bytes, a node at depth d those that follow the
same d bytes.  At every node the Krichevsky-Trofimov estimate (ones + 1/2) /
(all + 1) predicts the next bit, and the tree weighs all ways of cutting it
off: a node's weighted probability is half its own estimate's and half the
product of its children's.  The prediction mixes the estimates along the path
by the weights that follow.  Where training has not seen a context, the path
ends above it.

Counts live in tables with a row for each context and next byte, which grow
with the corpus.  Documents are read in blocks, and a block asks for its
distinct contexts and words only: requests are counted, answered and sent
back, and the block's texts are scored with its own answers.  Subtrees below
two bytes of context are weighted in groups of their own; what lies above
has at most 65,536 contexts of one byte and is shared with all tasks.

A null text counts as empty, and an empty text still has its end.  Repeated
rows count and are scored each for itself.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.llm.tables import stored
from slidewise.llm.text import STEP, Texts, byte_sums, slices, span_hashes, texts_of, words_of
from slidewise.sources.tables import read_table

DEPTH = 5
#: Rows of one file that are scored together.
BLOCK_ROWS = 8192
#: Contexts weighted in one group, on average.
KEYS_TOGETHER = 100_000
HALF = np.log(0.5)
SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("base_score", pa.float64()), ("score", pa.float64())])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x >= 1/2, by Stirling's series above 8."""
    shift = np.zeros_like(x)
    for step in range(8):
        shift += np.log(x + step)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to any row of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def contexts(texts: Texts, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte and each text's end (a zero byte), and where each text begins among them.

    The key holds the ``depth`` bytes before, the last one first, then the
    byte itself; zeros stand before the text.
    """
    n = np.diff(texts.at)
    padded = np.zeros(len(texts.data) + (depth + 1) * len(n), np.uint8)
    gap = np.repeat(np.arange(1, len(n) + 1) * (depth + 1) - 1, n)
    padded[np.arange(len(texts.data)) + gap] = texts.data
    first = texts.at[:-1] + np.arange(len(n)) * (depth + 1) + depth
    at = np.arange(len(texts.data) + len(n)) + np.repeat(np.arange(1, len(n) + 1) * depth, n + 1)
    key = np.zeros(len(padded), np.int64)
    for back in range(1, depth + 1):
        key[back:] = (key[back:] << 8) | padded[:-back]
        key[:back] <<= 8
    return ((key << 8) | padded)[at], first - np.arange(1, len(n) + 1) * depth


class Level(NamedTuple):
    """Nodes of one depth: what they saw, and the weight of a node's own estimate in its mix.

    A node's number is its context times 256 plus the bits of the next byte
    known so far after a leading 1.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    share: np.ndarray

    def mixed(self, at: np.ndarray, below: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of a one at the nodes ``at``, given the one mixed below and
        whether the node below was seen; and whether these nodes were."""
        total = (self.zeros + self.ones)[at]
        own = (self.ones[at] + 0.5) / (total + 1)
        share = self.share[at]
        return np.where(seen, share * own + (1 - share) * below, own), total > 0


def level(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None) -> tuple[Level, np.ndarray]:
    """Gathers rows with equal ``nodes``; also returns the place of each row.  ``below`` are log weighted probabilities of children."""
    nodes, place = np.unique(nodes, return_inverse=True)
    zeros, ones = np.bincount(place, zeros, len(nodes)), np.bincount(place, ones, len(nodes))
    own = estimate(zeros, ones)
    weighted = own if below is None else np.logaddexp(HALF + own, HALF + np.bincount(place, below, len(nodes)))
    return Level(nodes, zeros, ones, weighted, np.exp(HALF + own - weighted)), place


def parents(nodes: np.ndarray) -> np.ndarray:
    """The same decision with one byte less of context."""
    return nodes >> 16 << 8 | nodes & 0xFF


def weigh(keys: np.ndarray, counts: np.ndarray, depth: int, above: list[Level] | None = None) -> list[Level] | np.ndarray:
    """Weights the subtrees of ``keys``, which must hold every key of each two-byte context in them.

    Returns the nodes with two bytes of context for each bit; or, given the
    levels ``above`` them, the log10 probability of each key's byte.
    """
    uppermost, score = [], np.zeros(len(keys))
    for bit in range(8):
        one = keys >> (7 - bit) & 1
        mark = 1 << bit | (keys & 0xFF) >> (8 - bit)
        here, leaf = level(keys >> 8 << 8 | mark, counts * (1 - one), counts * one)
        levels, places = [here], []
        for _ in range(depth - 2):
            here, place = level(parents(here.nodes), here.zeros, here.ones, here.weighted)
            levels.append(here)
            places.append(place)
        uppermost.append(here)
        if above is None:
            continue
        at = np.arange(len(levels[0].nodes))
        chance, seen = levels[0].mixed(at, np.zeros(len(at)), np.zeros(len(at), bool))
        for here, place in zip(levels[1:], places):
            at = place[at]
            chance, seen = here.mixed(at, chance, seen)
        nodes = levels[-1].nodes[at]
        for here in above:
            nodes = parents(nodes)
            chance, seen = here.mixed(np.searchsorted(here.nodes, nodes), chance, seen)
        score += np.log10(np.where(one, chance[leaf], 1 - chance[leaf]))
    return uppermost if above is None else score


def upper_levels(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray) -> list[Level]:
    """The levels with one byte and no byte of context, from sums over the nodes below each of the former."""
    one_byte, _ = level(nodes, zeros, ones, weighted)
    root, _ = level(parents(one_byte.nodes), one_byte.zeros, one_byte.ones, one_byte.weighted)
    return [one_byte, root]


def lowered(texts: Texts) -> Texts:
    """The texts with A-Z as a-z."""
    capital = texts.data - np.uint8(65) < 26
    return Texts(texts.data + capital * np.uint8(32), texts.at)


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their total counts from several lists of both."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def counted(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how many of each are ``learned``."""
    known, counts = np.unique(keys[learned], return_counts=True)
    new = np.setdiff1d(keys[~learned], known)
    return np.concatenate([known, new]), np.concatenate([counts, np.zeros(len(new), np.int64)])


def in_blocks(docs: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``block`` to a table read from Parquet files: runs of ``rows`` rows of one file."""
    return docs.withColumn("block", F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / rows)))


class Lookup:
    """Finds distinct keys by a hash table of one slot each; those whose slot went to another by binary search."""

    BITS = 22

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.slots = np.zeros(1 << self.BITS, np.int32)
        self.slots[self.slot(self.keys)] = np.arange(len(keys))

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(STEP)) >> np.uint64(64 - self.BITS)

    def __call__(self, asked: np.ndarray) -> np.ndarray:
        """The values of keys that are all known."""
        if not len(asked):
            return self.values[:0]
        at = self.slots[self.slot(asked)]
        other = np.flatnonzero(self.keys[at] != asked)
        at[other] = np.searchsorted(self.keys, asked[other])
        return self.values[at]


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices that lie within one block, with its number."""
    for batch in slices(batches, "text"):
        blocks = batch.column("block").to_numpy()
        borders = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for a, b in zip(borders, borders[1:]):
            yield int(blocks[a]), batch.slice(a, b - a)


def packed(docs: DataFrame) -> DataFrame:
    """Rows of one block packed and compressed together, so that texts travel in a fraction of their size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in by_block(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(rows)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()])], ["block", "rows"])

    return docs.select("doc_id", "text", "held_out", "block").mapInArrow(run, "block long, rows binary")


def requests(docs: DataFrame, depth: int) -> DataFrame:
    """Distinct words and contexts of each block, and how often they occur in its documents that are not held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts = None, ([], [])

        def asked() -> Iterator[pa.RecordBatch]:
            for is_word, lists in zip((True, False), parts):
                if lists:
                    keys, counts = summed(lists)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), block)), pa.array(np.full(len(keys), is_word)), pa.array(keys), pa.array(counts)],
                        ["block", "is_word", "key", "n"])
                    lists.clear()

        for number, rows in by_block(batches):
            if number != block:
                yield from asked()
                block = number
            texts = lowered(texts_of(rows.column("text")))
            learned = ~rows.column("held_out").to_numpy(zero_copy_only=False)
            words = words_of(texts)
            hashes = span_hashes(byte_sums(texts), words.start, words.end).view(np.int64)
            parts[0].append(counted(hashes, np.repeat(learned, np.diff(words.first))))
            parts[1].append(counted(contexts(texts, depth)[0], np.repeat(learned, np.diff(texts.at) + 1)))
            for lists in parts:
                if len(lists) > 8:
                    lists[:] = [summed(lists)]
        yield from asked()

    return docs.select("block", "held_out", "text").mapInArrow(run, "block long, is_word boolean, key long, n long")


def probabilities(totals: DataFrame, depth: int) -> DataFrame:
    """``key`` and ``value``, the log10 probability of its byte in its context, from the ``n`` of all keys.

    Contexts that end in the same two bytes are weighted together.
    """
    totals = stored(totals, "contexts")
    groups = totals.count() // KEYS_TOGETHER + 1
    grouped = totals.groupBy(F.pmod(F.xxhash64(F.shiftright("key", 8 * (depth - 1))), F.lit(groups)))

    def uppermost(table: pa.Table) -> pa.Table:
        levels = weigh(table.column("key").to_numpy(), table.column("n").to_numpy(), depth)
        nodes, *rest = (np.concatenate([getattr(x, name) for x in levels]) for name in ("nodes", "zeros", "ones", "weighted"))
        return pa.table([parents(nodes), *rest], ["node", "zeros", "ones", "weighted"])

    nodes = (grouped.applyInArrow(uppermost, "node long, zeros double, ones double, weighted double")
             .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("weighted")).toPandas())  # at most 65,536 rows
    above = upper_levels(*(nodes[name].to_numpy() for name in nodes.columns)) if len(nodes) else []

    def answer(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        return pa.table([keys, weigh(keys, table.column("n").to_numpy(), depth, above)], ["key", "value"])

    return grouped.applyInArrow(answer, "key long, value double")


def score(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Scores every text by a model of those that are not ``held_out``.

    ``docs`` has ``doc_id``, ``text``, ``held_out`` and ``block``, which puts
    rows into groups that fit in a task's memory.  ``score`` is the log10
    probability of the text's bytes and end, A-Z taken as a-z.  ``base_score``
    is that of its words and end by their frequency in training, each counted
    once more than seen; ``n_tokens`` counts words and end, ``n_known`` those
    seen in training, ``train_tokens`` all in training.
    """
    asked = stored(requests(docs, depth), "requests")
    words, bytes_ = asked.where("is_word"), asked.where("NOT is_word")
    seen = words.groupBy("key").agg(F.sum("n").alias("value"))
    tokens, types = seen.agg(F.sum("value"), F.count(F.when(F.col("value") > 0, 1))).first()
    ends = docs.where("NOT held_out").count()
    tokens, types = (tokens or 0) + ends, types + (ends > 0)
    values = probabilities(bytes_.groupBy("key").agg(F.sum("n").alias("n")), depth)
    answers = (words.join(seen, "key").select("block", "is_word", "key", F.col("value").cast("double"))
               .unionByName(bytes_.join(values, "key").select("block", "is_word", "key", "value")))

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        is_word = answers.column("is_word").to_numpy()
        key, value = answers.column("key").to_numpy(), answers.column("value").to_numpy()
        lookups = [Lookup(key[chosen], value[chosen]) for chosen in (is_word, ~is_word)]
        out = []
        for rows in texts.column("rows"):
            out += [scored(batch, *lookups) for batch in pa.ipc.open_stream(rows.as_buffer())]
        return pa.Table.from_batches(out, SCORES)

    def scored(batch: pa.RecordBatch, word_count: Lookup, chance: Lookup) -> pa.RecordBatch:
        texts = lowered(texts_of(batch.column("text")))
        words = words_of(texts)
        hashes = span_hashes(byte_sums(texts), words.start, words.end).view(np.int64)
        counts = np.append(word_count(hashes), 0)
        borders = words.first
        known = np.concatenate([[0], np.cumsum(counts > 0)])
        logs = np.concatenate([[0], np.cumsum(np.log10((counts + 1) / (tokens + types + 1)))])
        over = lambda total: total[borders[1:]] - total[borders[:-1]]
        keys, first = contexts(texts, depth)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(borders) + 1), pa.array(over(known) + (ends > 0)),
             pa.array(over(logs) + np.log10((ends + 1) / (tokens + types + 1))),
             pa.array(np.add.reduceat(chance(keys), first))],
            schema=SCORES)

    return (packed(docs).groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(tokens).cast("long")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one in seven, by a checksum of the id, is held out from training."""
    docs = in_blocks(read_table(spark, folder, "documents")).select("doc_id", "text", "block")
    return score(docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))))
