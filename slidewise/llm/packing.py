"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents are tokenized, closed by an end id and, if longer than a sequence,
cut.  What remains is bin packing over a histogram of piece lengths, whose
size depends on the sequence length and not on the corpus:

1. A configuration is a set of lengths that fit in one sequence.  The linear
   program that covers all pieces with the fewest configurations is solved
   by multiplicative weights: lengths that are covered too little gain
   price, and a knapsack dynamic program finds the most valuable
   configurations at these prices.
2. Fractions are rounded to whole numbers of sequences without exceeding the
   pieces there are; the rest is packed best-fit, longest pieces first.

The plan numbers the pieces of each length.  Spark ranks pieces within their
length, in parts so that a very frequent length is ranked by many tasks, and
each piece takes the place that the plan has for its rank.

Texts that name a special token of the vocabulary get its id there.  Null and
empty texts consist of the end id alone.  Repeated rows are packed each for
itself.  An empty table gives an empty result.  Columns other than the id and
the text are not read.  A text is held whole by one task, with its ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidewise.llm.tables import stored
from slidewise.llm.tokens import byte_level
from slidewise.sources.tables import read_table

SEQUENCE = 2048
END_ID = 0
ROUNDS = 40
#: Pieces of one length that are ranked together, on average at most.
RANKED_TOGETHER = 1000


def pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of at most ``sequence`` ids: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``.
    ``tokenizer`` is the file of a byte-level tokenizer.  Only the first piece of a document is shorter than a sequence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level(tokenizer).encode
        for batch in batches:
            row, columns = [], [[], [], [], []]
            for number, value in enumerate(batch.column(text)):
                ids = np.append(encode(value.as_py() or ""), END_ID).astype("<u4")
                total = len(ids)
                first = (total - 1) % sequence + 1
                borders = [0, *range(first, total + 1, sequence)]
                for piece, (a, b) in enumerate(zip(borders, borders[1:])):
                    row.append(number)
                    for column, x in zip(columns, (piece, a, b - a, zlib.crc32(ids[a:b]))):
                        column.append(x)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(row, pa.int64())), *map(pa.array, columns, types)],
                [key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def knapsack(prices: np.ndarray) -> np.ndarray:
    """For each capacity, the length to take first in the most valuable set
    of lengths that fits; 0 if nothing more is worth taking.  ``prices[n]`` is the value of length n."""
    size = len(prices)
    best, take = np.zeros(size), np.zeros(size, np.int64)
    for room in range(1, size):
        value = prices[1 : room + 1] + best[room - 1 :: -1][:room]
        take[room] = value.argmax() + 1
        best[room] = value[take[room] - 1]
        if best[room] <= best[room - 1]:
            best[room], take[room] = best[room - 1], take[room - 1]
    return take


def covering(demand: np.ndarray, rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """A near-optimal fractional cover of ``demand`` (pieces of each length) by configurations.

    Each round prices all lengths, and for every length takes the best
    configuration that holds it, in proportion to its pieces not covered yet.
    """
    lengths = np.flatnonzero(demand)
    size = len(demand)
    covered = np.zeros(size)
    chosen: dict[tuple[int, ...], float] = {}
    for turn in range(1, rounds + 1):
        lack = turn / rounds - covered / np.maximum(demand, 1)
        prices = np.where(demand > 0, np.arange(size) * np.exp(0.05 * np.clip(rounds * lack, -20, 20)), 0.0)
        take = knapsack(prices)
        for length in lengths[::-1].tolist():
            amount = demand[length] * turn / rounds - covered[length]
            if amount <= 0:
                continue
            content, room = [length], size - 1 - length
            while room and take[room]:
                content.append(int(take[room]))
                room -= content[-1]
            amount /= content.count(length)
            key = tuple(sorted(content, reverse=True))
            chosen[key] = chosen.get(key, 0.0) + amount
            for part in content:
                covered[part] += amount
    return chosen


def rounded(demand: np.ndarray, cover: dict[tuple[int, ...], float]) -> list[tuple[tuple[int, ...], int]]:
    """``cover`` in whole sequences, as far as there are pieces for it, and the rest packed best-fit."""
    size = len(demand)
    left = demand.astype(np.int64).copy()
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {room: [] for room in range(size)}
    for content, amount in sorted(cover.items(), key=lambda item: -item[1]):
        lengths, counts = np.unique(content, return_counts=True)
        number = min(round(amount), int((left[lengths] // counts).min()))
        if number:
            left[lengths] -= counts * number
            groups[size - 1 - sum(content)].append((content, number))
    # Best fit, longest pieces first: sequences with the least room that suffices take as many as they can, new ones last.
    for length in range(size - 1, 0, -1):
        need = int(left[length])
        for room in range(length, size):
            if room == size - 1:
                groups[room] = [((), need)] if need else []
            each = room // length
            while need and groups[room]:
                content, number = groups[room].pop()
                full = min(number, need // each)
                rest = need % each if full < number else 0
                need -= full * each + rest
                for more, taken in ((each, full), (rest, int(rest > 0)), (0, number - full - (rest > 0))):
                    if taken:
                        groups[room - more * length].append((content + (length,) * more, taken))
                if full < number:
                    break
        groups[size - 1] = []
    return [group for room in groups.values() for group in room]


def plan(demand: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Contents of sequences and how many sequences have each; every piece of ``demand`` is in exactly one.
    ``demand[n]`` counts pieces of length n; its last entry is for full sequences.

    Where all pieces are many, the rounded cover needs fewest sequences; where lengths are
    rare, rounding may cost more than it gains, and the best fit of all pieces is taken.
    """
    return min((rounded(demand, cover) for cover in (covering(demand), {})), key=lambda groups: sum(number for _, number in groups))


def places(contents: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Columns length, first rank, first sequence and offset, sorted: pieces of
    a length from the first rank on go to the sequences from the first one on."""
    rows, ranks, sequence = [], {}, 0
    for content, number in contents:
        offset = 0
        for length in content:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset))
            ranks[length] = rank + number
            offset += length
        sequence += number
    table = np.array(rows, np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def ranked(found: DataFrame, parts: int) -> DataFrame:
    """Adds ``rank``, counting from 0 within each length."""
    order = [name for name in found.columns if name != "length"]
    found = found.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (found.groupBy("length", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order))
    return (found.withColumn("own", own).join(before, ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("own") - 1).drop("part", "before", "own"))


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """The pieces of all documents with ``sequence_id`` and ``offset``."""
    found = stored(pieces(docs, tokenizer, key, text, sequence), "pieces")
    names = found.columns
    demand = np.zeros(sequence + 1, np.int64)
    for length, n in found.groupBy("length").count().collect():  # at most one row per length
        demand[length] = n
    table = places(plan(demand))
    #: One number orders places by length, then rank.
    wide = int(demand.max()) + 1
    starts = table[:, 0] * wide + table[:, 1]

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(starts, batch.column("length").to_numpy() * wide + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names),
                 pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])],
                [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)
    numbered = ranked(found, int(demand.max()) // RANKED_TOGETHER + 1)
    return numbered.select(*names, "rank").mapInArrow(seat, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of ``SEQUENCE`` ids.  ``tokenizers``
    is the folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, folder, "documents", ["doc_id", "text"]), path)
