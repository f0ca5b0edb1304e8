"""Near-copies of documents by SimHash fingerprints and BK-trees.

Each document gets a 64-bit fingerprint of its word shingles.  Documents
whose fingerprints differ in few bits are linked, and linked documents form
groups.

Two fingerprints at most ``RADIUS`` = 2 bits apart agree on at least two of
their four 16-bit quarters.  So every distinct fingerprint goes to six
shards, one for each pair of quarters and their value, and only members of a
shard can be linked.  A shard's members form a BK-tree: a node's children
are keyed by their number of differing bits, and a search for everything
within the radius follows only the edges that the triangle inequality
allows.  Large shards are cut into parts that meet two by two, so that no
task holds more than two parts.  A tree returns a spanning forest of the
links it finds, never all pairs.

Null and empty texts have fingerprint zero and are linked like any other;
repeated rows share a group; an empty table gives an empty result.  Columns
other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.llm.components import stars
from slidewise.llm.tables import stored
from slidewise.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
PART_SIZE = 4096
#: Bit b of byte value v.
BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float32)
BYTE_PLACE = np.arange(8, dtype=np.uint16) * 256


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles.

    A-Z count as a-z, words are parted by ASCII white space, and a shingle is
    ``width`` words joined by spaces; a shorter text is one shingle.  A bit is
    set if it is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    shingles = map(b" ".join, zip(*(words[k : k + n] for k in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64, n)
    places = hashes.view(np.uint8).reshape(n, 8) + BYTE_PLACE
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256).astype(np.float64) @ BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fp``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(x.as_py()) for x in batch.column(text)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(marks)], [key, "fp"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fp long")


class BKTree:
    """Values arranged by their number of differing bits to each parent."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: list[list[tuple[int, int]]] = [[] for _ in values]
        waiting = [np.arange(len(values))]
        while waiting:
            members = waiting.pop()
            root, rest = members[0], members[1:]
            if not len(rest):
                continue
            apart = np.bitwise_count(values[rest] ^ values[root])
            order = np.argsort(apart, kind="stable")
            rest, apart = rest[order], apart[order]
            cuts = np.flatnonzero(np.diff(apart)) + 1
            for group, distance in zip(np.split(rest, cuts), apart[np.append(0, cuts)].tolist()):
                self.children[root].append((distance, int(group[0])))
                waiting.append(group)

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each node that is near any query: the node and those queries, as positions."""
        waiting = [(0, np.arange(len(queries)))] if len(self.values) else []
        while waiting:
            node, asking = waiting.pop()
            apart = np.bitwise_count(queries[asking] ^ self.values[node]).astype(np.int16)
            near = asking[apart <= radius]
            if len(near):
                yield node, near
            for distance, child in self.children[node]:
                follow = asking[np.abs(apart - distance) <= radius]
                if len(follow):
                    waiting.append((child, follow))


def forest(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value, one that it is linked with through any number of steps:
    the same for all of a group."""
    parent = np.arange(len(values))
    for node, near in BKTree(values).search(values, radius):
        if len(near) == 1:
            continue
        roots = parent[near]
        while (parent[roots] != roots).any():
            roots = parent[roots]
        roots = np.unique(roots)
        parent[roots] = roots[0]
        parent[near] = roots[0]
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return values[parent]


def link_groups(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of rows that have the same shard and parts; a run may cross batches."""
    left = None
    names = ["a", "b"]

    def links(table: pa.Table, last: bool) -> tuple[pa.RecordBatch | None, pa.Table]:
        ids = np.stack([table.column(c).to_numpy() for c in ("shard", "i", "j")])
        cuts = np.flatnonzero((np.diff(ids) != 0).any(0)) + 1
        borders = [0, *cuts.tolist(), *([table.num_rows] if last else [])]
        marks = table.column("fp").to_numpy().view(np.uint64)
        found = [(marks[a:b], forest(marks[a:b], radius)) for a, b in zip(borders, borders[1:]) if b - a > 1]
        pairs = [np.concatenate(x).view(np.int64) for x in zip(*found)] or [np.zeros(0, np.int64)] * 2
        apart = pairs[0] != pairs[1]
        return pa.RecordBatch.from_arrays([pa.array(x[apart]) for x in pairs], names), table.slice(borders[-1])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        left = pa.concat_tables([left, rows]) if left is not None else rows
        if left.num_rows:
            out, left = links(left, False)
            yield out
    if left is not None and left.num_rows:
        yield links(left, True)[0]


def links(marks: DataFrame, radius: int = RADIUS, part_size: int = PART_SIZE) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints ``fp`` within the radius, through others or directly."""
    if radius > 2:
        raise ValueError("the shards find fingerprints at most 2 bits apart")
    quarters = [F.shiftrightunsigned("fp", 16 * k).bitwiseAND(0xFFFF) for k in range(4)]
    keys = [F.lit(n << 32) + F.shiftleft(quarters[i], 16) + quarters[j] for n, (i, j) in enumerate(combinations(range(4), 2))]
    routed = marks.select("fp", F.explode(F.array(*keys)).alias("shard"))
    sizes = routed.groupBy("shard").agg(F.ceil(F.count("*") / part_size).alias("parts"), F.count("*").alias("n")).where("n > 1")
    met = (routed.join(sizes.drop("n"), "shard")
           .withColumn("own", F.pmod(F.xxhash64("fp"), "parts"))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
           .select("shard", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp"))
    return (met.repartition("shard", "i", "j").sortWithinPartitions("shard", "i", "j")
            .mapInArrow(partial(link_groups, radius=radius), "a long, b long"))


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """``key``, ``fp`` and ``component_id``, the smallest key reachable by links, for every row."""
    marked = stored(fingerprints(docs, key, text), "fingerprints")
    firsts = marked.groupBy("fp").agg(F.min(key).alias("first"))
    joined = stars(links(firsts, radius)).selectExpr("a AS fp", "b AS root")
    firsts = firsts.join(joined, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(firsts.join(smallest, "root").select("fp", "component_id"), "fp").select(key, "fp", "component_id")


def keep_firsts(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest key.

    All columns stay.  Of rows that share a key one stays; rows without a key
    cannot be told apart, and all stay.
    """
    firsts = groups(docs, key, text, radius).select(F.col("component_id").alias(key)).distinct()
    kept = docs.where(F.col(key).isNotNull()).join(firsts, key, "left_semi").dropDuplicates([key])
    return kept.unionByName(docs.where(F.col(key).isNull()))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return groups(docs).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
