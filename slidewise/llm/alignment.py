"""Which tokens of two tokenizers correspond, counted over a corpus.

Both tokenizers cut the same bytes.  Where a token of the one side ends together
with a token of the other, the two are linked, and the tokens up to there
form a group.  A link weighs as much as the corpus has links of its two ids;
it is a best one if no other id is linked to its right-hand id more often.

Such counts have to come from all documents and go back to each of them:

1. Documents are taken in blocks.  The links of a block are counted and
   sorted by right id, then left id, and cut into parts by a
   hash of the right id.  Each part of a block is a run, compressed with
   zstd.  Documents keep, for each link, its place in their block's list.
2. A task merges the runs of one part with a heap, right id by right id.  All
   links of that id are then at hand, so its counts and their maximum are
   final and go back to the runs at once.
3. The runs of a block return to its documents, which look up their links.

An id pair that is in every document has one record for each block, not for
each document, so no part grows with a frequent token.

Texts that are null, empty or not kept byte for byte by both tokenizers have no
tokens.  Repeated rows count each for itself; an empty table gives an empty
result; columns other than the key and the text are not read.  A text is held whole
by one task, with arrays of about a hundred times its size.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.llm.tables import stored
from slidewise.llm.text import slices
from slidewise.llm.tokens import byte_level
from slidewise.sources.tables import read_table

#: Links of which a block is made, at least, unless a task has fewer.
BLOCK_LINKS = 4_000_000
#: Parts into which right ids are dealt, at least and at most.
PARTS = 32, 4096
#: Bits for an id, so that a part and two ids fit one number.
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
COUNTS = "n_a", "n_b", "n_groups", "n_links"


class Side:
    """Bytes of all tokens of one tokenizer, and how each is written in a group."""

    def __init__(self, tokens: dict[int, bytes], between: bytes, after: bytes):
        size = max(tokens) + 1
        self.bytes = pa.array([tokens.get(i, b"") for i in range(size)], pa.large_binary())
        #: At 2 * id the id within a group, at the next place as the last of its side.
        self.written = [b"%d%s" % (i, end) for i in range(size) for end in (between, after)]


@functools.cache
def pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def piece_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each piece: U+2581 is a space, and a byte piece its byte."""
    model = pieces(path)
    return {i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())}


@functools.cache
def sides(left: str, right: str) -> tuple[Side, Side, pa.Array]:
    """Both sides, and the written ids of both in one list."""
    a, b = Side(byte_level(left).bytes, b",", b"|"), Side(piece_bytes(right), b",", b";")
    return a, b, pa.array(a.written + b.written, pa.large_binary())


def taken(values: pa.Array, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``values`` at ``places`` one after the other, and where each begins and the last ends."""
    _, offsets, data = values.take(pa.array(places)).buffers()
    at = np.frombuffer(offsets, np.int64)[: len(places) + 1] if len(places) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if at[-1] else np.zeros(0, np.uint8), at


def borders(ids: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)


def encoded(texts: list[str], left: str, right: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids of each text on both sides; none where one of them changes the text."""
    encode = byte_level(left).encode
    none = np.zeros(0, np.uint32)
    ids = ([encode(" " + text, special=False) if text else none for text in texts],
           [np.array(x, np.uint32) for x in pieces(right).encode(texts, num_threads=1)])
    changed = np.zeros(len(texts), bool)
    wanted = [b" " + text.encode() if text else b"" for text in texts]
    for side, own in zip(sides(left, right), ids):
        data, at = taken(side.bytes, np.concatenate(own))
        at = at[borders(own)]
        if data[: at[-1]].tobytes() != b"".join(wanted):
            changed |= [data[a:b].tobytes() != text for a, b, text in zip(at, at[1:], wanted)]
    for row in np.flatnonzero(changed):
        ids[0][row] = ids[1][row] = none
    return ids


def between(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set between consecutive places ``at``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])


def aligned(texts: list[str], left: str, right: str) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """For each text the numbers ``COUNTS`` and the hash of its groups; then the linked ids of all texts."""
    a_side, b_side, written = sides(left, right)
    ids = encoded(texts, left, right)
    a_at, b_at = map(borders, ids)
    a, b = map(np.concatenate, ids)
    # All texts have the same bytes on both sides, so their ends can be compared in one line.
    a_end, b_end = taken(a_side.bytes, a)[1][1:], taken(b_side.bytes, b)[1][1:]
    size = int(a_end[-1]) + 1 if len(a_end) else 1
    ends = np.zeros((2, size), bool)
    ends[0][a_end] = ends[1][b_end] = True
    a_last, b_last = ends[1][a_end], ends[0][b_end]
    # Groups are written left ids first: a token stands behind all of its own side before it, and
    # behind those of the other side in earlier groups, for right ids also in the same group.
    a_close, b_close = np.flatnonzero(a_last) + 1, np.concatenate([[0], np.flatnonzero(b_last) + 1])
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + b_close[a_group]] = 2 * a.astype(np.int64) + a_last
    codes[np.arange(len(b)) + (a_close[b_group] if len(b) else 0)] = len(a_side.written) + 2 * b.astype(np.int64) + b_last
    data, at = taken(written, codes)
    at = at[a_at + b_at]
    hashes = [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(at.tolist(), at[1:].tolist())]
    groups = between(a_last, a_at)
    # Only the last tokens of a group end together, so it has one link.
    return np.stack([np.diff(a_at), np.diff(b_at), groups, groups]), hashes, a[a_last], b[b_last]


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64)


def part_of(right: np.ndarray, parts: int) -> np.ndarray:
    """The part of each right id; ids are dealt evenly, as low ids are more frequent."""
    return (right.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % parts


def blocks(docs: DataFrame, left: str, right: str, parts: int, key: str, text: str, block_links: int) -> DataFrame:
    """Rows of documents, with ``links`` as places in their block's list, and rows of runs, with ``part`` and ``run``."""
    kind = docs.schema[key].dataType.simpleString()
    schema = pa.schema([*((name, pa.int64()) for name in COUNTS), ("groups_sha256", pa.string()), ("links", pa.binary()),
                        ("block", pa.int64()), ("part", pa.int32()), ("run", pa.binary())])

    def closed(number: int, rows: list[pa.RecordBatch], pairs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """The documents and runs of one block."""
        both = np.concatenate(pairs)
        part = part_of(both & ID_MASK, parts)
        order = np.lexsort((both >> ID_BITS, both & ID_MASK, part))
        ordered = both[order]
        first = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(both) else np.zeros(0, bool)
        place = np.empty(len(both), np.int32)
        place[order] = np.cumsum(first) - 1
        at = 0
        for batch in rows:
            count = batch.column("n_links").to_numpy()
            cuts = at + np.concatenate([[0], np.cumsum(count)])
            links = [place[x:y].tobytes() for x, y in zip(cuts, cuts[1:])]
            at = cuts[-1]
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(links, pa.binary()), pa.array(np.full(n, number)), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                [key, *schema.names])
        begin = np.flatnonzero(first)
        ids, counts, own = ordered[begin], np.diff(np.append(begin, len(both))), part[order][begin]
        cuts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(own) else []
        runs = [packed(np.concatenate([ids[x:y], counts[x:y]])) for x, y in zip(cuts, [*cuts[1:], len(ids)])]
        n = len(runs)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, rows[0].schema.field(key).type), *(pa.nulls(n, schema.field(i).type) for i in range(6)),
                 pa.array(np.full(n, number)), pa.array(own[cuts].astype(np.int32)), pa.array(runs, pa.binary())], [key, *schema.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        rows, pairs, held = [], [], 0
        for batch in slices(batches, text):
            counts, hashes, a, b = aligned(pc.fill_null(batch.column(text), "").to_pylist(), left, right)
            rows.append(pa.RecordBatch.from_arrays(
                [batch.column(key), *map(pa.array, counts), pa.array(hashes, pa.string())], [key, *COUNTS, "groups_sha256"]))
            pairs.append(a.astype(np.int64) << ID_BITS | b)
            held += len(a)
            if held >= block_links:
                yield from closed(number, rows, pairs)
                number, rows, pairs, held = number + 1, [], [], 0
        if rows:
            yield from closed(number, rows, pairs)

    fields = f"`{key}` {kind}, {', '.join(f'{name} long' for name in COUNTS)}, groups_sha256 string, links binary, block long, part int, run binary"
    return docs.select(key, text).mapInArrow(run, fields)


def merged(runs: pa.Table) -> pa.Table:
    """The runs of one part, each with twice the corpus-wide count of its pairs, plus one where that is the most for the right id."""
    halves = [np.split(unpacked(run), 2) for run in runs.column("run").to_pylist()]
    rights = [ids & ID_MASK for ids, _ in halves]
    cuts = [[*np.flatnonzero(np.diff(right, prepend=-1)).tolist(), len(right)] for right in rights]
    back = [np.empty(len(right), np.int64) for right in rights]
    waiting = [(int(right[0]), run, 0) for run, right in enumerate(rights)]
    heapq.heapify(waiting)
    while waiting:
        current, spans = waiting[0][0], []
        while waiting and waiting[0][0] == current:
            _, run, turn = waiting[0]
            begin, end = cuts[run][turn : turn + 2]
            spans.append((run, begin, end))
            if end < len(rights[run]):
                heapq.heapreplace(waiting, (int(rights[run][end]), run, turn + 1))
            else:
                heapq.heappop(waiting)
        pairs, counts = (np.concatenate([halves[run][k][begin:end] for run, begin, end in spans]) for k in (0, 1))
        order = np.argsort(pairs, kind="stable")
        first = np.diff(pairs[order], prepend=-1) != 0
        totals = np.add.reduceat(counts[order], np.flatnonzero(first))
        result = np.empty(len(pairs), np.int64)
        result[order] = (2 * totals + (totals == totals.max()))[np.cumsum(first) - 1]
        at = 0
        for run, begin, end in spans:
            back[run][begin:end] = result[at : at + end - begin]
            at += end - begin
    return pa.table({"block": runs.column("block"), "part": runs.column("part"), "run": pa.array(map(packed, back), pa.binary())})


def looked_up(docs: pa.Table, runs: pa.Table) -> pa.Table:
    """Documents of one block with the sums over their links, whose counts the block's ``runs`` hold in order of parts."""
    runs = runs.sort_by("part").column("run").to_pylist()
    counts = np.concatenate([np.zeros(0, np.int64), *map(unpacked, runs)])
    found = [counts[np.frombuffer(links, np.int32)] for links in docs.column("links").to_pylist()]
    return (docs.drop_columns(["links", "block"])
            .append_column("n_best", pa.array([int((x & 1).sum()) for x in found], pa.int64()))
            .append_column("count_sum", pa.array([int((x >> 1).sum()) for x in found], pa.int64())))


def align(docs: DataFrame, left: str, right: str, key: str = "doc_id", text: str = "text",
          parts: int | None = None, block_links: int = BLOCK_LINKS) -> DataFrame:
    """How the tokens of each text correspond.

    ``left`` is a byte-level tokenizer file, given the text after a space,
    ``right`` a sentencepiece model, which adds that space itself.  Columns:
    ``key``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256`` (of groups written as ``a1,a2|b1;a3|b2``, empty without
    tokens), ``n_best`` and ``count_sum`` over the links.
    """
    parts = parts or min(max(docs.rdd.getNumPartitions(), PARTS[0]), PARTS[1])
    found = stored(blocks(docs, left, right, parts, key, text, block_links), "aligned")
    runs = found.where("part IS NOT NULL").select("block", "part", "run")
    counted = stored(runs.groupBy("part").applyInArrow(merged, "block long, part int, run binary"), "counted")
    rows = found.where("part IS NULL").drop("part", "run")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("links", "block").schema)
    return rows.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(looked_up, f"{columns}, n_best long, count_sum long")


def token_correspondence(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens by ``byte_bpe_50k.json`` held against those by
    ``piece_bpe_32k.model``.  ``tokenizers`` is the folder of these files, by default the one that TOKENIZER_DIR names."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return align(docs, os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
