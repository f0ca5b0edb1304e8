"""Grouping spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A near word that is much more frequent is the word's form, and the
forms of forms lead to its root.

One edit changes the letter counts of a word by at most one letter less and one
letter more, an L1 distance of at most two.  So words are points in the space of
letter counts, and for each pair of lengths a k-d tree finds the points so
near: it leaves out every box that is further away than the edit allows.
What it finds has nearly the same letters; comparing their order decides.

The space of each word length is first cut into boxes of about ``BOX_WORDS`` words by
a tree over a bounded sample.  Every word goes to its own box and, as a search,
to all boxes within reach, so a task holds one box and no pair is lost,
however well the sample fits.  A box returns counts and the best near word,
never pairs.

Words are maximal runs of Latin letters (ASCII and U+00C0 to U+00FF), and only
A-Z count as a-z.  Null and empty texts have none.  Ties go to the smallest word in code-point
order.  Repeated rows count each; an empty table gives an empty result;
columns other than the text are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewise.llm.tables import stored
from slidewise.llm.text import slices

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as a word its form is, at least.
FORM_RATIO = 10
BOX_WORDS = 10_000
#: Words, at most, from which boxes are laid out.
SAMPLE_WORDS = 200_000
LEAF_WORDS = 64
#: Letters are counted by the last five bits of their code point, up to this count in signatures.
LETTERS, LEVELS = 32, 4
#: Letters that a near word may have more and less, by how much longer it is.
REACH = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}
COMPARED = 1 << 21


def word_counts(docs: DataFrame, text: str = "text", letters: int = LEAST_LETTERS) -> DataFrame:
    """Every ``word`` of at least ``letters`` letters and its occurrences ``n``."""
    word = re.compile(r"[a-zÀ-ÿ]{%d,}" % letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 16 << 20):
            counts = Counter()
            for value in batch.column(text):
                counts.update(word.findall((value.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def codes_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    rows = np.arange(len(codes))[:, None] * LETTERS
    return np.bincount((rows + codes % LETTERS).ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


def signatures(counts: np.ndarray) -> np.ndarray:
    """Letter counts as bits, so that differing bits never exceed the L1 distance."""
    bits = counts[:, :, None] > np.arange(LEVELS)
    return np.packbits(bits.reshape(len(counts), -1), axis=1).view(np.uint64)


class BoxTree:
    """A k-d tree over letter counts; its leaves hold up to ``leaf`` points, more only if these are equal."""

    def __init__(self, points: np.ndarray, leaf: float):
        self.leaves: list[np.ndarray] = []
        #: Letter, greatest count of the lower side, least and greatest count in the node, and both sides; or a leaf.
        self.nodes: list[tuple[int, ...]] = []
        self.add(points, np.arange(len(points)), leaf, np.zeros(LETTERS, np.int64), np.full(LETTERS, np.iinfo(np.int32).max, np.int64))

    def add(self, points: np.ndarray, own: np.ndarray, leaf: float, low: np.ndarray, high: np.ndarray) -> int:
        node = len(self.nodes)
        self.nodes.append((len(self.leaves),))
        held = points[own]
        if len(own) <= leaf or (held == held[0]).all():
            self.leaves.append(own)
            return node
        letter = int(held.var(axis=0).argmax())
        values = held[:, letter]
        cut = int(min(np.median(values), values.max() - 1))
        upper = high.copy(), low.copy()
        upper[0][letter], upper[1][letter] = cut, cut + 1
        sides = (self.add(points, own[values <= cut], leaf, low, upper[0]), self.add(points, own[values > cut], leaf, upper[1], high))
        self.nodes[node] = (letter, cut, int(low[letter]), int(high[letter]), *sides)
        return node

    def search(self, points: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf within reach of any point, with these points: its box holds counts
        with at most ``more`` letters above and ``less`` letters below theirs."""
        nothing = np.zeros(len(points), np.int64)
        waiting = [(0, np.arange(len(points)), nothing, nothing)]
        while waiting:
            node, own, above, below = waiting.pop()
            if len(self.nodes[node]) == 1:
                yield self.nodes[node][0], own
                continue
            letter, cut, low, high, lower, upper = self.nodes[node]
            count = points[own, letter]
            # A side is nearer to one end than the node was; only the difference is new.
            down = below + np.maximum(count - cut, 0) - np.maximum(count - high, 0)
            up = above + np.maximum(cut + 1 - count, 0) - np.maximum(low - count, 0)
            for side, near, a, b in ((lower, down <= less, above, down), (upper, up <= more, up, below)):
                if near.any():
                    waiting.append((side, own[near], a[near], b[near]))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether one edit turns each row of ``short`` into that of ``long``, which has as many letters or one more."""
    n = short.shape[1]
    if long.shape[1] == n:
        return (short != long).sum(axis=1) == 1
    head, tail = short != long[:, :-1], short != long[:, 1:]
    first = np.where(head.any(axis=1), head.argmax(axis=1), n)
    last = np.where(tail.any(axis=1), n - tail[:, ::-1].argmax(axis=1), 0)
    return last <= first


def near_pairs(tree: BoxTree, held: np.ndarray, held_marks: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words ``asked`` and of the words near them that the tree holds, given as code points."""
    longer = held.shape[1] - asked.shape[1]
    counts = letter_counts(asked)
    marks = signatures(counts)
    for leaf, own in tree.search(counts, *REACH[longer]):
        members = tree.leaves[leaf]
        step = max(1, COMPARED // len(members))
        for at in range(0, len(own), step):
            some = own[at : at + step]
            apart = sum(np.bitwise_count(marks[some, k][:, None] ^ held_marks[members, k]) for k in range(marks.shape[1]))
            a, b = np.nonzero(apart <= 2 - abs(longer))
            a, b = some[a], members[b]
            same = one_edit(asked[a], held[b]) if longer >= 0 else one_edit(held[b], asked[a])
            yield a[same], b[same]


def box_results(rows: pa.Table) -> pa.Table:
    """For each searching word of one box with any near word there: their number, and the most frequent with its ``n``."""
    words = np.array(rows.column("word").to_pylist(), object)
    n = rows.column("n").to_numpy()
    held = np.flatnonzero(rows.column("held").to_numpy())
    out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(held):
        codes = codes_of(words[held].tolist())
        counts = letter_counts(codes)
        tree, marks = BoxTree(counts, LEAF_WORDS), signatures(counts)
        length = pc.utf8_length(rows.column("word")).to_numpy()
        for size in np.unique(length):
            own = np.flatnonzero(length == size)
            for a, b in near_pairs(tree, codes, marks, codes_of(words[own].tolist())):
                out[0].append(own[a])
                out[1].append(held[b])
    asked, found = map(np.concatenate, out)
    by_word = np.empty(len(words), np.int64)
    by_word[np.argsort(words)] = np.arange(len(words))
    order = np.lexsort((by_word[found], -n[found], asked))
    asked, found = asked[order], found[order]
    first = np.flatnonzero(np.diff(asked, prepend=-1))
    return pa.table({"word": pa.array(words[asked[first]], pa.string()), "n_near": np.diff(np.append(first, len(asked))),
                     "near": pa.array(words[found[first]], pa.string()), "near_n": n[found[first]]})


def layout(words: DataFrame, box_words: int, sample_words: int) -> dict[int, BoxTree]:
    """For each word length a tree whose leaves are the boxes."""
    share = min(1.0, sample_words / max(1, words.count()))
    scale = 1 << 30
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(scale)) < int(share * scale)).select("word").toArrow().column("word")
    length = pc.utf8_length(sample).to_numpy()
    return {int(size): BoxTree(letter_counts(codes_of(sample.filter(pa.array(length == size)).to_pylist())), box_words * share)
            for size in np.unique(length)}


def routed(words: DataFrame, boxes: dict[int, BoxTree]) -> DataFrame:
    """Each word in every box that its near words may lie in; ``held`` marks its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pc.utf8_length(batch.column("word")).to_numpy()
            for size in np.unique(length):
                own = batch.filter(pa.array(length == size))
                counts = letter_counts(codes_of(own.column("word").to_pylist()))
                for longer, reach in REACH.items():
                    tree = boxes.get(int(size) + longer)
                    home = np.full(len(counts), -1)
                    if longer == 0:
                        home[:] = 0
                        for box, inside in tree.search(counts, 0, 0) if tree else ():
                            home[inside] = box
                    for box, near in tree.search(counts, *reach) if tree else [(0, np.arange(len(counts)))]:
                        rows = own.take(pa.array(near))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(near), x, np.int32)) for x in (size + longer, box)]
                            + [rows.column("word"), rows.column("n"), pa.array(home[near] == box)], ["size", "box", "word", "n", "held"])

    return words.mapInArrow(run, "size int, box int, word string, n long, held boolean")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and its ``root``, the end of the chain of forms.  Each form is several times as frequent as
    the one before, so chains are short."""
    ends = stored(forms.selectExpr("word", "form AS root"), "roots")
    steps = forms.selectExpr("word AS root", "form AS next")
    while True:
        further = stored(ends.join(steps, "root", "left"), "roots")
        if further.where("next IS NOT NULL").isEmpty():
            return ends
        ends = further.select("word", F.coalesce("next", "root").alias("root"))


def variants(docs: DataFrame, text: str = "text", letters: int = LEAST_LETTERS, least: int = LEAST_COUNT, ratio: int = FORM_RATIO,
             box_words: int = BOX_WORDS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """Every word with at least ``letters`` letters and ``least`` occurrences.

    Columns: ``word``, ``form`` (its most frequent near word, if at least ``ratio`` times as
    frequent), ``root`` (the last of the forms of forms, or the word itself), occurrences ``n``, number of near
    words ``n_near``, and ``form_n``, the occurrences of the form.
    """
    words = stored(word_counts(docs, text, letters).where(F.col("n") >= least), "words")
    boxes = routed(words, layout(words, box_words, sample_words))
    found = boxes.groupBy("size", "box").applyInArrow(box_results, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= ratio * F.col("n")
    known = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n")), "forms")
    return (known.join(roots(known.where("form IS NOT NULL").select("word", "form")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
