"""Operators for training corpora against brute-force versions, on small texts
made up for the tests, with nulls, empty and long texts, ties and repeats."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from slidewise.llm import (
    contexttree, language, mixing, nearcopies, nearest, packing, placement, quality, repeats, urlfilter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n, syllables=("ta", "ri", "mo", "ken", "é", "lu", "sha", "b")):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [sentence(rng, rng.randint(55, 200)) for _ in range(60)]
    passage = sentence(rng, 70)
    texts += [sentence(rng, 30) + " " + passage + " " + sentence(rng, 40) for _ in range(4)]
    texts += [texts[0], texts[0], texts[1] + " one more word", texts[2].replace("ta", "TA", 1)]
    texts += [None, "", "  \n\t ", "x", "a b", "one\x0btwo\x85three \n\n one\n one", "lu lu lu " * 100, sentence(rng, 20_000)]
    return [(i, t, ("xx", "yy")[i % 2], (None, "a", "b", "é")[i % 4], len(t or ""), "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_measures_equal_counts_by_hand(rows):
    def by_hand(text):
        text = text or ""
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)]

    texts = [row[1] for row in rows] + ["a# | <b>\na# | <b>\n"]
    found = quality.measure(pa.array(texts))
    assert [[int(found[name][i]) for name in quality.MEASURES[:5]] for i in range(len(texts))] == [by_hand(t) for t in texts]


def test_estimated_rules_separate_good_from_bad(spark):
    rng = random.Random(1)
    good = [(i, sentence(rng, 12) + "\n" + "\n".join(sentence(rng, 12) for _ in range(8))) for i in range(200)]
    bad = [(1000 + i, sentence(rng, 100).replace(" ", "### ")) for i in range(20)]
    kept = quality.keep_good(spark.createDataFrame(good + bad, "doc_id long, text string"))
    assert {row.doc_id for row in kept.collect()} == {i for i, _ in good}


def hamming_groups(marks):
    label = {key: key for key in marks}
    while True:
        new = {a: min(label[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2) for a in marks}
        if new == label:
            return label
        label = new


def test_near_copy_groups_equal_all_pairs(docs, rows):
    def mark(text):
        words = [w.decode() for w in re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "").encode().split()]
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {row[0]: mark(row[1]) for row in rows}
    found = nearcopies.groups(docs).collect()
    assert {r.doc_id: r.fp % 2**64 for r in found} == marks
    assert {r.doc_id: r.component_id for r in found} == hamming_groups(marks)


def test_large_shards_lose_no_link(spark):
    rng = random.Random(3)
    center = rng.getrandbits(63)
    marks = {center ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for _ in range(150)}
    frame = spark.createDataFrame([(m,) for m in marks], "fp long")
    whole, cut = (sorted(map(tuple, nearcopies.stars(nearcopies.links(frame, part_size=n)).collect())) for n in (4096, 16))
    label = hamming_groups({m: m for m in marks})
    assert whole == cut == sorted((a, b) for a, b in label.items() if a != b)


def shared_words(rows):
    """Documents and places of all words in windows of 50 words that several documents hold."""
    words = {row[0]: WORD.findall(row[1] or "") for row in rows}
    holders = collections.defaultdict(set)
    for doc, own in words.items():
        for i in range(len(own) - 49):
            holders[tuple(own[i:i + 50])].add(doc)
    return {(doc, i + k) for doc, own in words.items() for i in range(len(own) - 49)
            if len(holders[tuple(own[i:i + 50])]) > 1 for k in range(50)}


def test_repeated_passages_cover_all_shared_windows(docs, rows):
    found = repeats.passages(docs).collect()
    assert {(r.doc_id, i) for r in found for i in range(r.first_word, r.end_word)} == shared_words(rows)


def test_passages_around_a_common_phrase_are_found(spark):
    rng = random.Random(11)
    texts = []
    for n_before in range(16):
        phrase, around = sentence(rng, 40), sentence(rng, 15).split()
        passage = " ".join([*around[:n_before], phrase, *around[n_before:]])
        texts += [f"{sentence(rng, 30)} {part} {sentence(rng, 30)}" for part in [phrase] * 9 + [passage] + [phrase] * 9 + [passage]]
    rows = list(enumerate(texts))
    found = repeats.passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, i) for r in found for i in range(r.first_word, r.end_word)} == shared_words(rows)
    assert all(r.other_doc_id == r.doc_id + (-10 if r.repeats_earlier else 10) for r in found)


def test_one_copy_of_every_passage_stays(docs, rows):
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns
    left = {r.doc_id: r for r in left.collect()}
    assert all(r.n_chars == len(r.text or "") for r in left.values())
    holders = collections.Counter(w for r in left.values() for w in {tuple(x) for x in zip(*(WORD.findall(r.text or "")[k:] for k in range(50)))})
    assert max(holders.values()) == 1
    assert 64 - 4 in left and 64 not in left  # the first copy of a passage stays; a whole copy goes


def test_columns_of_any_name_stay(spark):
    rng = random.Random(13)
    passage = sentence(rng, 60)
    rows = [(i, f"{sentence(rng, 20)} {passage}", "x", "y", "z") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts string, doc string, _cuts string")
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns and {tuple(r)[2:] for r in left.collect()} == {("x", "y", "z")}


def test_one_of_many_copies_stays_after_a_document_with_their_phrase(spark):
    rng = random.Random(12)
    texts, firsts = [], set()
    for _ in range(12):
        phrase = sentence(rng, 40)
        passage = f"{sentence(rng, 8)} {phrase} {sentence(rng, 7)}"
        firsts |= {len(texts), len(texts) + 1}
        texts += [f"{sentence(rng, 30)} {part} {sentence(rng, 30)}" for part in [phrase] + [passage] * 50]
    left = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(left) == len(texts)
    assert {r.doc_id for r in left if r.text == texts[r.doc_id]} == firsts


def test_nearest_vectors_equal_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).tolist() for i in range(300)}
    vectors |= {300: vectors[0], 301: vectors[0]}  # ties
    odd = {400: None, 401: [0.0] * 8, 402: [None] * 8, 403: [math.nan] * 8, 404: [math.inf] * 8, 405: []}
    frame = spark.createDataFrame(list((vectors | odd).items()), "id long, vector array<double>")
    found = collections.defaultdict(list)
    for r in nearest.search(frame, frame.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for query in (i for i in vectors if i % 20 == 0):
        scores = {i: float((np.array(vectors[query]) * v).sum()) for i, v in vectors.items() if i != query}
        assert found.pop(query) == sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5]
    assert not found


def test_url_decisions_follow_the_list_in_time(spark):
    day = lambda n: dt.date(2024, 1, n)
    changes = spark.createDataFrame(
        [("bad.example", day(5), "block"), ("bad.example", day(20), "drop"), ("bad.example/ok", day(10), "allow"),
         ("Sub.Bad.example", day(25), "block"), (None, day(1), "block")], "pattern string, listed_on date, action string")
    at = lambda n: dt.datetime(2024, 1, n, 12)
    cases = [("http://bad.example/x", at(4), False), ("http://bad.example/x", at(5), True), ("http://bad.example/x", at(20), False),
             ("https://u@www.BAD.example:80/ok/y?q", at(9), True), ("https://bad.example/ok/y?q", at(11), False),
             ("http://bad.example/okay", at(11), True), ("http://a.sub.bad.example", at(28), True), ("http://notbad.example", at(9), False),
             (None, at(9), False), ("no url", at(9), False), ("http://bad.example/x", None, False), ("http://bad.example/x", at(5), True)]
    captures = spark.createDataFrame([(i, u, t, "clash") for i, (u, t, _) in enumerate(cases)], "id long, url string, fetched_at timestamp, pattern string")
    found = urlfilter.judge(captures, changes)
    assert {r.id: r.blocked for r in found.collect()} == {i: c[2] for i, c in enumerate(cases)}
    assert urlfilter.judge(captures, changes.limit(0)).where("blocked").count() == 0


def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    odd = [(1000, "one<|endoftext|>two", "xx", "a", 0, "clash"), (1001, "a" + " " * 1_000_000 + "b", "xx", "a", 0, "clash")]
    rows = rows + odd
    docs = docs.unionByName(docs.sparkSession.createDataFrame(odd, SCHEMA))
    found = packing.pack(docs, path, sequence=256).toPandas()
    by_doc = {doc: part.sort_values("piece") for doc, part in found.groupby("doc_id")}
    for row in rows:
        ids = np.array(plain.encode(row[1] or "", add_special_tokens=False).ids + [0], "<u4")
        part = by_doc[row[0]]
        assert part.length.sum() == len(ids) and (part.length.iloc[1:] == 256).all()
        for piece in part.itertuples():
            assert packing.zlib.crc32(ids[piece.start : piece.start + piece.length]) == piece.ids_crc32
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        assert (part.length.cumsum() - part.length == part.offset).all() and part.length.sum() <= 256
    room = []  # of the sequences that plain best-fit packing opens
    for length in sorted(found.length, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 256) - length)
    assert found.sequence_id.nunique() <= len(room)


def test_mix_meets_targets(docs, rows):
    found = mixing.mix(docs).collect()
    sizes = collections.Counter()
    for row in rows:
        sizes[row[3]] += len(WORD.findall(row[1] or ""))
    weight = dict(zip(("a", "b", "é", None), (5, 2, 1, 5)))
    target = dict.fromkeys(sizes, 0.0)
    while (rest := sum(sizes.values()) - sum(target.values())) > 1e-6:
        free = [s for s in sizes if target[s] < 3 * sizes[s]]
        for s in free:
            target[s] = min(3 * sizes[s], target[s] + rest * weight[s] / sum(weight[x] for x in free))
    taken = collections.Counter()
    for r in found:
        source = rows[r.doc_id][3]
        assert r.size == len(WORD.findall(rows[r.doc_id][1] or "")) and r.source_size == sizes[source]
        assert r.taken <= 3 * r.size and abs(r.target - target[source]) < 1e-3 * target[source]
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1e-3 * target[s] + 1 for s in sizes)
    assert sorted(found, key=str) == sorted(mixing.mix(docs.repartition(5)).collect(), key=str)


def test_every_stretch_of_a_mix_is_near_the_targets(spark):
    rng = random.Random(9)
    shares = {"a": 5, "b": 2, "c": 1}
    rows = [(i, " ".join(["w"] * rng.randint(1, 40)), "abc"[i % 3], "clash", "clash", i) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies string, slot string, key long").repartition(4)
    sizes = {row[0]: len(row[1].split()) for row in rows}
    mixed = [(r.source, sizes[r.doc_id]) for r in mixing.mixed_documents(docs).collect()]
    assert mixing.mixed_documents(docs).columns == docs.columns
    for at in range(0, len(mixed) - 1000, 500):
        words = collections.Counter()
        for source, size in mixed[at : at + 1000]:
            words[source] += size
        assert all(abs(words[s] / words.total() - n / 8) < 0.02 for s, n in shares.items())
    # The schedule decides: half of the slots give half of the words.
    whole, half = (mixing.mix(docs, schedule).agg(F.sum("taken")).first()[0] for schedule in (
        mixing.slots, lambda sources: mixing.slots(sources).where("rank < n div 2").withColumn("n", F.expr("n div 2"))))
    assert abs(half / whole - 0.5) < 0.001


def test_few_slots_move_when_a_shard_leaves():
    names = [f"s{i}" for i in range(20)]
    before, after = placement.lookup_table(names, 2003), placement.lookup_table(names[:-1], 2003)
    counts = collections.Counter(before)
    assert len(counts) == 20 and max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != "s19") < 0.1 * 2003


def test_every_document_is_placed_by_its_slot(docs, rows):
    shards = ["a", "b", "c"]
    table = placement.lookup_table(shards, 101)
    slots = {row[0]: int(np.uint64(xxhash.xxh64_intdigest(row[0].to_bytes(8, "little"), seed=42)).astype(np.int64)) % 101 for row in rows}
    found = placement.place(docs, shards, size=101).collect()
    assert sorted(map(tuple, found)) == [(doc, slot, table[slot]) for doc, slot in sorted(slots.items())]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    kinds = {"north": ("sk", "ja", "ø", "vik", "lund"), "south": ("ra", "mio", "ella", "ca", "to")}
    texts = [(i, sentence(rng, 30, kinds[lang]), lang) for i, lang in enumerate(["north", "south"] * 100)]
    frame = spark.createDataFrame(texts + [(900, None, "north"), (901, "12 ?", "south"), (902, "", None)], "doc_id long, text string, lang string")
    found = language.identify(frame, language.fit(frame.where("doc_id < 100"))).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in texts} | {900: "und", 901: "und", 902: "und"}
    assert all(0 <= r.score <= 1 for r in found)


def test_a_repeated_row_adds_no_more_texts_than_the_sample_holds(spark, monkeypatch):
    rng = random.Random(6)
    kinds = {"north": ("sk", "ja", "ø", "vik", "lund"), "south": ("ra", "mio", "ella", "ca", "to")}
    texts = [(i, sentence(rng, 30, kinds[lang]), lang) for i, lang in enumerate(["north", "south"] * 30)]
    frame = spark.createDataFrame(texts + texts[:1] * 1000, "doc_id long, text string, lang string").repartition(3)
    sampled = []
    monkeypatch.setattr(language.np.linalg, "solve", lambda a, b, solve=np.linalg.solve: sampled.append(b) or solve(a, b))
    monkeypatch.setattr(language, "CELLS", 1000)
    found = language.identify(frame, language.fit(frame)).distinct().collect()
    assert sampled and {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in texts}


def test_language_scores_equal_kernel_ridge_regression(spark):
    rng = random.Random(8)
    kinds = {"north": ("sk", "ja", "ø", "ra"), "south": ("ra", "mio", "sk", "to"), "west": ("to", "ja", "ry", "th")}
    texts = [(i, sentence(rng, 12, kinds[lang]), lang) for i, lang in enumerate(["north", "south", "west"] * 8)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string")

    def grams(text):
        text = "".join(c if c.isalpha() else " " for c in text.lower()).encode()
        while b"  " in text:
            text = text.replace(b"  ", b" ")
        return {text[i:i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}

    # With every text a landmark, the Nystrom method is the kernel itself.
    own = [grams(text) for _, text, _ in texts]
    kernel = np.array([[len(a & b) / math.sqrt(len(a) * len(b)) for b in own] for a in own])
    names = sorted(kinds)
    wanted = np.array([[lang == name for name in names] for *_, lang in texts], float)
    alpha = np.linalg.solve(kernel @ kernel + language.RIDGE * (kernel + np.eye(len(own))), kernel @ wanted)
    scores = kernel @ alpha
    for r in language.identify(frame, language.fit(frame)).collect():
        assert r.lang_pred == names[scores[r.doc_id].argmax()]
        assert abs(r.score - scores[r.doc_id].max().clip(0, 1)) < 1e-3


def test_context_probabilities_sum_to_one():
    texts = pa.array(["abracadabra", "abba", ""])
    learned = contexttree.contexts(contexttree.texts_of(texts), 3)[0]
    context = learned[3] >> 8
    keys = np.union1d(learned, context << 8 | np.arange(256))
    counts = np.array([(learned == key).sum() for key in keys])
    levels = contexttree.weigh(keys, counts, 3)
    nodes, *rest = (np.concatenate([getattr(x, n) for x in levels]) for n in ("nodes", "zeros", "ones", "weighted"))
    above = contexttree.upper_levels(contexttree.parents(nodes), *rest)
    chances = 10 ** contexttree.weigh(keys, counts, 3, above)
    assert abs(chances[keys >> 8 == context].sum() - 1) < 1e-9


def test_scores_of_texts(docs, rows):
    held = {row[0] for row in rows if row[0] % 5 == 0}
    frame = docs.withColumn("held_out", F.col("doc_id") % 5 == 0).withColumn("block", F.col("doc_id") % 3)
    words = {row[0]: [*(row[1] or "").encode().lower().split(), None] for row in rows}
    counts = collections.Counter(w for doc, own in words.items() if doc not in held for w in own)
    total, kinds = sum(counts.values()), len(counts)
    found = contexttree.score(frame).collect()
    assert len(found) == len(rows)
    for r in found:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(r.base_score - sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)) < 1e-6
        assert r.score < 0


def test_empty_tables_give_empty_results(none):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    blocks = none.withColumn("held_out", F.lit(False)).withColumn("block", F.lit(0).cast("long"))
    vectors = none.selectExpr("doc_id AS id", "array(1.0D) AS vector")
    for frame in (quality.keep_good(none), nearcopies.groups(none), nearcopies.keep_firsts(none), repeats.without_repeats(none),
                  nearest.search(vectors, vectors), packing.pack(none, tokenizer), mixing.mix(none), mixing.mixed_documents(none),
                  placement.place(none, ["a"]), language.identify(none, language.fit(none)), contexttree.score(blocks)):
        assert frame.count() == 0
