"""Benchmark overlap against a search for every window, on texts made up for the test."""

from __future__ import annotations

import collections
import random
import re

import pytest

from slidewise.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, marks string, n_chars long", "item_id long, text string, marks string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items):
    windows = collections.defaultdict(set)
    for name, text in items:
        own = words(text)
        n = min(10, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            windows[tuple(own[k:k + n])].add("" if name is None else str(name))
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for n in range(1, 11):
            for k in range(len(own) - n + 1):
                if (names := windows.get(tuple(own[k:k + n]))):
                    hit |= set(range(k, k + n))
                    found |= names
        out.append((doc, len(own), tuple(sorted(hit)), tuple(sorted(found))))
    return sorted(out)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    some = lambda n: [rng.choice(["Ta", "ri", "mo", "kén", "x1", "Lu"]) + rng.choice(["ba", "do", ""]) for _ in range(n)]
    long = [some(40) for _ in range(12)]
    items = [(i, " ".join(text)) for i, text in enumerate(long)]
    items += [(20, "Lonely"), (20, "pair of"), (21, None), (22, " ?! "), (None, "pair of"), (23, items[0][1]), (24, "ünï")]
    docs = []
    for text in long:
        at = rng.randrange(28)
        part = [word.upper() for word in text[at:at + rng.randint(8, 14)]]
        docs.append("-".join(some(15)) + "\n" + ", ".join(part) + " " + "  ".join(some(15)))
    docs += [items[3][1], items[4][1] + " " + items[5][1], None, "", " \t", "lonely", "A lonely PAIR of lonely pairs", "ünï", "x ünï.", "of pair", "lonely " * 3000]
    docs = [*enumerate(docs), (0, docs[0])]
    return (docs, items, spark.createDataFrame([(*row, "clash", len(row[1] or "")) for row in docs], DOCS).repartition(3),
            spark.createDataFrame([(*row, "clash") for row in items], ITEMS))


@pytest.mark.parametrize("set_windows", [decontamination.SET_WINDOWS, 150])
def test_hits_equal_a_search_for_every_window(tables, set_windows):
    docs, items, docs_frame, items_frame = tables
    found = decontamination.mark(docs_frame, items_frame, "found", set_windows=set_windows).select("doc_id", "found.*").collect()
    got = sorted((r.doc_id, r.n_words, tuple(i for s in r.spans for i in range(s.first_word, s.end_word)), tuple(sorted(r["items"]))) for r in found)
    assert got == by_hand(docs, items)
    assert all(r.n_hit == sum(s.end_word - s.first_word for s in r.spans) for r in found)


def test_removed_items_leave_all_other_words(tables):
    docs, items, docs_frame, items_frame = tables
    hits = {row[0]: row for row in by_hand(docs, items)}
    kept = decontamination.without_items(docs_frame, items_frame, most_hit=0.6)
    assert kept.schema == docs_frame.schema
    left = {row.doc_id: row for row in kept.collect()}
    assert set(left) == {doc for doc, n, hit, _ in hits.values() if len(hit) <= 0.6 * n}
    for doc, text in docs:
        if doc in left:
            own, hit = words(text), set(hits[doc][2])
            assert words(left[doc].text) == [word for i, word in enumerate(own) if i not in hit]
            assert left[doc].n_chars == len(left[doc].text or "") and (hit or left[doc].text == text)


def test_empty_tables(spark, tables):
    *_, docs, items = tables
    assert decontamination.mark(docs.limit(0), items, "found").count() == 0
    assert decontamination.mark(docs, items.limit(0), "found").where("found.n_hit > 0").count() == 0
