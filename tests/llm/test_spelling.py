"""Spelling variants against a comparison of all words, on texts made up for the test."""

from __future__ import annotations

import collections
import random
import re

import pytest

from slidewise.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string"


def by_hand(texts):
    counts = collections.Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += len(run) >= 7
    counts = {word: n for word, n in counts.items() if n >= 2}
    near = {word: set() for word in counts}
    for word in counts:
        for other in counts:
            a, b = sorted((word, other), key=len)
            if len(a) == len(b):
                one = sum(x != y for x, y in zip(a, b)) == 1
            else:
                one = len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))
            if one:
                near[word].add(other)
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    letters = "abcdefgéÉ"
    words = ["".join(rng.choices(letters, k=rng.randint(7, 9))) for _ in range(60)]
    for word in list(words):
        at = rng.randrange(len(word))
        words += [word[:at] + rng.choice(letters) + word[at:], word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at + 1:],
                  word[1] + word[0] + word[2:]]
    # Forms of forms: each word is one letter from the next and ten times as rare.
    chain = [("stationen", 400), ("stationer", 40), ("statiouer", 4)]
    tie = [("bananenx", 30), ("bananeny", 30), ("bananen", 2)]
    out = [" ".join(rng.choices(words, k=200)) for _ in range(20)]
    out += [f"{word}, " * n for word, n in chain + tie]
    out += [None, "", " 12 ", "Stationen STATIONEN", "short word", "a" * 5000, "a" * 5000 + " " + "a" * 5001, "a" * 5001, "÷×÷×÷×÷ ÷×÷×÷×÷"]
    return out + out[:1]


def test_variants_equal_all_pairs(spark, texts):
    frame = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    expected = by_hand(texts)
    assert {(w, r) for w, _, r, *_ in expected} >= {("statiouer", "stationen"), ("bananen", "bananenx")}
    assert {tuple(row) for row in spelling.variants(frame).collect()} == expected
    # Many small boxes, laid out by few words, lose nothing.
    assert {tuple(row) for row in spelling.variants(frame, box_words=10, sample_words=80).collect()} == expected


def test_no_texts_give_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], SCHEMA)).count() == 0
