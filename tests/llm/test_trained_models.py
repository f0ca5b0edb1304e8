"""Models that are trained on the corpus against plain Python versions that look at
every document and every node one by one.  The texts are made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

from slidewise.llm import contexttree, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def decisions(text, depth):
    """Each bit of the text and its end: the bytes before, the last one first, the bits of its byte so far, and the bit."""
    data = re.sub(rb"[A-Z]", lambda m: m.group().lower(), (text or "").encode()) + b"\0"
    for i, byte in enumerate(data):
        before = (b"\0" * depth + data[:i])[-depth:][::-1]
        bits = f"{byte:08b}"
        for k, bit in enumerate(bits):
            yield before, bits[:k], int(bit)


def context_tree_scores(texts, learned, depth):
    """The log10 probability of each text by a tree whose nodes are visited one by one."""
    counts = collections.defaultdict(lambda: [0, 0])
    children = collections.defaultdict(set)
    for text in learned:
        for before, bits, bit in decisions(text, depth):
            for d in range(depth + 1):
                counts[before[:d], bits][bit] += 1
                if d < depth:
                    children[before[:d], bits].add((before[: d + 1], bits))
    own, weighted = {}, {}
    for node in sorted(counts, key=lambda node: -len(node[0])):
        zeros, ones = counts[node]
        own[node] = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        below = sum(weighted[child] for child in children[node])
        weighted[node] = own[node] if len(node[0]) == depth else (
            math.log(0.5) + max(own[node], below) + math.log1p(math.exp(-abs(own[node] - below))))

    def chance(before, bits):
        found = None
        for d in range(depth, -1, -1):
            node = before[:d], bits
            if node not in own:
                continue
            zeros, ones = counts[node]
            estimate = (ones + 0.5) / (zeros + ones + 1)
            share = 0.5 * math.exp(own[node] - weighted[node])
            found = estimate if found is None else share * estimate + (1 - share) * found
        return 0.5 if found is None else found

    return [sum(math.log10(chance(before, bits) if bit else 1 - chance(before, bits)) for before, bits, bit in decisions(text, depth))
            for text in texts]


def test_scores_equal_a_tree_visited_node_by_node(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["the", "The", "cab", "cabin", "é", "a"], k=rng.randint(3, 25))) for _ in range(30)]
    texts += [None, "", "zebra \x7f 日本", texts[0], texts[0]]
    held = [i % 4 == 1 for i in range(len(texts))]
    frame = spark.createDataFrame([(i, t, h, i % 3) for i, (t, h) in enumerate(zip(texts, held))],
                                  "doc_id long, text string, held_out boolean, block long")
    found = {r.doc_id: r.score for r in contexttree.score(frame).collect()}
    expected = context_tree_scores(texts, [t for t, h in zip(texts, held) if not h], contexttree.DEPTH)
    assert len(found) == len(texts)
    assert max(abs(found[i] - score) for i, score in enumerate(expected)) < 1e-6


def vote(share, whole, bad, good):
    ratio = share / max(whole, 1)
    return 2 if ratio > bad else 1 if ratio <= good else 0


def votes_by_hand(text):
    """What each rule says of a text: 1 is good, 2 is bad, 0 abstains."""
    text = text or ""
    words = WORD.findall(text)
    letters = [c for c in text if c.isascii() and c.isalpha() or ord(c) > 127]
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n, chars = len(words), sum(map(len, words))
    plain = sum(not any(c.isascii() and c.isalpha() or ord(c) > 127 for c in word) for word in words)
    return [2 if n < 50 else 0,
            vote(len(re.findall(r"[#*$%&|<>]", text)), n, 0.1, 0.02),
            vote(len(again), n, 0.3, 0.1),
            vote(len(lines) - len(set(lines)), len(lines), 0.3, 0.0),
            vote(len(re.findall("[A-Z]", text)), len(letters), 0.3, 0.1),
            vote(chars - len(letters), chars, 0.25, 0.1),
            vote(plain, n, 0.2, 0.05),
            vote(len(re.findall("[.!?]", text)), n, 0.5, 0.3)]


def posteriors_by_hand(votes):
    """Expectation-maximisation over single documents: the probability that each is good."""
    good = [float(2 not in own) for own in votes]
    for _ in range(200):
        fits = []
        for belongs in (good, [1 - g for g in good]):
            prior = (sum(belongs) + 1) / (len(votes) + 2)
            said = [[0.1 + sum(b for b, own in zip(belongs, votes) if own[rule] == v) for v in (1, 2)] for rule in range(len(votes[0]))]
            fits.append([math.log(prior) + sum(math.log(said[rule][v - 1] / sum(said[rule])) for rule, v in enumerate(own) if v)
                         for own in votes])
        good = [1 / (1 + math.exp(min(bad - fine, 500))) for fine, bad in zip(*fits)]
    return good


def test_verdicts_equal_estimation_over_single_documents(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgé", k=rng.randint(2, 8)))
    texts = []
    for _ in range(150):
        lines = [" ".join(word() for _ in range(rng.randint(5, 15))) + "." for _ in range(rng.randint(3, 12))]
        # Some faults alone, some together.
        if rng.random() < 0.3:
            lines += [lines[0]] * rng.randint(1, 8)
        if rng.random() < 0.2:
            lines = [line.upper() for line in lines]
        if rng.random() < 0.3:
            lines = [re.sub(" ", lambda m: rng.choice([" ", " # ", " 12 ", "! "]), line) for line in lines]
        texts.append("\n".join(lines))
    texts += [None, "", " \n ", texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.p_good for r in quality.assess(docs, quality.fit(docs)).collect()}
    expected = posteriors_by_hand([votes_by_hand(text) for text in texts])
    assert max(abs(found[i] - p) for i, p in enumerate(expected)) < 1e-6
    assert 20 < sum(p >= 0.5 for p in expected) < len(texts) - 20

    def fails(text):
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        return len(words) < 50 or 2 * len(again) > len(words)

    kept = {r.doc_id for r in quality.keep_good(docs).select("doc_id").collect()}
    assert kept == {i for i, p in enumerate(expected) if p >= 0.5 and not fails(texts[i])}
