"""Token correspondence against plain walks over both tokenizers' tokens, on texts made up for the test."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from slidewise.llm import alignment
from slidewise.llm.tokens import byte_level, byte_of_letter

SCHEMA = "doc_id long, text string, block string, links string, part string"
TEXTS = [None, "", " ", "x", "two  spaces \n\t and lines\n", "<|endoftext|> and <s></s><unk> are text here", "naïve 日本語 🙂 text", "a▁b", "<0x41>",
         "é" * 300, " " * 3000, "The end. The end. THE END!", "it's 1234567 o'clock\r\n", "a\u0000b"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(rows, left, right):
    a_model, b_model = Tokenizer.from_file(left), sentencepiece.SentencePieceProcessor(model_file=right)
    a_model.encode_special_tokens = True
    letters, found, counts = byte_of_letter(), [], collections.Counter()
    for doc, text in rows:
        a = [(i, bytes(letters[x] for x in a_model.id_to_token(i))) for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(b_model.id_to_piece(i)[3:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
             for i in b_model.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != b" " + text.encode() for side in (a, b)):
            found.append((doc, 0, 0, "", []))
            continue
        groups, links, b_end, a_end, own, others, rest = [], [], 0, 0, [], [], list(b)
        for i, token in a:
            own.append(i)
            a_end += len(token)
            while b_end < a_end:
                j, piece = rest.pop(0)
                others.append(j)
                b_end += len(piece)
            if a_end == b_end:
                groups.append(",".join(map(str, own)) + "|" + ",".join(map(str, others)))
                links.append((own[-1], others[-1]))
                own, others = [], []
        counts.update(links)
        found.append((doc, len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted((doc, n_a, n_b, len(links), len(links), mark, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
                  for doc, n_a, n_b, mark, links in found)


@pytest.mark.parametrize("block_links", [alignment.BLOCK_LINKS, 100])
def test_correspondence_equals_plain_walks(spark, files, block_links):
    rng = random.Random(6)
    texts = TEXTS + [" ".join(rng.choices(["token", "tokens", "tokenizer", "Größe", "42", "(so)", "…"], k=60)) for _ in range(30)]
    rows = [*enumerate(texts), (3, "x"), (3, "another text of the same id"), (None, "no id")]
    rows = [(-1 if doc is None else doc, text) for doc, text in rows]
    frame = spark.createDataFrame([(*row, *["clash"] * 3) for row in rows], SCHEMA).repartition(3)
    found = alignment.align(frame, *files, block_links=block_links).collect()
    assert sorted(map(tuple, found)) == by_hand(rows, *files)


def test_no_texts_give_no_rows(spark, files):
    assert alignment.align(spark.createDataFrame([], SCHEMA), *files).count() == 0


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_those_of_the_tokenizer(files, special):
    model = Tokenizer.from_file(files[0])
    model.encode_special_tokens = not special
    for text in [*filter(None, TEXTS), "a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "a" * 100_000, "x<|endoftext|>y <|endoftext|>"]:
        assert np.array_equal(byte_level(files[0]).encode(text, special), model.encode(text, add_special_tokens=False).ids)
