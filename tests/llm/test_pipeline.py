"""The whole corpus pipeline over a small table made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from slidewise.llm import packing


def prose(rng, n):
    words = ["".join(rng.choices(["ta", "ri", "mo", "ken", "lu", "sha"], k=rng.randint(1, 4))) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]) + "." for i in range(0, n, 12))


def test_documents_pass_all_stages(spark, tmp_path):
    rng = random.Random(21)
    texts = [prose(rng, 150) for _ in range(120)]
    passage = prose(rng, 60)
    texts += [texts[0], texts[1]]  # copies
    texts += [f"{prose(rng, 80)}\n{passage}\n{prose(rng, 80)}" for _ in range(3)]
    texts += ["### " * 200, None, ""]  # no documents worth keeping
    rows = [(i, text, "en", "ab"[i % 2], len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = corpus_pipeline.stored(docs, name)
        kept.append({row.doc_id: row.text for row in docs.collect()})
    good, single, passages, mixed = kept
    assert set(good) == set(range(125))
    assert set(single) == set(range(120)) | {122, 123, 124}
    assert [sum(passage in text for text in found.values()) for found in (single, passages)] == [3, 1]
    assert set(mixed) <= set(passages)

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == set(mixed)
    for row in packed:
        ids = np.array(model.encode(mixed[row.doc_id], add_special_tokens=False).ids + [packing.END_ID], "<u4")
        assert packing.zlib.crc32(ids[row.start:row.start + row.length]) == row.ids_crc32
