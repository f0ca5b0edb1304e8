"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, as a table of
its own, and returns what it keeps of them:

1. ``quality_rules`` drops documents that are probably bad.
2. ``near_copies`` keeps one document of each group of near-copies.
3. ``repeated_passages`` removes passages that an earlier document holds.
4. ``source_weights`` repeats and leaves out documents until every source
   has its share of the words.
5. ``packed_sequences`` packs the token ids of all documents into sequences.

Stages one to four return the columns of documents; the last returns the
pieces of documents with their places in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slidewise.llm import mixing, nearcopies, packing, quality, repeats
from slidewise.llm.tables import stored
from slidewise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return nearcopies.keep_firsts(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return repeats.without_repeats(docs)


def source_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("repeated_passages", repeated_passages),
    ("source_weights", source_weights),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
