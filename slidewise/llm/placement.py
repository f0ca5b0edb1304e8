"""Placing documents on shards by a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own,
and shards take turns claiming their best free slot.  Shards end up with
equal numbers of slots, and when a shard leaves, nearly all slots of the
others stay as they were, so few documents move.

A document's slot is the hash of its id; a null id hashes to a fixed slot.
Repeated ids share a shard; an empty table gives an empty result.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.sources.tables import read_table

#: A prime well above a hundred times the number of shards.
TABLE_SIZE = 65_537
SHARDS = [f"shard-{n:03d}" for n in range(256)]


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard of each slot.  Shard names must be distinct and fewer than ``size``, a prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    shards = sorted(shards)
    place = [xxhash.xxh64_intdigest(name, seed=1) % size for name in shards]
    stride = [xxhash.xxh64_intdigest(name, seed=2) % (size - 1) + 1 for name in shards]
    table: list[str | None] = [None] * size
    free = size
    while True:
        for turn, name in enumerate(shards):
            while table[place[turn]] is not None:
                place[turn] = (place[turn] + stride[turn]) % size
            table[place[turn]] = name
            free -= 1
            if not free:
                return table


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """``key``, ``slot`` and ``shard`` for every row; the broadcast table always has ``size`` rows."""
    table = docs.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, size))), "slot long, shard string")
    slot = F.pmod(F.xxhash64(key), F.lit(size).cast("long"))
    return docs.select(key, slot.alias("slot")).join(F.broadcast(table), "slot").select(key, "slot", "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return place(read_table(spark, folder, "documents", ["doc_id"]), SHARDS)
