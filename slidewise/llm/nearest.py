"""Exact nearest neighbours by inner product, from int8 tiles.

Queries and candidates are cut into blocks, and every query block meets every
candidate block in a task of its own, whose size does not depend on the
table.  There the vectors are rounded to int8 and multiplied tile by tile.
The product of rounded vectors is exact in integers, and by the
Cauchy-Schwarz inequality it differs from the true one by no more than

    |x'| |y - y'| + |x - x'| |y|

where ' marks rounded vectors.  A pair whose upper bound is below the k-th
lower bound of its query cannot be among the k nearest; the pairs that
survive are computed anew in double precision.  Each task keeps k pairs for
each query, and heaps merge those of all blocks.

Vectors take no part if they are null, empty or zero, or hold null or
non-finite components; only vectors of equal length meet.  Ties go to the
smaller id.  Repeated candidate rows are candidates each for itself, and
repeated query ids are searched once.  A table without usable vectors gives an empty
result.  Columns other than id and vector are not read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.sources.tables import read_table

K = 20
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16_384
TILE = 1024


def usable(vector: Column) -> Column:
    """Vectors with only finite components, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


class Rounded:
    """Vectors with their int8 form, kept as float32 in which products of int8
    values are exact for up to 1,000 components and close far beyond."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(1) / 127
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.float32)
        near = self.codes * self.scale[:, None]
        self.near_norm = np.linalg.norm(near, axis=1)
        self.error = np.linalg.norm(vectors - near, axis=1)
        self.norm = np.linalg.norm(vectors, axis=1)


def top_pairs(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """For each query the ``k`` best (score, id) among ``ids``, itself left out, best first."""
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    asked = Rounded(queries)
    for start in range(0, len(ids), TILE):
        tile_ids, tile = ids[start : start + TILE], vectors[start : start + TILE]
        held = Rounded(tile)
        product = (asked.codes @ held.codes.T) * asked.scale[:, None] * held.scale
        bound = asked.near_norm[:, None] * held.error + asked.error[:, None] * held.norm
        bound = bound * (1 + 1e-6) + 1e-6 * asked.norm[:, None] * held.norm
        low = np.where(query_ids[:, None] == tile_ids, -np.inf, product - bound)
        at = max(len(tile_ids) - k, 0)
        least = np.partition(low, at, axis=1)[:, at] if len(tile_ids) > k else np.full(len(query_ids), -np.inf)
        least = np.maximum(least, [found[0][0] if len(found) == k else -np.inf for found in best])
        rows, columns = np.nonzero((product + bound >= least[:, None]) & (query_ids[:, None] != tile_ids))
        scores = (queries[rows] * tile[columns]).sum(1)
        for row, score, other in zip(rows.tolist(), scores.tolist(), (-tile_ids[columns]).tolist()):
            found = best[row]
            if len(found) < k:
                heapq.heappush(found, (score, other))
            elif (score, other) > found[0]:
                heapq.heapreplace(found, (score, other))
    return [[(score, -other) for score, other in sorted(found, reverse=True)] for found in best]


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, in double precision, of a block's rows."""
    column = table.column("vector").combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table.column("id").to_numpy(), flat.reshape(table.num_rows, -1)


def search(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    Both tables have columns ``id`` (long) and ``vector`` (an array of
    numbers).  A query does not find its own id.
    """
    clean = lambda df: df.where("id IS NOT NULL").where(usable(F.col("vector"))).withColumn("width", F.size("vector"))
    vectors, queries = clean(vectors), clean(queries).dropDuplicates(["id"])
    n_vectors, n_queries = vectors.count(), queries.count()
    across, down = -(-n_vectors // CANDIDATE_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("i", block(down)).withColumn("j", every(across))
    right = vectors.withColumn("j", block(across)).withColumn("i", every(down))

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = []
        if asked.num_rows and held.num_rows:
            ids, matrix_ = matrix(asked)
            for query, found in zip(ids.tolist(), top_pairs(ids, matrix_, *matrix(held), k)):
                rows += [(query, other, score) for score, other in found]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    grid = ["width", "i", "j"]
    found = left.groupBy(grid).cogroup(right.groupBy(grid)).applyInArrow(meet, "query_id long, vec_id long, score double")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for query, pairs in zip(batch.column("query_id").to_pylist(), batch.column("pairs").to_pylist()):
                best = heapq.nlargest(k, ((pair["score"], -pair["vec_id"]) for pair in pairs))
                rows += [(query, rank, -other, score) for rank, (score, other) in enumerate(best, 1)]
            columns = list(zip(*rows)) or [(), (), (), ()]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, types)],
                                             ["query_id", "rank", "vec_id", "score"])

    # One query has at most k pairs from each candidate block.
    return (found.groupBy("query_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("pairs"))
            .mapInArrow(merge, "query_id long, rank int, vec_id long, score double"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every embedding whose id is divisible by 20, among all embeddings."""
    vectors = read_table(spark, folder, "embeddings").selectExpr("vec_id AS id", "embedding AS vector")
    return search(vectors, vectors.where("id % 20 = 0"))
