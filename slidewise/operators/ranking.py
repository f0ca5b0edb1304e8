"""Top-N per group.

Ranking uses ``row_number`` or ``dense_rank`` with a ``<= n`` filter, which
Spark plans as ``WindowGroupLimit``: a partial limit runs before the
shuffle, so each map task sends at most ``n`` rows (or the rows of ``n``
distinct values) per group, and a group is never gathered whole however
large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, partition_by: list[str], order_by: list[Column], n: int,
             rank_col: str = "rnk") -> DataFrame:
    """The first ``n`` rows of each group in ``order_by``; ties stay separate
    rows, broken by the later order columns."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_distinct(df: DataFrame, partition_by: list[str], score: str, key: str, n: int,
                 rank_col: str = "rnk") -> DataFrame:
    """The ``n`` largest distinct scores of each group, one row per score
    with the smallest key having it; tied keys collapse into that row.

    Equal scores collapse before they are ranked, partly inside each map task,
    so a score that very many keys share is one row in its group.
    """
    scores = df.groupBy(*partition_by, score).agg(F.min(key).alias(key))
    return top_rows(scores, partition_by, [F.col(score).desc()], n, rank_col)


def collapsed_ties(df: DataFrame, partition_by: list[str], score: str, key: str, n: int,
                   rank_col: str = "rnk", shown_col: str = "shown_key") -> DataFrame:
    """Rows hidden by :func:`top_distinct`: keys that share a kept score with
    a smaller key, with that smaller key as ``shown_col``."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(score).desc())
    ranked = df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)
    tie = Window.partitionBy(*partition_by, score)
    return (
        ranked.withColumn(shown_col, F.min(key).over(tie))
        .where(F.col(key) != F.col(shown_col))
    )
