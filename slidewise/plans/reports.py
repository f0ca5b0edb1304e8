"""Printed report lines of the leaderboard and the word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewise.functions.formatting import leaderboard_line


def leaderboard_report(top: DataFrame) -> DataFrame:
    """``driverId: <id> total：<total> at <window end>`` per leaderboard row,
    with ``window_end`` and ``rnk`` kept since text files carry no order."""
    return top.select("window_end", "rnk",
                      leaderboard_line(F.col("driver_id"), F.col("total"), F.col("window_end")).alias("line"))
