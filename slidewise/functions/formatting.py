"""Text rendering of report lines.

The leaderboard prints totals the way a 32-bit float prints: the shortest
decimal that reads back as the same float, at least one digit after the
point, and mantissa-exponent form from 10^7 up (``25.5``, ``10.0``,
``1.0E7``).  The search for the shortest form is a fixed chain of built-in
expressions: for 1 to 9 digits, round the float's value and test whether it
reads back as the same float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width colon printed after "total" in leaderboard lines (U+FF1A).
FULLWIDTH_COLON = "："
# Layout of window ends in leaderboard lines: whole seconds print ".0".
LEADERBOARD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"
# Layout of the print stamp in word report lines.
WORD_REPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

_MAX_FLOAT_DIGITS = 9  # nine significant digits always identify a float


def _reads_back(candidate: Column, f: Column) -> Column:
    return candidate.cast("string").cast("float") == f


def _shortest_fixed(value: Column, f: Column, max_places: int) -> Column:
    """Fewest places after the point (at least one) that read back as ``f``."""
    expr = None
    for places in range(1, max_places + 1):
        cand = F.round(value, places)
        text = cand.cast("string")
        if expr is None:
            expr = F.when(_reads_back(cand, f), text)
        else:
            expr = expr.when(_reads_back(cand, f), text)
    return expr.otherwise(F.round(value, max_places).cast("string"))


def float_text(amount: Column | str) -> Column:
    """``amount`` rounded to the nearest 32-bit float, printed shortest."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    # Parsing the exact decimal text rounds correctly to the nearest float.
    f = amount.cast("string").cast("float")
    value = f.cast("decimal(38,12)")
    magnitude = F.abs(value)
    # Digits before the point of |value|, so the exponent is digits - 1.
    exponent = F.length(F.floor(magnitude).cast("string")) - 1
    mantissa = value / F.pow(F.lit(10), exponent).cast("decimal(38,0)")
    sci = None
    for places in range(1, _MAX_FLOAT_DIGITS):
        cand = F.round(mantissa.cast("decimal(38,12)"), places)
        back = (cand * F.pow(F.lit(10), exponent).cast("decimal(38,0)")).cast("string").cast("float") == f
        text = F.concat(cand.cast("string"), F.lit("E"), exponent.cast("string"))
        sci = F.when(back, text) if sci is None else sci.when(back, text)
    sci = sci.otherwise(
        F.concat(F.round(mantissa, _MAX_FLOAT_DIGITS).cast("string"), F.lit("E"), exponent.cast("string"))
    )
    return (
        F.when(f.isNull(), F.lit(None).cast("string"))
        .when(f == 0, F.lit("0.0"))
        .when(magnitude >= 10_000_000, sci)
        .otherwise(_shortest_fixed(value, f, _MAX_FLOAT_DIGITS))
    )


def leaderboard_line(driver_id: Column, total: Column, window_end: Column) -> Column:
    """``driverId: <id> total：<total> at <window end>``."""
    return F.concat(
        F.lit("driverId: "),
        driver_id.cast("string"),
        F.lit(" total" + FULLWIDTH_COLON),
        float_text(total),
        F.lit(" at "),
        F.date_format(window_end, LEADERBOARD_TIME_FORMAT),
    )


def word_line(printed_at: Column, word: Column, cnt: Column) -> Column:
    """``<print time> word: <word> count: <cnt>``."""
    return F.concat(
        F.date_format(printed_at, WORD_REPORT_TIME_FORMAT),
        F.lit(" word: "),
        word,
        F.lit(" count: "),
        cnt.cast("string"),
    )
