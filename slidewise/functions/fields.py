"""Column expressions that split and validate comma-separated feed lines.

Every function here returns a ``Column``: they run inside the JVM, inside
whole-stage code generation, and never call back into Python.  Parsing is
strict: a value either parses exactly or the caller sees a NULL and turns it
into a validation reason.  ANSI mode is on by default in Spark 4, so only the
``try_`` forms of casts and parsers are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the true end of the text: Java's $ would also match
# before a trailing carriage return.
# Optional sign followed by ASCII digits only; casts would otherwise trim
# spaces and accept them.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with an optional exponent: 12, 12.5, .5, 12., 4.07e+01.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The one accepted timestamp layout of the feeds.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def split_fields(line: Column | str) -> Column:
    """Cut ``line`` at every comma and drop all empty fields at the end.

    No quoting and no trimming.  An empty line gives one empty field and a
    line made only of commas gives an empty array, as the feed parsers count
    fields.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.regexp_replace(line, ",+\\z", "")
    return (
        F.when(line.rlike("^,+\\z"), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ",", -1))
    )


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, NULL when absent."""
    return F.get(fields, i)


def parse_long(text: Column) -> Column:
    """Strict 64-bit integer: sign and ASCII digits only, NULL otherwise."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_short(text: Column) -> Column:
    """Strict 16-bit integer within -32768..32767, NULL otherwise."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("smallint"))


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def parse_float_or_zero(text: Column) -> Column:
    """Float field where empty means 0.0; NULL marks a bad number."""
    return (
        F.when(text == "", F.lit(0.0).cast("float"))
        .when(is_decimal_text(text), text.try_cast("float"))
    )


def parse_money(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """Finite decimal amount rounded half up to ``scale`` places.

    NULL when the text is not a decimal number (NaN and Infinity included)
    or the rounded amount does not fit ``decimal(precision, scale)``.
    """
    return F.when(is_decimal_text(text), text.try_cast(f"decimal({precision},{scale})"))


def parse_money_or_zero(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """As :func:`parse_money`, with an empty field meaning zero."""
    return (
        F.when(text == "", F.lit(0).cast(f"decimal({precision},{scale})"))
        .otherwise(parse_money(text, precision, scale))
    )


def parse_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a timestamp in the session zone (UTC).

    The strict resolver rejects impossible dates such as February 30 or
    hour 24; the regex rejects other layouts the parser would tolerate.
    """
    return F.when(text.rlike(TIME_PATTERN), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def format_time(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(ts, TIME_FORMAT)


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first check that is not true, NULL when all pass.

    ``checks`` is an ordered list of ``(ok, label)`` pairs; a NULL ``ok``
    counts as a failure.
    """
    expr = None
    for ok, label in checks:
        failed = F.coalesce(~ok, F.lit(True))
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr
