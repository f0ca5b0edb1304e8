"""Parsing and validation of the ride and fare feeds.

A raw line is split with :func:`split_fields`, each field is parsed
strictly, and the first failing check names the line's ``reason``:
``field_count``, then the reason of the lowest-numbered failing field
(``bad_tag``, ``bad_time`` or ``bad_number``).  Valid lines become typed
rows; invalid lines are kept with their reason for a quarantine.  One
``select`` does all of it, so parsing stays a single narrow stage that Spark
fuses with the scan.

Ride line: ``ride_id,START|END,time,other time,start_lon,start_lat,end_lon,
end_lat,passengers,taxi_id,driver_id``.  START gives start then end time;
END gives end then start time.  Empty coordinates are 0.0.

Fare line: ``ride_id,taxi_id,driver_id,start_time,payment_type,tip,tolls,
total_fare``.  Amounts are rounded half up to cents; empty tip or tolls are
0.00; the payment type is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewise.functions.fields import (
    field,
    first_failure,
    parse_float_or_zero,
    parse_long,
    parse_money,
    parse_money_or_zero,
    parse_short,
    parse_time,
    split_fields,
)

RIDE_FIELDS = 11
FARE_FIELDS = 8

RIDE_COLUMNS = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
                "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]
FARE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip",
                "tolls", "total_fare"]
LINE_KEYS = ["file_name", "line_no"]

# Event tags of a ride line, case-sensitive.
START_TAG, END_TAG = "START", "END"


def _ride_columns(fields: Column) -> tuple[dict[str, Column], Column]:
    f = [field(fields, i) for i in range(RIDE_FIELDS)]
    ride_id = parse_long(f[0])
    tag_ok = f[1].isin(START_TAG, END_TAG)
    is_start = f[1] == START_TAG
    t2, t3 = parse_time(f[2]), parse_time(f[3])
    coords = [parse_float_or_zero(f[i]) for i in range(4, 8)]
    passengers = parse_short(f[8])
    taxi_id, driver_id = parse_long(f[9]), parse_long(f[10])
    reason = first_failure([
        (F.size(fields) == RIDE_FIELDS, "field_count"),
        (ride_id.isNotNull(), "bad_number"),
        (tag_ok, "bad_tag"),
        (t2.isNotNull(), "bad_time"),
        (t3.isNotNull(), "bad_time"),
        *[(c.isNotNull(), "bad_number") for c in coords],
        (passengers.isNotNull(), "bad_number"),
        (taxi_id.isNotNull(), "bad_number"),
        (driver_id.isNotNull(), "bad_number"),
    ])
    cols = {
        "ride_id": ride_id,
        "is_start": is_start,
        "start_time": F.when(is_start, t2).otherwise(t3),
        "end_time": F.when(is_start, t3).otherwise(t2),
        "start_lon": coords[0],
        "start_lat": coords[1],
        "end_lon": coords[2],
        "end_lat": coords[3],
        "passenger_cnt": passengers,
        "taxi_id": taxi_id,
        "driver_id": driver_id,
    }
    return cols, reason


def _fare_columns(fields: Column) -> tuple[dict[str, Column], Column]:
    f = [field(fields, i) for i in range(FARE_FIELDS)]
    ride_id, taxi_id, driver_id = parse_long(f[0]), parse_long(f[1]), parse_long(f[2])
    start_time = parse_time(f[3])
    tip, tolls = parse_money_or_zero(f[5]), parse_money_or_zero(f[6])
    total = parse_money(f[7])
    reason = first_failure([
        (F.size(fields) == FARE_FIELDS, "field_count"),
        (ride_id.isNotNull(), "bad_number"),
        (taxi_id.isNotNull(), "bad_number"),
        (driver_id.isNotNull(), "bad_number"),
        (start_time.isNotNull(), "bad_time"),
        (tip.isNotNull(), "bad_number"),
        (tolls.isNotNull(), "bad_number"),
        (total.isNotNull(), "bad_number"),
    ])
    cols = {
        "ride_id": ride_id,
        "taxi_id": taxi_id,
        "driver_id": driver_id,
        "start_time": start_time,
        "payment_type": f[4],
        "tip": tip,
        "tolls": tolls,
        "total_fare": total,
    }
    return cols, reason


_PARSERS = {"ride": (_ride_columns, RIDE_COLUMNS), "fare": (_fare_columns, FARE_COLUMNS)}


def parse_lines(lines: DataFrame, source: str) -> DataFrame:
    """Parse raw ``ride`` or ``fare`` lines into typed columns and a reason.

    Input columns: ``file_name``, ``line_no``, ``line``.  Output: those, the
    typed record columns (meaningful only where ``reason`` is NULL) and
    ``reason``.  One row per input row.
    """
    build, names = _PARSERS[source]
    cols, reason = build(F.col("_fields"))
    return (
        with_fields(lines)
        .select(*LINE_KEYS, "line", *[c.alias(n) for n, c in cols.items()], reason.alias("reason"))
        .select(*LINE_KEYS, "line", *names, "reason")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Lines with their split fields as ``_fields``, split once per line.

    The split comes out of a one-row generator.  A filter on anything
    derived from the fields (such as ``reason IS NULL``) cannot be pushed
    below a generator, so it neither moves into the scan task ahead of a
    repartition nor repeats the split inside every branch of the checks.
    """
    one = F.array(F.struct(split_fields(F.col("line")).alias("_fields")))
    return lines.select(*LINE_KEYS, "line", F.inline(one))


def valid_records(parsed: DataFrame, source: str) -> DataFrame:
    """The typed rows of lines that pass validation."""
    names = _PARSERS[source][1]
    return parsed.where(F.col("reason").isNull()).select(*LINE_KEYS, *names)


def invalid_records(parsed: DataFrame, source: str) -> DataFrame:
    """The quarantine: every failing line, unchanged, with its reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), *LINE_KEYS, "line", "reason")


def fail_fast(parsed: DataFrame) -> DataFrame:
    """Stop the job on the first invalid line with ``Invalid record: <line>``.

    The check sits in a filter, so column pruning cannot drop it.
    """
    check = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("Invalid record: "), F.col("line"))),
    ).otherwise(F.lit(True))
    return parsed.where(check.cast("boolean"))


def parse_rides(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed ride events of valid lines; ``on_error="fail"`` stops on a bad line."""
    parsed = parse_lines(lines, "ride")
    if on_error == "fail":
        parsed = fail_fast(parsed)
    return valid_records(parsed, "ride")


def parse_fares(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed fares of valid lines; ``on_error="fail"`` stops on a bad line."""
    parsed = parse_lines(lines, "fare")
    if on_error == "fail":
        parsed = fail_fast(parsed)
    return valid_records(parsed, "fare")


def split_lines(lines: DataFrame, source: str) -> DataFrame:
    """Each line with its fields as the parsers count them."""
    fields = split_fields(F.col("line"))
    return lines.select(
        F.lit(source).alias("source"), *LINE_KEYS,
        fields.alias("fields"), F.size(fields).cast("int").alias("n_fields"))


REASONS = ["field_count", "bad_tag", "bad_time", "bad_number"]


def validation_summary(parsed: DataFrame, source: str) -> DataFrame:
    """Per file: distinct lines, valid and invalid ones by reason, first bad line.

    Copies of one ``(file_name, line_no)`` count once.  Two aggregations,
    both partial before their shuffle: the first collapses copies per line,
    the second sums per file.
    """
    per_line = parsed.groupBy("file_name", "line_no").agg(F.min("reason").alias("reason"))
    counts = [
        F.sum(F.when(F.col("reason") == r, 1).otherwise(0)).cast("bigint").alias(f"n_{r}")
        for r in REASONS
    ]
    return (
        per_line.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("n_valid"),
            F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("bigint").alias("n_invalid"),
            *counts,
            F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_invalid_line"),
        )
        .select(F.lit(source).alias("source"), "file_name", "n_lines", "n_valid", "n_invalid",
                *[f"n_{r}" for r in REASONS], "first_invalid_line")
    )


# SQL over ride_lines and fare_lines (DuckDB dialect) stating the parsing
# rules field by field: a line is cut at commas with trailing empty fields
# dropped, and each field must match its pattern and convert.

_FIELDS_SQL = """
  CASE WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[]
       ELSE string_split(regexp_replace(line, ',+$', ''), ',') END
"""
_INT = "(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"
_SHORT = "(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS SMALLINT) IS NOT NULL)"
_TIME = ("(regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
         " AND try_strptime({f}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
_NUM = "regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
_COORD = "({f} = '' OR (" + _NUM + " AND TRY_CAST({f} AS FLOAT) IS NOT NULL))"
_MONEY = "(" + _NUM + " AND TRY_CAST({f} AS DECIMAL(12,2)) IS NOT NULL)"
_MONEY_OR_EMPTY = "({f} = '' OR " + _MONEY + ")"


def _f(i: int) -> str:
    return f"fields[{i + 1}]"


_RIDE_CHECKS = [
    (_INT.format(f=_f(0)), "bad_number"),
    (f"{_f(1)} IN ('START', 'END')", "bad_tag"),
    (_TIME.format(f=_f(2)), "bad_time"),
    (_TIME.format(f=_f(3)), "bad_time"),
    *[(_COORD.format(f=_f(i)), "bad_number") for i in range(4, 8)],
    (_SHORT.format(f=_f(8)), "bad_number"),
    (_INT.format(f=_f(9)), "bad_number"),
    (_INT.format(f=_f(10)), "bad_number"),
]
_FARE_CHECKS = [
    (_INT.format(f=_f(0)), "bad_number"),
    (_INT.format(f=_f(1)), "bad_number"),
    (_INT.format(f=_f(2)), "bad_number"),
    (_TIME.format(f=_f(3)), "bad_time"),
    (_MONEY_OR_EMPTY.format(f=_f(5)), "bad_number"),
    (_MONEY_OR_EMPTY.format(f=_f(6)), "bad_number"),
    (_MONEY.format(f=_f(7)), "bad_number"),
]


def _reason_sql(n_fields: int, checks: list[tuple[str, str]]) -> str:
    cases = "\n".join(f"    WHEN NOT coalesce({ok}, false) THEN '{label}'" for ok, label in checks)
    return f"CASE WHEN len(fields) <> {n_fields} THEN 'field_count'\n{cases}\n    END"


def _parsed_sql(table: str, n_fields: int, checks: list[tuple[str, str]]) -> str:
    return f"""
WITH split AS (SELECT file_name, line_no, line, {_FIELDS_SQL} AS fields FROM {table})
SELECT file_name, line_no, line, fields, {_reason_sql(n_fields, checks)} AS reason FROM split
"""


RIDE_LINES_PARSED_SQL = _parsed_sql("ride_lines", RIDE_FIELDS, _RIDE_CHECKS)
FARE_LINES_PARSED_SQL = _parsed_sql("fare_lines", FARE_FIELDS, _FARE_CHECKS)

SPLIT_FIELDS_SQL = f"""
SELECT 'ride' AS source, file_name, line_no, {_FIELDS_SQL} AS fields,
       CAST(len({_FIELDS_SQL}) AS INTEGER) AS n_fields FROM ride_lines
UNION ALL
SELECT 'fare' AS source, file_name, line_no, {_FIELDS_SQL} AS fields,
       CAST(len({_FIELDS_SQL}) AS INTEGER) AS n_fields FROM fare_lines
"""


def _time(f: str) -> str:
    return f"strptime({f}, '%Y-%m-%d %H:%M:%S')"


def _coord(f: str) -> str:
    return f"CASE WHEN {f} = '' THEN CAST(0 AS FLOAT) ELSE CAST({f} AS FLOAT) END"


INGEST_RIDES_SQL = f"""
WITH parsed AS ({RIDE_LINES_PARSED_SQL})
SELECT file_name, line_no, CAST({_f(0)} AS BIGINT) AS ride_id, {_f(1)} = 'START' AS is_start,
       CASE WHEN {_f(1)} = 'START' THEN {_time(_f(2))} ELSE {_time(_f(3))} END AS start_time,
       CASE WHEN {_f(1)} = 'START' THEN {_time(_f(3))} ELSE {_time(_f(2))} END AS end_time,
       {_coord(_f(4))} AS start_lon, {_coord(_f(5))} AS start_lat,
       {_coord(_f(6))} AS end_lon, {_coord(_f(7))} AS end_lat,
       CAST({_f(8)} AS SMALLINT) AS passenger_cnt, CAST({_f(9)} AS BIGINT) AS taxi_id,
       CAST({_f(10)} AS BIGINT) AS driver_id
FROM parsed WHERE reason IS NULL
"""

INGEST_FARES_SQL = f"""
WITH parsed AS ({FARE_LINES_PARSED_SQL})
SELECT file_name, line_no, CAST({_f(0)} AS BIGINT) AS ride_id, CAST({_f(1)} AS BIGINT) AS taxi_id,
       CAST({_f(2)} AS BIGINT) AS driver_id, {_time(_f(3))} AS start_time, {_f(4)} AS payment_type,
       CASE WHEN {_f(5)} = '' THEN CAST(0 AS DECIMAL(12,2)) ELSE CAST({_f(5)} AS DECIMAL(12,2)) END AS tip,
       CASE WHEN {_f(6)} = '' THEN CAST(0 AS DECIMAL(12,2)) ELSE CAST({_f(6)} AS DECIMAL(12,2)) END AS tolls,
       CAST({_f(7)} AS DECIMAL(12,2)) AS total_fare
FROM parsed WHERE reason IS NULL
"""

INVALID_RECORDS_SQL = f"""
SELECT 'ride' AS source, file_name, line_no, line, reason FROM ({RIDE_LINES_PARSED_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'fare' AS source, file_name, line_no, line, reason FROM ({FARE_LINES_PARSED_SQL}) WHERE reason IS NOT NULL
"""

FILE_VALIDATION_SUMMARY_SQL = f"""
WITH lines AS (
  SELECT DISTINCT 'ride' AS source, file_name, line_no, reason FROM ({RIDE_LINES_PARSED_SQL})
  UNION ALL
  SELECT DISTINCT 'fare' AS source, file_name, line_no, reason FROM ({FARE_LINES_PARSED_SQL}))
SELECT source, file_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_invalid,
       CAST(count(*) FILTER (WHERE reason = 'field_count') AS BIGINT) AS n_field_count,
       CAST(count(*) FILTER (WHERE reason = 'bad_tag') AS BIGINT) AS n_bad_tag,
       CAST(count(*) FILTER (WHERE reason = 'bad_time') AS BIGINT) AS n_bad_time,
       CAST(count(*) FILTER (WHERE reason = 'bad_number') AS BIGINT) AS n_bad_number,
       min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_invalid_line
FROM lines GROUP BY source, file_name
"""
