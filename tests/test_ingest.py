"""Parsing and validation of raw feed lines."""

from __future__ import annotations

from decimal import Decimal

import pytest

from slidewise.operators import ingest

# Feed lines made up for these tests.
GOLDEN_RIDES = [
    "1,START,2013-01-01 00:05:00,1970-01-01 00:00:00,-73.99,40.75,-73.98,40.76,1,501,11",
    "2,START,2013-01-01 00:10:00,1970-01-01 00:00:00,,,,,2,502,12",
    "3,START,2013-01-01 00:15:00,1970-01-01 00:00:00,-73.97,40.74,-73.96,40.77,1,503,13",
    "1,END,2013-01-01 00:20:00,2013-01-01 00:05:00,-73.99,40.75,-73.98,40.76,1,501,11",
    "4,START,2013-01-01 00:20:00,1970-01-01 00:00:00,-73.95,40.73,-73.94,40.78,3,504,14",
    "5,START,2013-01-01 00:30:00,1970-01-01 00:00:00,-73.98,40.76,-73.93,40.79,1,501,11",
    "6,START,2013-01-01 00:40:00,1970-01-01 00:00:00,-73.92,40.72,-73.91,40.71,1,505,15",
    "1000,START,2013-01-01 00:45:00,1970-01-01 00:00:00,-73.90,40.70,-73.89,40.69,4,506,16",
]
GOLDEN_FARES = [
    "1,501,11,2013-01-01 00:05:00,CSH,0,0,10.5",
    "2,502,12,2013-01-01 00:10:00,CRD,2,,20",
    "3,503,13,2013-01-01 00:15:00,CRD,,,20",
    "4,504,14,2013-01-01 00:20:00,CSH,0,0,5.25",
    "5,501,11,2013-01-01 00:30:00,CRD,3,0,15",
    "1000,506,16,2013-01-01 00:45:00,CSH,0,0,99",
]


def lines_df(spark, lines, file_name="f.csv.gz"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def reasons(spark, lines, source):
    parsed = ingest.parse_lines(lines_df(spark, lines), source)
    return [r["reason"] for r in parsed.orderBy("line_no").collect()]


def test_golden_lines_are_valid(spark):
    assert reasons(spark, GOLDEN_RIDES, "ride") == [None] * len(GOLDEN_RIDES)
    assert reasons(spark, GOLDEN_FARES, "fare") == [None] * len(GOLDEN_FARES)


def test_ride_fields_and_time_swap(spark):
    rides = ingest.parse_rides(lines_df(spark, GOLDEN_RIDES)).orderBy("line_no").collect()
    start, end = rides[0], rides[3]
    assert start["is_start"] and not end["is_start"]
    assert end["ride_id"] == 1
    assert rides[1]["start_lon"] == 0.0 and rides[1]["end_lat"] == 0.0
    assert rides[0]["passenger_cnt"] == 1 and rides[0]["driver_id"] == 11


def test_end_line_swaps_times(spark):
    row = ingest.parse_rides(lines_df(spark, [GOLDEN_RIDES[3]])).first()
    epoch = spark.createDataFrame([(row["start_time"], row["end_time"])], "s timestamp, e timestamp") \
        .selectExpr("date_format(s, 'HH:mm') s", "date_format(e, 'HH:mm') e").first()
    assert (epoch["s"], epoch["e"]) == ("00:05", "00:20")


def test_fare_defaults(spark):
    fares = ingest.parse_fares(lines_df(spark, GOLDEN_FARES)).orderBy("line_no").collect()
    assert fares[1]["tolls"] == Decimal("0.00") and fares[1]["tip"] == Decimal("2.00")
    assert fares[2]["tip"] == Decimal("0.00")
    assert fares[0]["total_fare"] == Decimal("10.50")


@pytest.mark.parametrize("line, reason", [
    ("7,501,11,2013-01-01 00:05:00,CSH,0,0,", "field_count"),
    ("7,501,11,2013-01-01 00:05:00,CSH,0,0,9,,", None),
    ("7,501,11,2013-01-01 00:05:00,,0,0,9", None),
    ("7,501,11,2013-01-01 00:05:00,CSH,abc,0,9", "bad_number"),
    ("7, 501,11,2013-01-01 00:05:00,CSH,0,0,9", "bad_number"),
    ("7,501,11,2013-1-1 00:05:00,CSH,0,0,9", "bad_time"),
    ("7,501,11,2013-02-30 00:05:00,CSH,0,0,9", "bad_time"),
    ("7,501,11,2013-01-01 24:00:00,CSH,0,0,9", "bad_time"),
    ("7,501,11,2013-01-01 00:05:00,CSH,0,0,NaN", "bad_number"),
    ("7,501,11,2013-01-01 00:05:00,CSH,0,0,Infinity", "bad_number"),
    ("7,501,11,2013-01-01 00:05:00,CSH,0,0,1,5", "field_count"),
    ("7,501,11,2013-01-01 00:05:00,CSH,1e1,0,9.999", None),
    ("7,501,11,2013-01-01 00:05:00,CSH,0,0,99999999999", "bad_number"),
    ("x,501,11,bad time,CSH,0,0,9", "bad_number"),
    ("", "field_count"),
    (",,,,,,,,", "field_count"),
])
def test_fare_reasons(spark, line, reason):
    assert reasons(spark, [line], "fare") == [reason]


def test_fare_rounds_half_up_and_keeps_payment_text(spark):
    row = ingest.parse_fares(lines_df(spark, ["7,501,11,2013-01-01 00:05:00, crd ,0.005,-0.125,1.5E1"])).first()
    assert row["payment_type"] == " crd "
    assert (row["tip"], row["tolls"], row["total_fare"]) == (Decimal("0.01"), Decimal("-0.13"), Decimal("15.00"))


RIDE_BASE = "9,START,2013-01-01 00:05:00,1970-01-01 00:00:00,-73.99,40.75,-73.98,40.76,1,501,11"


@pytest.mark.parametrize("line, reason", [
    (RIDE_BASE, None),
    (RIDE_BASE.replace("START", "start"), "bad_tag"),
    (RIDE_BASE.replace("START", "ＳＴＡＲＴ"), "bad_tag"),
    (RIDE_BASE.replace(",1,501", ",40000,501"), "bad_number"),
    (RIDE_BASE.replace(",1970-01-01 00:00:00", ","), "bad_time"),
    (RIDE_BASE + ",extra", "field_count"),
    (RIDE_BASE + ",,", None),
    (RIDE_BASE + "\r", "bad_number"),
    (RIDE_BASE.replace("-73.99", "-7.399e+01"), None),
    (RIDE_BASE.replace("-73.99", "1.2.3"), "bad_number"),
    (RIDE_BASE.replace("9,START", "9 ,START"), "bad_number"),
    # The tag is checked before the times, the times before coordinates.
    ("9,BEGIN,bad,bad,x,x,x,x,x,x,x", "bad_tag"),
    ("9,END,2013-01-01 00:05:00,bad,x,x,x,x,x,x,x", "bad_time"),
    ("", "field_count"),
])
def test_ride_reasons(spark, line, reason):
    assert reasons(spark, [line], "ride") == [reason]


def test_split_fields_counts_like_the_parsers(spark):
    df = ingest.split_lines(lines_df(spark, ["a,b,,", "", ",,,", ",,a,,", "a, b\r"]), "ride")
    got = [(r["fields"], r["n_fields"]) for r in df.orderBy("line_no").collect()]
    assert got == [(["a", "b"], 2), ([""], 1), ([], 0), (["", "", "a"], 3), (["a", " b\r"], 2)]


def test_fail_fast_stops_on_first_bad_line(spark):
    df = ingest.parse_rides(lines_df(spark, [RIDE_BASE, "bad"]), on_error="fail")
    with pytest.raises(Exception, match="Invalid record: bad"):
        df.count()


def test_every_line_is_valid_or_quarantined(spark, medium):
    from slidewise.sources.tables import feed_lines
    for source in ("ride", "fare"):
        lines = feed_lines(spark, medium, source)
        parsed = ingest.parse_lines(lines, source)
        n_valid = ingest.valid_records(parsed, source).count()
        n_bad = ingest.invalid_records(parsed, source).count()
        assert n_valid + n_bad == lines.count()
        assert n_bad > 0


def test_validation_summary_adds_up(spark, medium):
    from slidewise import jobs
    rows = jobs.file_validation_summary(spark, medium).collect()
    assert rows
    for r in rows:
        assert r["n_valid"] + r["n_invalid"] == r["n_lines"]
        assert r["n_field_count"] + r["n_bad_tag"] + r["n_bad_time"] + r["n_bad_number"] == r["n_invalid"]
        assert (r["first_invalid_line"] is None) == (r["n_invalid"] == 0)


def test_trailing_carriage_return_is_a_field_character(spark):
    df = ingest.split_lines(lines_df(spark, ["a,b,,\r", "a,,\r\n"]), "ride")
    got = [r["fields"] for r in df.orderBy("line_no").collect()]
    assert got == [["a", "b", "", "\r"], ["a", "", "\r\n"]]
