"""Each query against SQL that states its result independently, run in
DuckDB over the same tables."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from slidewise import jobs
from slidewise.operators import events, ingest, watermarks
from slidewise.plans import fleet, forecast, taxi, words

TABLES = ["taxi_rides", "taxi_fares", "ride_lines", "fare_lines", "text_lines"]

CASES = {
    "split_fields": (jobs.split_fields, ingest.SPLIT_FIELDS_SQL),
    "ingest_rides": (jobs.ingest_rides, ingest.INGEST_RIDES_SQL),
    "ingest_fares": (jobs.ingest_fares, ingest.INGEST_FARES_SQL),
    "invalid_records": (jobs.invalid_records, ingest.INVALID_RECORDS_SQL),
    "file_validation_summary": (jobs.file_validation_summary, ingest.FILE_VALIDATION_SUMMARY_SQL),
    "start_rides": (jobs.start_rides, events.START_RIDES_SQL),
    "drop_key_multiples": (jobs.drop_key_multiples, events.DROP_KEY_MULTIPLES_SQL),
    "ride_event_times": (jobs.ride_event_times, events.RIDE_EVENT_TIMES_SQL),
    "fare_event_times": (jobs.fare_event_times, events.FARE_EVENT_TIMES_SQL),
    "ride_fare_join": (jobs.ride_fare_join, taxi.RIDE_FARE_JOIN_SQL),
    "pair_once": (jobs.pair_once, taxi.PAIR_ONCE_SQL),
    "matched_fares": (jobs.matched_fares, taxi.MATCHED_FARES_SQL),
    "unmatched_fares": (jobs.unmatched_fares, taxi.UNMATCHED_FARES_SQL),
    "unmatched_rides": (jobs.unmatched_rides, taxi.UNMATCHED_RIDES_SQL),
    "reconcile_status": (jobs.reconcile_status, taxi.RECONCILE_STATUS_SQL),
    "pair_field_mismatches": (jobs.pair_field_mismatches, taxi.PAIR_FIELD_MISMATCHES_SQL),
    "completed_rides": (jobs.completed_rides, taxi.COMPLETED_RIDES_SQL),
    "fare_payment_mix": (jobs.fare_payment_mix, taxi.FARE_PAYMENT_MIX_SQL),
    "driver_revenue": (jobs.driver_revenue, taxi.DRIVER_REVENUE_SQL),
    "top_drivers": (jobs.top_drivers, taxi.TOP_DRIVERS_SQL),
    "top_drivers_ties_kept": (jobs.top_drivers_ties_kept, taxi.TOP_DRIVERS_TIES_KEPT_SQL),
    "collapsed_tie_drivers": (jobs.collapsed_tie_drivers, taxi.COLLAPSED_TIE_DRIVERS_SQL),
    "driver_leaderboard_appearances": (jobs.driver_leaderboard_appearances,
                                       taxi.DRIVER_LEADERBOARD_APPEARANCES_SQL),
    "leaderboard_report": (jobs.leaderboard_report, taxi.LEADERBOARD_REPORT_SQL),
    "unmatched_by_window": (jobs.unmatched_by_window, taxi.UNMATCHED_BY_WINDOW_SQL),
    "tokenize": (jobs.tokenize, words.TOKENIZE_SQL),
    "tokenize_unicode": (jobs.tokenize_unicode, words.TOKENIZE_UNICODE_SQL),
    "word_count": (jobs.word_count, words.WORD_COUNT_SQL),
    "top_words": (jobs.top_words, words.TOP_WORDS_SQL),
    "top_words_cascade": (jobs.top_words_cascade, words.TOP_WORDS_CASCADE_SQL),
    "window_token_totals": (jobs.window_token_totals, words.WINDOW_TOKEN_TOTALS_SQL),
    "ascending_time_violations": (jobs.ascending_time_violations, watermarks.ASCENDING_TIME_VIOLATIONS_SQL),
    "surging_words": (jobs.surging_words, words.SURGING_WORDS_SQL),
    "word_phrases": (jobs.word_phrases, words.WORD_PHRASES_SQL),
    "late_revenue": (jobs.late_revenue, fleet.LATE_REVENUE_SQL),
    "place_demand": (jobs.place_demand, fleet.PLACE_DEMAND_SQL),
    "driver_shifts": (jobs.driver_shifts, fleet.DRIVER_SHIFTS_SQL),
    "ride_time_forecast": (jobs.ride_time_forecast, forecast.RIDE_TIME_FORECAST_SQL),
    "late_drop": (jobs.late_drop, watermarks.LATE_DROP_SQL),
}


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def rows_of(records):
    return Counter(tuple(norm(v) for v in r) for r in records)


def duck_rows(folder, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM ({sql})").fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, name, odd):
    folder = odd if os.path.isdir(odd) else None
    if folder is None:
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    df = job(spark, folder)
    got = rows_of(df.collect())
    expected = rows_of(duck_rows(folder, sql, df.columns))
    assert sum(got.values()) == sum(expected.values())
    assert got == expected
