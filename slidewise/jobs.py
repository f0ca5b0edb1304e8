"""Batch jobs over a folder of feed tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``taxi_rides``, ``taxi_fares``, ``ride_lines``, ``fare_lines``,
``text_lines``) and returns a DataFrame; nothing is collected.  Jobs that
also write results take an ``out`` folder, by default a fresh folder under
the cluster's shared checkpoint folder, and return what they wrote, read
back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators import events, ingest
from slidewise.operators.watermarks import behind_watermark, late_window_sums
from slidewise.plans import fleet, forecast, reports, taxi, words
from slidewise.session import ensure_utc, shared_dir
from slidewise.sources.lines import write_lines
from slidewise.sources.tables import feed_lines, read_table, spread


def _rides(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_rides")


def _fares(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_fares")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "text_lines", ["ts", "value"]))


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or shared_dir(spark, "slidewise", name, fresh=True)


# ------------------------------------------------------------ ingestion

def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of every raw ride and fare line, as the parsers count them."""
    return ingest.split_lines(feed_lines(spark, folder, "ride"), "ride").unionByName(
        ingest.split_lines(feed_lines(spark, folder, "fare"), "fare"))


def ingest_feed(spark: SparkSession, lines: DataFrame, source: str, out: str,
                on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Parse raw lines into one table, ``out/parsed``, with valid and invalid lines in folders of their own.

    ``on_error="fail"`` stops at the first invalid line.  Returns the typed records and the
    quarantine, both read from that table.
    """
    parsed = ingest.parse_lines(lines, source)
    if on_error == "fail":
        parsed = ingest.fail_fast(parsed)
    valid = F.col("reason").isNull()
    # The text of valid lines is not needed again.
    parsed = parsed.withColumn("valid", valid).withColumn("line", F.when(~valid, F.col("line")))
    path = os.path.join(out, "parsed")
    parsed.write.mode("overwrite").partitionBy("valid").parquet(path)
    parsed = spark.read.schema(parsed.schema).parquet(path)
    return ingest.valid_records(parsed.where("valid"), source), ingest.invalid_records(parsed.where("NOT valid"), source)


def ingest_rides(spark: SparkSession, folder: str, out: str | None = None,
                 on_error: str = "quarantine") -> DataFrame:
    """Typed ride events of the valid ride lines; invalid lines quarantined."""
    ensure_utc(spark)
    records, _ = ingest_feed(spark, feed_lines(spark, folder, "ride"), "ride",
                             _out(spark, out, "ingest_rides"), on_error)
    return records


def ingest_fares(spark: SparkSession, folder: str, out: str | None = None,
                 on_error: str = "quarantine") -> DataFrame:
    """Typed fares of the valid fare lines; invalid lines quarantined."""
    ensure_utc(spark)
    records, _ = ingest_feed(spark, feed_lines(spark, folder, "fare"), "fare",
                             _out(spark, out, "ingest_fares"), on_error)
    return records


def invalid_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every invalid ride or fare line with the first reason it fails,
    written to its own quarantine folder."""
    ensure_utc(spark)
    bad = ingest.invalid_records(ingest.parse_lines(feed_lines(spark, folder, "ride"), "ride"), "ride")
    bad = bad.unionByName(
        ingest.invalid_records(ingest.parse_lines(feed_lines(spark, folder, "fare"), "fare"), "fare"))
    path = os.path.join(_out(spark, out, "invalid_records"), "quarantine")
    bad.write.mode("overwrite").partitionBy("source").parquet(path)
    return spark.read.parquet(path).select("source", "file_name", "line_no", "line", "reason")


def file_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: lines, valid and invalid lines by reason, first bad line."""
    ensure_utc(spark)
    return ingest.validation_summary(ingest.parse_lines(feed_lines(spark, folder, "ride"), "ride"), "ride") \
        .unionByName(ingest.validation_summary(
            ingest.parse_lines(feed_lines(spark, folder, "fare"), "fare"), "fare"))


def ride_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each ride event with its event time in UTC and epoch milliseconds."""
    return events.ride_event_times(read_table(spark, folder, "taxi_rides",
                                              ["ride_id", "is_start", "start_time", "end_time"]))


def fare_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each fare with its event time in UTC and epoch milliseconds."""
    return events.fare_event_times(read_table(spark, folder, "taxi_fares",
                                              ["ride_id", "driver_id", "start_time"]))


# ------------------------------------------------------------ filters and pairing

def start_rides(spark: SparkSession, folder: str) -> DataFrame:
    """START ride events whose ride id is not a multiple of 1000."""
    return events.start_rides(_rides(spark, folder))


def drop_key_multiples(spark: SparkSession, folder: str, m: int = events.DEFAULT_MODULUS) -> DataFrame:
    """Fares whose ride id is not a multiple of ``m``."""
    return events.drop_key_multiples(_fares(spark, folder), "ride_id", m)


def ride_fare_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every fare with every START ride of the same ride."""
    return taxi.ride_fare_join(_rides(spark, folder), _fares(spark, folder))


def pair_once(spark: SparkSession, folder: str) -> DataFrame:
    """Fares and START rides paired one to one in arrival order."""
    return taxi.pair_once(_rides(spark, folder), _fares(spark, folder))


def matched_fares(spark: SparkSession, folder: str) -> DataFrame:
    """The fare of each consume-once pair."""
    return taxi.matched_fares(_rides(spark, folder), _fares(spark, folder))


def unmatched_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Fares left waiting at the end of the pairing walk."""
    return taxi.unmatched_fares(_rides(spark, folder), _fares(spark, folder))


def unmatched_rides(spark: SparkSession, folder: str) -> DataFrame:
    """START rides left waiting at the end of the pairing walk."""
    return taxi.unmatched_rides(_rides(spark, folder), _fares(spark, folder))


def reconcile_status(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Status of every fare and START ride, written to one folder per status."""
    path = os.path.join(_out(spark, out, "reconcile_status"), "status")
    taxi.reconcile_status(_rides(spark, folder), _fares(spark, folder)) \
        .write.mode("overwrite").partitionBy("status").parquet(path)
    return spark.read.parquet(path).select("side", "ride_id", "driver_id", "ingest_time", "status")


def pair_field_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose fare and ride disagree on driver, taxi or start."""
    return taxi.pair_field_mismatches(_rides(spark, folder), _fares(spark, folder))


def completed_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Rides with a START and an END event, with their duration."""
    return taxi.completed_rides(_rides(spark, folder))


def fare_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per sliding hour and normalised payment type, fares and amounts."""
    ensure_utc(spark)
    return taxi.fare_payment_mix(_fares(spark, folder))


def ride_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sliding hour of completion, ride count and duration quantiles."""
    ensure_utc(spark)
    return taxi.ride_duration_quantiles(_rides(spark, folder))


def late_revenue(spark: SparkSession, folder: str, out: str | None = None, delay_s: int = 0) -> DataFrame:
    """Revenue that the live leaderboard misses, per sliding hour and driver.

    Writes the late fares, and how many there are, to tables of their own.
    """
    ensure_utc(spark)
    root = _out(spark, out, "late_revenue")
    fares = fleet.late_fares(taxi.pair_once(_rides(spark, folder), _fares(spark, folder)), delay_s)
    fares.write.mode("overwrite").partitionBy("late").parquet(os.path.join(root, "fares"))
    fares = spark.read.schema(fares.schema).parquet(os.path.join(root, "fares"))
    fares.where("late").agg(F.count_distinct("ride_id", "completed").alias("fares"), F.count(F.lit(1)).alias("fares_in_windows")) \
        .write.mode("overwrite").json(os.path.join(root, "late_count"))
    return fleet.late_revenue(fares)


def place_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per sliding hour and map cell, rides that start and end there."""
    ensure_utc(spark)
    return fleet.place_demand(_rides(spark, folder))


def driver_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's completed rides, cut into shifts at long breaks."""
    ensure_utc(spark)
    return fleet.driver_shifts(taxi.completed_rides(_rides(spark, folder)))


def fleet_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per sliding hour, rides under way: how many, the peak at one instant, and their time in all."""
    ensure_utc(spark)
    return fleet.fleet_load(taxi.completed_rides(_rides(spark, folder)))


def ride_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How long each ride will take, learned every day from the rides known before."""
    ensure_utc(spark)
    return forecast.ride_time_forecast(_rides(spark, folder))


def unmatched_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sliding hour and side, matched, replaced and unmatched rows."""
    return taxi.unmatched_by_window(_rides(spark, folder), _fares(spark, folder))


# ------------------------------------------------------------ revenue and leaderboard

def driver_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Matched fare revenue per driver over sliding hours."""
    ensure_utc(spark)
    return taxi.driver_revenue(taxi.matched_fares(_rides(spark, folder), _fares(spark, folder)))


def top_drivers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The sliding-hour leaderboard, written to a table."""
    path = os.path.join(_out(spark, out, "top_drivers"), "leaderboard")
    taxi.top_drivers(driver_revenue(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def top_drivers_ties_kept(spark: SparkSession, folder: str) -> DataFrame:
    """The sliding-hour leaderboard with tied drivers kept as rows."""
    return taxi.top_drivers_ties_kept(driver_revenue(spark, folder))


def collapsed_tie_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers hidden from the leaderboard by an equal total."""
    return taxi.collapsed_tie_drivers(driver_revenue(spark, folder))


def driver_leaderboard_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """How often each driver reaches the leaderboard, and first place."""
    return taxi.leaderboard_appearances(taxi.top_drivers(driver_revenue(spark, folder)))


def leaderboard_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Printed leaderboard lines, written to a text folder by rank."""
    lines = reports.leaderboard_report(taxi.top_drivers(driver_revenue(spark, folder)))
    path = os.path.join(_out(spark, out, "leaderboard_report"), "lines")
    lines.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    write_lines(written, os.path.join(os.path.dirname(path), "text"), partition_by=["rnk"])
    return written


# ------------------------------------------------------------ words

def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every ASCII word occurrence with its line's time."""
    return words.tokenize(_lines(spark, folder))


def tokenize_unicode(spark: SparkSession, folder: str) -> DataFrame:
    """Every Unicode word occurrence with its line's time."""
    from slidewise.functions.text import UNICODE_WORD
    return words.tokenize(_lines(spark, folder), pattern=UNICODE_WORD)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per word and 30-second window sliding by 5 seconds."""
    ensure_utc(spark)
    return words.word_count(_lines(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The two most frequent words per sliding window."""
    return words.top_words(word_count(spark, folder))


def top_words_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Trending words: the top two count rows over six overlapping windows."""
    return words.top_words_cascade(word_count(spark, folder))


def window_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, word occurrences and distinct words per sliding window."""
    ensure_utc(spark)
    return words.window_token_totals(_lines(spark, folder))


def surging_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per window, the two words used most above their usual share."""
    ensure_utc(spark)
    return words.surging_words(_lines(spark, folder))


def word_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring words and how much more often than by chance they meet."""
    return words.word_phrases(_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The two heaviest words per sliding window from bounded sketches."""
    ensure_utc(spark)
    return words.approx_top_words(_lines(spark, folder))


def word_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Word counts with printed report lines, written to a text folder."""
    path = _out(spark, out, "word_report")
    # Lines follow from the other columns, so only the text folder holds them.
    counts = word_count(spark, folder).withColumn("printed_at", F.current_timestamp())
    counts.write.mode("overwrite").parquet(os.path.join(path, "rows"))
    written = words.word_report(spark.read.parquet(os.path.join(path, "rows")), F.col("printed_at"))
    write_lines(written, os.path.join(path, "text"), compression="gzip")
    return written


def sliding_word_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The word-count job: counts with window bounds to a table, report
    lines to a text folder."""
    path = _out(spark, out, "sliding_word_count")
    word_count(spark, folder).write.mode("overwrite").parquet(os.path.join(path, "counts"))
    counts = spark.read.parquet(os.path.join(path, "counts"))
    write_lines(words.word_report(counts), os.path.join(path, "report"), compression="gzip")
    return counts


def trending_words(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The trending-words job: cascaded top two to a table, report lines to
    a text folder."""
    path = _out(spark, out, "trending_words")
    top_words_cascade(spark, folder).write.mode("overwrite").parquet(os.path.join(path, "trending"))
    trending = spark.read.parquet(os.path.join(path, "trending"))
    write_lines(words.word_report(trending), os.path.join(path, "report"))
    return trending


# ------------------------------------------------------------ arrival-order analyses

def ascending_time_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Fares whose start time runs behind earlier arrivals."""
    ensure_utc(spark)
    fares = read_table(spark, folder, "taxi_fares", ["ride_id", "driver_id", "start_time", "ingest_time"])
    return behind_watermark(fares).select("ride_id", "driver_id", "start_time", "ingest_time", "behind_s")


def late_drop(spark: SparkSession, folder: str, delay: str = "0 seconds") -> DataFrame:
    """Sliding-hour fare sums with late fares left out of closed windows."""
    ensure_utc(spark)
    fares = read_table(spark, folder, "taxi_fares", ["start_time", "ingest_time", "total_fare"])
    return late_window_sums(fares, "total_fare", delay=delay)


def pair_once_expiring(spark: SparkSession, folder: str) -> DataFrame:
    """Consume-once pairs with waiting rows expiring 10 minutes past the
    watermark."""
    ensure_utc(spark)
    from slidewise.operators.pairing import pairs_layout, walk_pairs
    return pairs_layout(walk_pairs(taxi.pair_once_expiring(_rides(spark, folder), _fares(spark, folder))))


def expired_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the expiring walk times out or leaves waiting."""
    ensure_utc(spark)
    walk = taxi.pair_once_expiring(_rides(spark, folder), _fares(spark, folder))
    lone = walk.where(F.col("status").isin("expired", "unmatched"))
    return lone.select(
        "side",
        *[F.coalesce(F.col("fare")[c], F.col("ride")[c]).alias(c)
          for c in ("ride_id", "driver_id", "start_time", "ingest_time")])
