"""Continuous ingestion of raw feed lines.

Arriving line files are parsed micro-batch by micro-batch with the batch
parser; each batch is written once to ``records`` and ``quarantine`` below
its own ``batch=<id>`` folder.  The checkpoint records which files were
read, so a stop anywhere and a restart neither lose nor repeat a line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slidewise.operators import ingest
from slidewise.session import ensure_utc
from slidewise.sources.lines import LINES_SCHEMA
from slidewise.streaming.runtime import file_stream, read_batches, run_available, write_once

QUARANTINE_SCHEMA = "source string, file_name string, line_no bigint, line string, reason string"
FARE_RECORDS_SCHEMA = ("file_name string, line_no bigint, ride_id bigint, taxi_id bigint, driver_id bigint, "
                       "start_time timestamp, payment_type string, tip decimal(12,2), tolls decimal(12,2), "
                       "total_fare decimal(12,2)")
RIDE_RECORDS_SCHEMA = ("file_name string, line_no bigint, ride_id bigint, is_start boolean, "
                       "start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
                       "end_lon float, end_lat float, passenger_cnt smallint, taxi_id bigint, driver_id bigint")
RECORDS_SCHEMA = {"fare": FARE_RECORDS_SCHEMA, "ride": RIDE_RECORDS_SCHEMA}


def start_ingest(spark: SparkSession, source: str, lines: str | DataFrame, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingestion query of the ``ride`` or ``fare`` feed.  ``lines`` is a folder of
    arriving Parquet files, or a stream of lines such as :func:`slidewise.sources.lines.stream_lines`."""
    ensure_utc(spark)
    if isinstance(lines, str):
        lines = file_stream(spark, lines, LINES_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_lines(batch, source).persist()
        try:
            write_once(ingest.valid_records(parsed, source), os.path.join(out, "records", f"batch={batch_id}"))
            write_once(ingest.invalid_records(parsed, source),
                       os.path.join(out, "quarantine", f"batch={batch_id}"))
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_stream(spark: SparkSession, source: str, lines_dir: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingest everything in ``lines_dir`` now; return typed rows and quarantine."""
    run_available(start_ingest(spark, source, lines_dir, out, checkpoint, max_files_per_trigger))
    records = read_batches(spark, os.path.join(out, "records"), RECORDS_SCHEMA[source])
    quarantine = read_batches(spark, os.path.join(out, "quarantine"), QUARANTINE_SCHEMA)
    return records, quarantine
