"""Reading and writing raw line files.

Feed files are gzipped UTF-8 text with one record per line, no header and
no quoting.  Gzip is not splittable, so Spark reads each file whole in one
task and keeps its lines in order; many files give the parallelism.  Only a
newline ends a line: a carriage return before it stays part of the line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def _number_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the lines of each file, 1-based, in reading order.

    A partition holds whole files one after another, so a running counter
    that restarts whenever the path changes numbers every line; the counter
    carries over between Arrow batches of one partition.
    """
    current, count = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        names = pdf["path"]
        run = (names != names.shift()).cumsum()
        line_no = run.groupby(run).cumcount() + 1
        if names.iloc[0] == current:
            line_no = line_no + (run == 1) * count
        last = names.iloc[-1]
        tail = int(line_no.iloc[-1])
        current, count = last, tail
        yield pd.DataFrame({
            "file_name": pdf["file_name"],
            "line_no": line_no.astype("int64"),
            "line": pdf["line"],
        })


def read_lines(spark: SparkSession, root: str, glob: str = "*.gz", deliveries: bool = False) -> DataFrame:
    """Every line of the files below ``root`` whose name matches ``glob``.

    ``file_name`` is the path relative to ``root``; ``line_no`` is 1-based;
    ``line`` is the text without its newline, never trimmed.  Files are
    found recursively.  With ``deliveries``, each folder of ``root`` is one delivery and
    names are relative to it, so a file that was delivered twice has its lines twice under one name.
    """
    raw = spark.read.options(recursiveFileLookup=True, pathGlobFilter=glob, lineSep="\n").text(root)
    return _numbered(raw, root, deliveries)


def stream_lines(spark: SparkSession, root: str, glob: str = "*.gz", deliveries: bool = False,
                 max_bytes_per_trigger: int | None = None, archive: str | None = None) -> DataFrame:
    """:func:`read_lines` as a stream of arriving files.

    A micro-batch takes files up to so many bytes, so a backlog comes in even parts.  Files
    that are done are moved to the folder ``archive``, if named.
    """
    options = {"maxBytesPerTrigger": max_bytes_per_trigger} if max_bytes_per_trigger else {}
    if archive:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive}
    raw = spark.readStream.options(recursiveFileLookup=True, pathGlobFilter=glob, lineSep="\n", **options).text(root)
    return _numbered(raw, root, deliveries)


def _numbered(raw: DataFrame, root: str, deliveries: bool) -> DataFrame:
    prefix = re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/")) + "/"
    name = "[^/]*/(.*)$" if deliveries else "(.*)$"
    rel = F.regexp_extract(F.col("_metadata.file_path"), "^.*?" + prefix + name, 1)
    files = raw.select(F.col("_metadata.file_path").alias("path"), rel.alias("file_name"), F.col("value").alias("line"))
    return files.mapInPandas(_number_lines, LINES_SCHEMA)


def write_lines(df: DataFrame, path: str, line_col: str = "line", mode: str = "overwrite",
                partition_by: list[str] | None = None, compression: str | None = None) -> None:
    """Write one text line per row; other columns may partition the folder."""
    writer = df.select(*(partition_by or []), line_col).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path, compression=compression)
