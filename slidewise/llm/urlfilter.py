"""Filtering captured URLs by dated lists.

A list gains and loses entries over time.  An entry names a host, meaning it
and all hosts below it, or a host and the beginning of a path.  Dated
changes of one pattern become intervals, each valid until the next change,
and each capture is judged by what was valid when it was fetched.  If several
patterns match, the longest decides.

The as-of join is an equality join on pattern and month, with the exact time
as a further condition: intervals are copied into the months of captures that
they touch.  It can be split where one host has very many captures.

A capture without a URL, host or time matches nothing and is not blocked.
Changes without a pattern or date are ignored; of several changes of a
pattern on one date the alphabetically last action holds.  Repeated captures
are judged alike and all stay.  Columns of captures other than the URL and
time are carried along; columns named like the results are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULTS = ["blocked", "pattern", "action", "valid_from"]


def month(at: Column) -> Column:
    return F.year(at) * 12 + F.month(at)


def host_of(url: Column) -> Column:
    """The host in lower case, without user, port and final dot; empty if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.rtrim(F.lower(host), F.lit("."))


def path_parts(url: Column) -> Column:
    """The non-empty parts of the path, without query and fragment."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.filter(F.split(path, "/"), lambda part: part != "")


def upto(n: Column) -> Column:
    """1 to n, or nothing."""
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def patterns_of(url: Column, labels: int, parts: int) -> Column:
    """All patterns that match ``url``: hosts of up to ``labels`` labels, and
    the host with up to ``parts`` parts of the path."""
    host, path = host_of(url), path_parts(url)
    names = F.split(host, r"\.")
    hosts = F.transform(upto(F.least(F.size(names), F.lit(labels))),
                        lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."))
    paths = F.transform(upto(F.least(F.size(path), F.lit(parts))),
                        lambda n: F.concat_ws("/", host, F.array_join(F.slice(path, 1, n), "/")))
    return F.when(host != "", F.array_union(F.array_union(hosts, F.array(host)), paths))


def validity(changes: DataFrame) -> DataFrame:
    """Intervals [valid_from, valid_to) of each pattern's state.

    ``changes`` has ``pattern``, ``listed_on`` (a date) and ``action``:
    block, allow or drop.  One pattern has at most one row per date.
    """
    pattern = F.regexp_replace(F.trim("pattern"), "/+$", "")
    host, path = F.lower(F.substring_index(pattern, "/", 1)), F.regexp_extract(pattern, "^[^/]*(.*)$", 1)
    daily = (changes.where("pattern IS NOT NULL AND listed_on IS NOT NULL")
             .groupBy(F.concat(host, path).alias("pattern"), "listed_on").agg(F.max("action").alias("action")))
    following = F.lead("listed_on").over(Window.partitionBy("pattern").orderBy("listed_on"))
    forever = F.lit("9999-12-31").cast("timestamp")
    return daily.select("pattern", "action", F.col("listed_on").cast("timestamp").alias("valid_from"),
                        F.coalesce(following.cast("timestamp"), forever).alias("valid_to"))


def judge(captures: DataFrame, changes: DataFrame, url: str = "url", at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked`` and the deciding ``pattern``, its ``action`` and ``valid_from``."""
    states = validity(changes)
    path = F.size(F.split("pattern", "/"))
    deepest = states.agg(F.max(F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))), F.max(path) - 1).first()
    labels, parts = deepest[0] or 0, deepest[1] or 0

    asked = captures.select(F.col(url).alias("_url"), F.col(at).cast("timestamp").alias("_at")).distinct()
    span = asked.select(month(F.min("_at")).alias("_low"), month(F.max("_at")).alias("_high"))
    low, high = F.greatest(month(F.col("valid_from")), F.col("_low")), F.least(month(F.col("valid_to")), F.col("_high"))
    monthly = (states.where("action <> 'drop'").join(F.broadcast(span)).withColumn("_first", low).withColumn("_last", high)
               .where("_first <= _last").withColumn("_month", F.explode(F.sequence("_first", "_last")))
               .select("pattern", "action", "valid_from", "valid_to", "_month"))
    keys = (asked.withColumn("_month", month(F.col("_at")))
            .withColumn("pattern", F.explode(patterns_of(F.col("_url"), labels, parts))))
    found = (keys.join(monthly, ["pattern", "_month"]).where("_at >= valid_from AND _at < valid_to")
             .groupBy("_url", "_at").agg(F.max(F.struct(F.length("pattern"), "pattern", "action", "valid_from")).alias("_rule")))
    kept = [captures[name] for name in captures.columns if name not in RESULTS]
    return (captures.join(found, (captures[url] == found["_url"]) & (captures[at].cast("timestamp") == found["_at"]), "left")
            .select(*kept, F.coalesce(F.col("_rule.action") == "block", F.lit(False)).alias("blocked"),
                    "_rule.pattern", "_rule.action", "_rule.valid_from"))
