"""Mixing document sources to target weights along a low-discrepancy schedule.

A mix is a row of equal slots.  Slot k belongs to the source whose interval of the
cumulative target weights holds the k-th golden-ratio point, so any stretch
of the mix is close to the targets.  The documents of a source, in shuffled
order and repeated as often as needed, form one long stream of words, cut
into blocks of the size of a slot.  Slots and blocks are joined by rank, so a source
has as many words in the mix as the schedule has slots for it.

Sources weigh ``WEIGHTS``, repeating, in code-point order of their names and
null last.  Together they get as many words as the corpus has, but none more
than ``MOST_REPEATS`` times its own words: what is above is shared out again
by weight.

Sizes count words: runs of characters other than space and tab to carriage
return.  Null and empty texts have size 0 and are never taken; repeated rows
are documents of their own; an empty table gives an empty result.  Other
columns stay as they are, whatever their names.  Texts of any length are counted whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidewise.llm.tables import free_names, stored
from slidewise.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Slots of a mix of any size; each holds this share of all words.
SLOTS = 1 << 17
#: Cells of the unit interval by which points find their source.
CELLS = 4096
#: Ranges of the shuffled order within a source, each sorted by a task of its own.
RANGES = 1024
GOLDEN = 0.6180339887498949


def targets(sizes: DataFrame) -> DataFrame:
    """One row per source: its number ``src``, ``source_size`` and ``target``
    in words.  The windows run over the source table, not over documents."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("src", F.row_number().over(by_name))
               .withColumn("weight", F.element_at(weights, (F.col("src") - 1) % len(WEIGHTS) + 1)))
    # With the sources of the lowest limits per weight stopped, the others share the rest at some
    # level per weight.  To stop one more raises the level as long as its limit is below its share.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "src").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    stopped = F.coalesce(F.sum(F.col("source_size") * MOST_REPEATS).over(by_limit), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0))
    level = (F.sum("source_size").over(everything) - stopped) / open_weight
    limit = F.col("source_size") * MOST_REPEATS
    return (sources.withColumn("level", level)
            .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("level").over(everything)))
            .select("src", "source", "source_size", "target"))


def slots(sources: DataFrame) -> DataFrame:
    """The schedule: ``slot``, its source and its ``rank`` among the ``n`` slots of that source.  A source too small for any point gets one slot where its interval begins."""
    before = Window.orderBy("src").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("target").over(Window.partitionBy())
    shares = (sources.where("target > 0")
              .withColumn("low", F.coalesce(F.sum("target").over(before), F.lit(0.0)) / total)
              .withColumn("high", F.sum("target").over(Window.orderBy("src")) / total)
              .select("src", "low", "high"))
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    point = (F.col("id") + 0.5) * GOLDEN
    points = (sources.sparkSession.range(SLOTS).select(F.col("id").cast("double").alias("slot"), (point - F.floor(point)).alias("at"))
              .withColumn("cell", F.floor(F.col("at") * CELLS)))
    hit = points.join(cells, "cell").where("at >= low AND at < high").select("src", "slot")
    first = shares.select("src", (F.col("low") * SLOTS - 0.5).alias("slot"))
    missed = first.join(hit, "src", "left_anti")
    own = Window.partitionBy("src")
    return (hit.unionByName(missed)
            .withColumn("rank", F.row_number().over(own.orderBy("slot")).cast("long") - 1)
            .withColumn("n", F.count("*").over(own)))


def sized(docs: DataFrame) -> DataFrame:
    """Id, source, size in words and a shuffling key of every document."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("doc_id", "text").alias("shuffled"))


def placed(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with their source's number, size and target, and ``begin``,
    the place of their first word in the source's shuffled stream.

    Running sums are taken within ranges of the shuffled order and moved by
    the sums of the ranges before, so that a large source is sorted by many tasks.
    """
    numbered = (sizes.withColumn("part", F.shiftrightunsigned("shuffled", 64 - RANGES.bit_length() + 1))
                .join(sources, sizes.source.eqNullSafe(sources.source)).drop("source"))
    earlier = Window.partitionBy("src").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (numbered.groupBy("src", "part").agg(F.sum("size").alias("words"))
             .withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words"))
    within = Window.partitionBy("src", "part").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (numbered.withColumn("upto", F.sum("size").over(within)).join(parts, ["src", "part"])
            .withColumn("begin", F.col("offset") + F.col("upto") - F.col("size"))
            .select("doc_id", "src", "size", "source_size", "target", "begin"))


def blocks(places: DataFrame, sources: DataFrame, schedule: DataFrame) -> DataFrame:
    """What each slot holds: ``slot``, ``src`` and ``begin`` of a document, how
    many ``words`` of it, and in which ``pass`` over the source."""
    counts = schedule.groupBy("src").agg(F.max("n").alias("n"))
    total = sources.agg(F.sum("target").cast("long")).scalar()
    # Slot r of a source reads words r * total / SLOTS to (r + 1) * total / SLOTS of its stream, which ends after the last pass.
    wanted = F.expr(f"least(n * total div {SLOTS}, {MOST_REPEATS} * source_size)")
    repeats = (places.where("size > 0").join(counts, "src").withColumn("total", total).withColumn("wanted", wanted)
               .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
               .withColumn("a", F.col("pass") * F.col("source_size") + F.col("begin"))
               .withColumn("b", F.least(F.col("a") + F.col("size"), F.col("wanted"))).where("a < b"))
    pieces = (repeats.withColumn("rank", F.explode(F.expr(f"sequence(((a + 1) * {SLOTS} - 1) div total, (b * {SLOTS} - 1) div total)")))
              .withColumn("words", F.expr(f"least(b, (rank + 1) * total div {SLOTS}) - greatest(a, rank * total div {SLOTS})")))
    return pieces.join(schedule.select("src", "rank", "slot"), ["src", "rank"]).select("slot", "src", "begin", "words", "pass")


def mix(docs: DataFrame, schedule: Callable[[DataFrame], DataFrame] = slots) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target``, ``taken``, the words of it in
    the mix, and ``slots``, where each pass over its source first reads it (null where it does not)."""
    sizes = stored(sized(docs), "sizes")  # texts are read once
    sources = stored(targets(sizes), "targets")
    places = placed(sizes, sources)
    first = F.array(*[F.min(F.when(F.col("pass") == k, F.col("slot"))) for k in range(MOST_REPEATS)])
    taken = blocks(places, sources, schedule(sources)).groupBy("src", "begin").agg(F.sum("words").alias("taken"), first.alias("slots"))
    full = places.where("size > 0").join(taken, ["src", "begin"], "left")
    empty = places.where("size = 0").withColumns({"taken": F.lit(0).cast("long"), "slots": F.lit(None).cast("array<double>")})
    return (full.unionByName(empty)
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "slots"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as whole documents with all columns of ``docs``, in order of slots: each comes as
    often as the nearest whole number to its words taken over its size.
    Rows that share an id share this number; a document without words does not come."""
    key, copies, at, turn, slot = free_names(docs, "key", "copies", "at", "turn", "slot")
    first = F.array(*[F.min(F.get("slots", F.lit(k))) for k in range(MOST_REPEATS)])
    times = (mix(docs).groupBy(F.col("doc_id").alias(key))
             .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias(copies), first.alias(at)).where(F.col(copies) > 0))
    found = docs.join(times, docs.doc_id.eqNullSafe(F.col(key)))
    return (found.select(*docs.columns, copies, F.posexplode(at).alias(turn, slot)).where(F.col(turn) < F.col(copies))
            .orderBy(slot).select(*docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    found = mix(read_table(spark, folder, "documents", ["doc_id", "source", "text"]))
    return found.select("doc_id", "size", "source_size", "target", "taken", F.array_min("slots").alias("first_slot"))
