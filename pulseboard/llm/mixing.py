"""Mix sources to target weights with a low-discrepancy schedule of equal-word blocks.

Each source's documents are shuffled and laid end to end as one stream of words, cut
into blocks of equal length.  A schedule of slots walks a Fibonacci lattice, whose points
approximate multiples of the golden ratio: each point falls into one source's share of
the unit interval, and a source's k-th slot takes its k-th block.  Any stretch of the
schedule therefore holds every source close to its share.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import attach, persisted, read_table, with_row
from pulseboard.operators.ordering import number_rows, prefix_aggregate

#: Consecutive Fibonacci numbers: lattice points are ``slot * STEP mod LATTICE``.
LATTICE, STEP = 1836311903, 1134903170
#: Cells over the lattice; a source's share is joined by the cells that it touches.
CELLS = 4096
WORD = r"[^\x20\x09-\x0D]+"


class Mix(NamedTuple):
    documents: DataFrame
    """Every input row: ``row, doc_id, source, size`` and its source's ``source_size, target``."""
    schedule: DataFrame
    """Pieces in training order: ``slot, pass, row, doc_id, size, from_word, n_words``.

    Passes count how often the piece's source was gone through before."""


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """``source, place, source_size, target`` for ``sizes`` (source, size).

    Sources by code point, null last, take ``weights`` in turn and share the sum of all
    sizes.  A target stops at ``max_repeats`` times its source's size, and the excess is
    shared again by weight until no target is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    sources = persisted(
        number_rows(totals, [F.col("source").asc_nulls_last()], name="place")
        .withColumn("weight", F.element_at(cycle, ((F.col("place") - 1) % len(weights) + 1).cast("int"))))
    level, stopped = 0.0, -1
    while True:
        above = limit < F.lit(level) * F.col("weight")
        now = sources.agg(F.sum("source_size").alias("all"), F.count_if(above).alias("n"),
                          F.sum(F.when(above, limit)).alias("taken"),
                          F.sum(F.when(~above, F.col("weight"))).alias("free")).first()
        if now["n"] == stopped or not now["free"]:
            break
        stopped = now["n"]
        level = (now["all"] - (now["taken"] or 0.0)) / now["free"]
    return sources.select("source", "place", "source_size",
                          F.least(limit, F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                block_words: int = 32, seed: int = 17) -> Mix:
    """Schedule ``docs`` (doc_id, source, text; other columns are ignored).

    Null and blank texts have size 0 and are never scheduled; a null source is a source of
    its own; repeated rows count one by one.  An empty table gives empty results.  Larger
    ``block_words`` shorten the schedule, and each source's words then miss its target by
    up to a few larger blocks.
    """
    spark = docs.sparkSession
    sized = persisted(with_row(docs, F.col("doc_id"), F.col("source"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = source_targets(sized, weights, max_repeats)

    # Slots that a source needs: whole passes over its blocks, then a part of one.
    wide = F.lit(block_words)
    goal = F.round("target").cast("long")
    per_pass = F.ceil(F.col("source_size") / wide)
    passes = F.floor(goal / F.greatest(F.col("source_size"), F.lit(1)))
    rest = goal - passes * F.col("source_size")
    sources = sources.withColumns({"per_pass": per_pass, "last_words": rest - F.floor((rest - 1) / wide) * wide,
                                   "slots": passes * per_pass + F.ceil(rest / wide), "partial": rest > 0})
    sources = persisted(prefix_aggregate(sources, F.col("slots"), "sum", "upto", [F.col("place")]))
    n_slots = sources.agg(F.sum("slots")).first()[0] or 0

    scale = F.lit(LATTICE / max(n_slots, 1))
    shares = sources.filter("slots > 0").select(
        "place", "per_pass", "slots", "last_words", "partial",
        ((F.col("upto") - F.col("slots")) * scale).alias("low"), (F.col("upto") * scale).alias("high"))
    shares = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS / LATTICE), F.floor(F.col("high") * CELLS / LATTICE))))
    point = F.col("id") % LATTICE * STEP % LATTICE
    slots = (spark.range(n_slots).select(F.col("id").alias("slot"), point.alias("point"),
                                         F.floor(point * CELLS / LATTICE).alias("cell"))
             .join(shares, "cell").filter("point >= low AND point < high"))
    taken = (number_rows(slots.select("slot", "place", "per_pass", "slots", "last_words", "partial"),
                         [F.col("slot")], name="rank", within=["place"])
             .filter("rank <= slots")
             .select("slot", "place", ((F.col("rank") - 1) % F.col("per_pass")).alias("block"),
                     F.floor((F.col("rank") - 1) / F.col("per_pass")).alias("pass"),
                     F.when(F.col("partial") & (F.col("rank") == F.col("slots")), F.col("last_words"))
                     .otherwise(wide).alias("words")))

    placed = sized.join(sources.select(F.col("source").alias("_source"), "place"),
                        F.col("source").eqNullSafe(F.col("_source"))).filter("size > 0")
    placed = prefix_aggregate(placed.select("row", "doc_id", "size", "place",
                                            F.xxhash64(F.lit(seed), "doc_id").alias("_key")),
                              F.col("size"), "sum", "stop", [F.col("_key"), F.col("row")], within=["place"])
    start = F.col("stop") - F.col("size")
    pieces = placed.select("row", "doc_id", "size", "place", "stop", start.alias("start"), F.explode(F.sequence(
        F.floor(start / wide), F.floor((F.col("stop") - 1) / wide))).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * wide)
    end = F.least(F.col("stop"), F.col("block") * wide + F.col("words"))
    schedule = (taken.join(pieces, ["place", "block"])
                .select("slot", "pass", "row", "doc_id", "size", (begin - F.col("start")).alias("from_word"),
                        (end - begin).alias("n_words")).filter("n_words > 0"))
    documents = sized.join(sources.select(F.col("source").alias("_source"), "source_size", "target"),
                           F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return Mix(documents, schedule)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    mix = mix_sources(read_table(spark, base, "documents"))
    taken = mix.schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def training_mix(docs: DataFrame) -> DataFrame:
    """The mix written out: a row of ``docs`` for each time that it is taken.

    ``words_taken`` and ``first_slot`` are appended, in place of columns of those names;
    ordered by ``first_slot`` the rows are in training order.  Each pass over a source takes
    whole texts, but for the last one of the last pass, which is cut after ``words_taken``
    words.  So the texts of each source hold the words of its target.  Null and blank texts
    are never taken, repeated rows are taken one by one, a null source is a source of its
    own, and an empty table stays empty.
    """
    taken = mix_sources(docs).schedule.groupBy("row", "pass").agg(
        F.sum("n_words").alias("words_taken"), F.min("slot").alias("first_slot"),
        (F.sum("n_words") < F.max("size")).alias("_cut")).drop("pass")
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    start = F.array_join(F.slice(words, F.lit(1), F.col("words_taken").cast("int")), "")
    return attach(docs, taken).withColumn("text", F.when(F.col("_cut"), start).otherwise(F.col("text"))).drop("_cut")
