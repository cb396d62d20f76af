"""Find licence notices: exact phrases, and lines that hold most of a known notice's words.

Lines and notices are compared as word sets by a similarity join.  Lines that lack too many
words of every notice are dropped before they are split into words.  Words are ordered by how
many of the other lines hold them, rarest first.  A line that holds enough of a notice must
share one of the notice's first words in that order (prefix), have enough words at all
(length), and have enough left on both sides of the shared word (position).  Only lines that
pass are compared in full, so every line at or above the threshold is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import persisted, read_table, with_row

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Notices by the label that they give.
NOTICES = {
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "mit-notice": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "reserved": "All rights reserved",
}
#: Share of a notice's words that a line must hold.
CONTAINMENT = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters between words, one by one, which a regular expression looks up in a table.
BETWEEN = "[" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"


def _apart(text: Column) -> Column:
    """Words of a text, parted by single blanks."""
    return F.trim(F.regexp_replace(text, BETWEEN, " "))


def _lowered(text: Column) -> Column:
    """``text`` with A-Z lowered; ``lower`` changes other letters too, but costs a fraction of this."""
    return F.translate(text, UPPER, LOWER)


def _count(text: Column, part: str) -> Column:
    return F.floor((F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part))


def phrase_places(docs: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """``row, doc_id, n_words, n_base, first_word, last_word, base`` by exact phrases."""
    words = with_row(docs, F.col("doc_id"), _apart(F.coalesce("text", F.lit(""))).alias("words"))
    named = reduce(or_, (F.lower("words").contains(" ".join(phrase.split()).lower()) for phrase in phrases))
    # Each word gets blanks of its own, so that neighbouring phrases don't share one.
    apart = words.select(
        "row", "doc_id", F.when(F.col("words") == "", 0).otherwise(_count(F.col("words"), " ") + 1).alias("n_words"),
        F.when(named, F.concat(F.lit(" "), F.replace(_lowered(F.col("words")), F.lit(" "), F.lit("  ")), F.lit(" "))).alias("words"))
    text, total, counts, firsts, lasts, labels = F.col("words"), F.col("n_words"), [], [], [], []
    for phrase, label in phrases.items():
        own = "".join(f" {w} " for w in phrase.split())
        found = text.contains(own)
        before, after = (F.floor(_count(F.substring_index(text, own, side), " ") / 2) for side in (1, -1))
        counts.append(F.when(found, _count(text, own)).otherwise(0))
        firsts.append(F.when(found, before))
        lasts.append(F.when(found, total - after - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    null = F.lit(None).cast("long")
    return apart.select("row", "doc_id", "n_words", sum(counts, F.lit(0)).cast("long").alias("n_base"),
                        F.least(*firsts, null).alias("first_word"), F.greatest(*lasts, null).alias("last_word"),
                        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base"))


def _may_hold(text: Column, notices: Iterable[set[str]], containment: float) -> Column:
    """Whether a line of ``text`` can hold ``containment`` of a notice's words, judged by their letters alone.

    Where at most n words may be missing, one of any n + 1 is there.  Long words are asked for first, as few
    lines hold them.
    """
    groups = []
    for words in notices:
        size = max(len(words) - math.ceil(containment * len(words)), 0) + 1
        known = sorted(filter(str.isascii, words), key=lambda w: (-len(w), w))
        groups.append([known[at:at + size] for at in range(0, len(known) - size + 1, size)])
    return F.exists(F.split(F.lower(text), "\n"), lambda line: reduce(or_, (
        reduce(and_, (reduce(or_, map(line.contains, group)) for group in own), F.lit(True)) for own in groups)))


def notice_lines(docs: DataFrame, notices: Mapping[str, str], containment: float) -> DataFrame:
    """``row, line, label, score`` of every line that holds ``containment`` of a notice's words."""
    spark = docs.sparkSession
    labels = list(notices)
    own = spark.createDataFrame(list(enumerate(notices.values())), "id int, text string")
    sets = {r["id"]: set(r["words"].split()) for r in own.select("id", _lowered(_apart(F.col("text"))).alias("words")).collect()}
    sets = {i: s for i, s in sets.items() if s}
    if not sets:
        return spark.createDataFrame([], "row long, line int, label string, score double")
    vocabulary = sorted(set().union(*sets.values()))
    known = F.array(*(F.lit(w) for w in vocabulary))
    # Whole texts are sorted out first, so that few have to be cut into lines.
    possible = _may_hold(F.col("text"), sets.values(), containment)
    lines = with_row(docs, F.col("text")).filter(possible).select(
        "row", F.posexplode(F.split("text", "\n")).alias("line", "text")).filter(possible)
    lines = persisted(lines.select("row", "line", F.array_intersect(
        F.split(_lowered(_apart(F.col("text"))), " "), known).alias("words")))
    seen = {r["word"]: r["count"] for r in lines.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (seen.get(w, 0), w)))}

    prefixes, least = [], min(math.ceil(containment * len(s)) for s in sets.values())
    for i, words in sets.items():
        ranks, needed = sorted(order[w] for w in words), math.ceil(containment * len(words))
        prefixes += [(rank, at, labels[i], ranks, needed) for at, rank in enumerate(ranks[:len(ranks) - needed + 1])]
    prefix = spark.createDataFrame(prefixes, "word int, at int, label string, notice array<int>, needed int")
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    ranked = lines.filter(F.size("words") >= least).select(
        "row", "line", F.array_sort(F.transform("words", lambda w: rank[w])).alias("words"))
    size, both = F.size("words"), F.size(F.array_intersect("words", "notice"))
    shared = ranked.select("row", "line", "words", F.posexplode("words").alias("place", "word")).join(prefix, "word")
    possible = F.least("at", "place") + 1 + F.least(F.size("notice") - F.col("at"), size - F.col("place")) - 1
    return (shared.filter((size >= F.col("needed")) & (possible >= F.col("needed")))
            .filter(both >= F.col("needed"))
            .select("row", "line", "label", (both / F.size("notice")).alias("score")).distinct())


def licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
             containment: float = CONTAINMENT) -> DataFrame:
    """Licence phrases and notices of every row of ``docs`` (doc_id, text).

    ``score`` is 1 where a phrase stands, else the largest share of a notice that one line
    holds, else 0.  Null and empty texts have no words and no labels; repeated rows are
    judged alike; other columns are ignored; an empty table gives an empty result.
    """
    lines = notice_lines(docs, notices, containment).groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("score").alias("best"))
    base = phrase_places(docs, phrases)
    every = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return base.join(lines, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def licensed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences(read_table(spark, base, "documents"))
