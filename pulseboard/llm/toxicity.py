"""Score toxicity with a weighted finite-state grammar over clauses.

Small transducers each read a clause's words as symbols.  Two of them match what is scored: an
insult, which weighs more the closer it follows whom it is aimed at, and a threat, which is a
violent verb soon followed by a target, so that "kill" alone adds nothing.  The others scale
both for targets, negation and reported speech.  They are composed into one machine, so "he
said they aren't idiots" weighs less than "you idiots".  The insults themselves are learned:
whole words and word beginnings that toxic labelled documents hold far more often than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import persisted, read_table
from pulseboard.llm.text import ALPHANUMERIC, Words, slices

#: Labelled documents that the grammar is fitted on at most.
FIT_DOCUMENTS = 20_000
#: Insults that are learned at most, best first.
LEXICON_SIZE = 20_000
#: Least likelihood ratio of a learned insult.
LEAST_EVIDENCE = 18.0
#: Word beginnings that are tried as insults, in bytes.
STEMS = (4, 5, 6, 7, 8)
THRESHOLD = 0.3

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words of each symbol, in English, French, German and Spanish.
SYMBOLS = {
    THREAT: "kill murder hurt destroy burn shoot stab tuer frapper brûler töten schlagen verbrennen matar golpear quemar",
    TARGET: "you your yourself they them people tu toi vous votre du dich dein ihr euch tú ti usted ustedes vosotros",
    NEGATION: "not never no isn aren wasn don nobody ne jamais aucun kein keine niemals nunca jamás ningún",
    REPORT: "said says wrote quoted reported claimed dit écrit déclaré sagte schrieb berichtete dijo escribió declaró",
}
#: What a threat adds, and an insult aimed at someone beyond its learned weight.
THREAT_WEIGHT, INSULT_WEIGHT = 2.0, 1.0
#: Words within which a threat's verb must meet its target, and a target its insult.
REACH = 3
ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n|()", dtype=np.uint8))


class Transducer(NamedTuple):
    """``following[state, symbol]`` is the next state, and the word read there adds to the clause
    its own weight and ``found[state, symbol]``, both times ``gain[state, symbol]``."""

    following: np.ndarray
    found: np.ndarray
    gain: np.ndarray

    def compose(self, other: Transducer) -> Transducer:
        """Both machines reading the same words; finds add up and gains multiply."""
        n = len(other.gain)
        a, b = np.divmod(np.arange(len(self.gain) * n), n)
        return Transducer(self.following[a] * n + other.following[b], self.found[a] + other.found[b],
                          self.gain[a] * other.gain[b])


def _since(trigger: int, lasts: int | None) -> np.ndarray:
    """State 0 until a ``trigger`` word, and again ``lasts`` words after it, if not None."""
    states = 2 if lasts is None else lasts + 1
    following = np.repeat(np.arange(states)[:, None], len(SYMBOLS) + 2, axis=1)
    if lasts is not None:
        following = np.maximum(following - 1, 0)
    following[:, trigger] = states - 1
    return following


def _scaled(trigger: int, lasts: int | None, factor: float) -> Transducer:
    """After a ``trigger`` word, scale the next ``lasts`` words, or all to the clause's end."""
    following = _since(trigger, lasts)
    gain = np.ones(following.shape)
    gain[1:] = factor
    return Transducer(following, np.zeros(following.shape), gain)


def _matched(first: int, last: int, weight: float) -> Transducer:
    """Find a ``last`` word within ``REACH`` words of a ``first`` one, once for each ``first``."""
    following = _since(first, REACH)
    found = np.zeros(following.shape)
    found[1:, last] = weight
    following[:, last] = 0
    return Transducer(following, found, np.ones(following.shape))


GRAMMAR = reduce(Transducer.compose, [
    _matched(TARGET, INSULT, INSULT_WEIGHT), _matched(THREAT, TARGET, THREAT_WEIGHT),
    _scaled(TARGET, None, 1.25), _scaled(NEGATION, REACH, 0.6), _scaled(REPORT, None, 0.7)])


def _hashes(words: str) -> np.ndarray:
    part = next(slices(pa.array([words])))
    return Words(part, ALPHANUMERIC).hashes


class Lexicon:
    """Weights of learned insults and the symbols of the fixed words, by hash."""

    def __init__(self, insults: dict[int, float]):
        self.keys = np.array(sorted(insults), dtype=np.uint64)
        self.weights = np.array([insults[int(k)] for k in self.keys], dtype=float)
        fixed = {int(h): symbol for symbol, text in SYMBOLS.items() for h in _hashes(text)}
        self.fixed = np.array(sorted(fixed), dtype=np.uint64)
        self.symbols = np.array([fixed[int(k)] for k in self.fixed])

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's symbol and weight; an insult weighs as its heaviest entry."""
        weight = np.zeros(len(words.hashes))
        if len(self.keys):
            for keys in features(words):
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                weight = np.maximum(weight, np.where(self.keys[at] == keys, self.weights[at], 0))
        at = np.minimum(np.searchsorted(self.fixed, words.hashes), len(self.fixed) - 1)
        symbol = np.where(self.fixed[at] == words.hashes, self.symbols[at], OTHER)
        weight[symbol != OTHER] = 0
        symbol[weight > 0] = INSULT
        return symbol, weight


def features(words: Words) -> Iterator[np.ndarray]:
    """Hashes under which a word can be in the lexicon: its beginnings and itself."""
    for n in STEMS:
        yield words.beginnings(n) ^ np.uint64(n)
    yield words.hashes


def clause_scores(part, words: Words, lexicon: Lexicon) -> np.ndarray:
    """Per document the summed and the highest score of its clauses."""
    out = np.zeros((part.n, 2))
    symbol, weight = lexicon.read(words)
    opens = (symbol == INSULT) | (symbol == THREAT)
    if not opens.any():
        return out
    marks = np.union1d(np.flatnonzero(ENDS[part.data]), part.offsets)
    clause = np.searchsorted(marks, words.starts, side="right")
    starts = np.flatnonzero(np.append(True, np.diff(clause) != 0))
    ends = np.append(starts[1:], len(clause))
    matched = np.logical_or.reduceat(opens, starts)
    at, ends = starts[matched], ends[matched]
    docs = np.searchsorted(words.bounds, at, side="right") - 1
    state, score, live = np.zeros(len(at), dtype=int), np.zeros(len(at)), np.arange(len(at))
    while len(live):
        read = symbol[at[live]]
        score[live] += (weight[at[live]] + GRAMMAR.found[state[live], read]) * GRAMMAR.gain[state[live], read]
        state[live] = GRAMMAR.following[state[live], read]
        at[live] += 1
        live = live[at[live] < ends[live]]
    np.add.at(out[:, 0], docs, score)
    np.maximum.at(out[:, 1], docs, score)
    return out


class Model(NamedTuple):
    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_inputs(found) @ self.coefficients))


def _inputs(found: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(found)), np.log1p(found)])


def _learned_insults(labelled: DataFrame) -> dict[int, float]:
    """Entries that tell toxic documents of ``labelled`` (text, toxic) from others, with log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for part in slices(batch.column(0)):
                words = Words(part, ALPHANUMERIC)
                doc = np.repeat(np.arange(part.n), np.diff(words.bounds))
                keys = np.concatenate(list(features(words)))
                docs = np.tile(doc, len(STEMS) + 1)
                order = np.lexsort((docs, keys))
                keys, docs = keys[order], docs[order]
                new = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]))[:len(keys)]
                keys, marks = keys[new], toxic[part.first + docs[new]]
                if len(keys):
                    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[first].view(np.int64)), pa.array(np.add.reduceat(marks, first).astype(np.int64)),
                         pa.array(np.diff(np.append(first, len(keys))))], ["key", "toxic", "docs"])

    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("docs")).first()
    if not totals["toxic"] or totals["toxic"] == totals["docs"]:
        return {}
    share = F.lit(totals["toxic"] / totals["docs"])
    toxic, docs = F.col("toxic"), F.col("docs")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    evidence = 2 * (part(toxic, docs * share) + part(docs - toxic, docs * (1 - share)))
    odds = F.log((toxic + 0.5) / (docs - toxic + 0.5)) - F.log(share / (1 - share))
    counts = labelled.mapInArrow(count, "key long, toxic long, docs long").groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
    best = (counts.filter((toxic > 2) & (odds > 1.5)).select("key", odds.alias("odds"), evidence.alias("evidence"))
            .filter(F.col("evidence") > LEAST_EVIDENCE).orderBy(F.desc("evidence"), "key").limit(LEXICON_SIZE))
    return {r["key"] % 2 ** 64: r["odds"] for r in best.collect()}


def _fit(found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's steps with a small ridge."""
    x = _inputs(found)
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        step = x.T @ (toxic - p) - 0.1 * beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), step)
    return beta


def _score_batches(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [clause_scores(part, Words(part, ALPHANUMERIC), lexicon) for part in slices(batch.column("text"))]
        found = np.concatenate([np.zeros((0, 2)), *found])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                         ["doc_id", "total", "highest"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS) -> Model:
    """Fit on at most ``limit`` documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    Insults are learned on one half of them and the score on the other.  Without toxic or
    without clean labels the score is that of the labels' share.
    """
    usable = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("long").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit(5))
    sample = usable.orderBy(order, "doc_id").limit(limit)
    labelled = persisted(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                         .select("doc_id", "text", "toxic", (order % 2 == 0).alias("first")))
    lexicon = Lexicon(_learned_insults(labelled.filter("first").select("text", "toxic")))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(lexicon)
    rest = labelled.filter("NOT first").select("doc_id", "text")
    found = rest.mapInArrow(lambda b: _score_batches(b, shared.value), "doc_id long, total double, highest double")
    rows = found.join(F.broadcast(sample), "doc_id").select("total", "highest", "toxic").toPandas()
    if not len(rows):
        return Model(lexicon, np.zeros(3))
    return Model(lexicon, _fit(rows[["total", "highest"]].to_numpy(dtype=float), rows["toxic"].to_numpy(dtype=float)))


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row of ``docs`` (doc_id, text).

    Null and empty texts score as a text without any match.  Repeated rows score alike,
    other columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _score_batches(batches, shared.value.lexicon):
            scores = shared.value.score(np.column_stack([found.column(1), found.column(2)]))
            yield pa.RecordBatch.from_arrays([found.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str) -> Column:
    """A fixed quarter of the documents, whose labels are kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; labels of the held-out quarter take no part in fitting."""
    docs = read_table(spark, base, "documents")
    model = fit_toxicity(docs, read_table(spark, base, "labels").filter(~held_out("doc_id")))
    return toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
