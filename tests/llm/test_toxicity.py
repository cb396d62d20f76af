"""Clauses, not words, are scored; held-out labels measure the fitted grammar."""

import numpy as np
import pyarrow as pa

from pulseboard.llm.text import ALPHANUMERIC, Words, slices
from pulseboard.llm.toxicity import Lexicon, _hashes, clause_scores, fit_toxicity, toxic_documents, toxicity


def scores(*texts):
    lexicon = Lexicon({int(h): 2.0 for h in _hashes("fool")})
    part = next(slices(pa.array(texts)))
    return clause_scores(part, Words(part, ALPHANUMERIC), lexicon)[:, 0]


def test_grammar_weighs_context():
    # Made-up clauses.
    plain, target, negated, reported, apart, clean = scores(
        "a fool", "you fool", "not a fool", "he said a fool", "he said so. a fool", "nothing here")
    assert target > plain > reported > negated > clean == 0
    assert apart == plain


def test_threats_need_a_target():
    # Made-up clauses.
    alone, aimed, far, parted, negated, reported = scores(
        "kill the process", "we will kill you", "kill the old and slow process for you", "kill. you",
        "we will not kill you", "he said we will kill you")
    assert alone == far == parted == 0
    assert aimed > reported > 0 and aimed > negated > 0


def test_odd_documents_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "word " * 100000, "x"), (2, "", "x")],
                                 "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_toxicity(docs, none)
    got = toxicity(docs, model).collect()
    assert len(got) == 4 and all(0 <= r["score"] <= 1 for r in got)
    assert toxicity(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark, sf001):
    big = sf001.replace("sf0.01", "sf0.1")
    got = toxic_documents(spark, big).toPandas()
    labels = spark.read.parquet(f"{big}/labels.parquet").toPandas()
    both = got[got.held_out].merge(labels, on="doc_id")
    hits = (both.predicted & both.toxic).sum()
    recall, precision = hits / both.toxic.sum(), hits / both.predicted.sum()
    order = np.argsort(both.score.to_numpy())
    ranks = np.empty(len(order))
    ranks[order] = np.arange(len(order))
    positive = both.toxic.to_numpy() == 1
    auc = (ranks[positive].mean() - ranks[~positive].mean()) / len(ranks) + 0.5
    print(recall, precision, auc)
    assert recall > 0.85 and precision > 0.85 and auc > 0.95
