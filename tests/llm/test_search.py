"""Pruned search against all inner products."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pulseboard.llm.search import Best, Queries, _search_tile, _usable, nearest_vectors, top_matches


def plain(rows, is_query, k=5):
    use = [(i, v, [math.floor(256 * x) for x in e]) for i, (v, e) in enumerate(rows)
           if v is not None and e and all(x is not None and math.isfinite(x) for x in e)]
    out = []
    for i, query, a in use:
        if is_query(query):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for j, v, b in use if j != i and len(a) == len(b))
            out += [(query, rank + 1, v, -s) for rank, (s, v) in enumerate(scores[:k])]
    return sorted(out)


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=7).round(1).tolist()) for i in range(60)]
    rows += [(3, rows[3][1]), (61, None), (62, []), (63, [1.0, None] + [0.0] * 5), (64, [math.nan] * 7), (65, [math.inf] * 7),
             (None, [9.0] * 7), (66, [1.0, 2.0]), (6, [2.0, 2.0]), (67, [0.0] * 7)]
    df = spark.createDataFrame([(*r, "x", 1.0) for r in rows],
                               "vec_id long, embedding array<double>, row string, score double").checkpoint()
    got = top_matches(df, F.col("vec_id") % 3 == 0).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, lambda v: v % 3 == 0)
    assert top_matches(df.limit(0), F.lit(True)).count() == 0


def test_ties_of_large_negative_scores(spark):
    # The smallest ids come last, in batches of their own, when the best are already known.
    rows = [(i, [-64.0] * 4 if i == 50 else [64.0] * 4) for i in range(60, 0, -1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1).checkpoint()
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "10")
        got = top_matches(df, F.col("vec_id") == 50).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(tuple(r) for r in got) == plain(rows, lambda v: v == 50)


def test_usable_vectors_share_one_buffer():
    batch = pa.array([[9.0], [1.0, 2.5], None, [], [1.0, None], [math.nan, 1.0], [3.5, math.inf], [-0.001, 5.0, 6.0]], pa.list_(pa.float64()))
    rows, vectors = _usable(batch.slice(1))
    assert rows.tolist() == [0, 6] and [v.tolist() for v in vectors] == [[256, 640], [-1, 1280, 1536]]
    # Views of one array, so a batch is converted once and not vector by vector.
    assert vectors[0].base is not None and vectors[0].base is vectors[1].base
    assert len(_usable(batch.slice(0, 0))[0]) == len(_usable(batch.slice(2, 1))[0]) == 0


def test_offers_only_what_can_be_among_the_best():
    offered = []

    class Counted(Best):
        def add(self, query, score, ids, rows):
            offered.append(len(query))
            super().add(query, score, ids, rows)

    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(size=(300, 16)))
    at = np.arange(300)
    best = Counted(40, 5)
    _search_tile(Queries(at[:40], at[:40], vectors[:40]), best, at, at, vectors)
    scores = vectors[:40] @ vectors.T
    scores[at[:40], at[:40]] = -np.inf
    assert (best.score == -np.sort(-scores, axis=1)[:, :5]).all()
    # Nothing is known of the best before the first tile, so every pair reaches their least score.
    assert sum(offered) < 40 * 6


def test_scores_beyond_exact_products(spark):
    rng = np.random.default_rng(7)
    rows = [(i, (rng.integers(-5, 6, size=4) * 2.0 ** 20).tolist()) for i in range(50)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").checkpoint()
    assert sorted(tuple(r) for r in top_matches(df, F.lit(True)).collect()) == plain(rows, lambda v: True)


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(tuple(r) for r in nearest_vectors(spark, sf001).collect()) == plain(rows, lambda v: v % 50 == 0)
