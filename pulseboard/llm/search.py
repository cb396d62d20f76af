"""Exact top-k inner products, pruned by segment means and deviations.

Cut into equal segments, two vectors have an inner product of at most the sum over segments
of ``n * (mean * mean + deviation * deviation)``.  As the squared distance is both squared
lengths less twice the inner product, this is the lower bound on distance by segment
statistics, kept in the form that also ranks vectors of unequal length.  Coarse segments are
tried first, finer ones on what is left, and exact products are computed for the survivors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import persisted, read_table, with_row

#: Segments per vector, coarse to fine.
RESOLUTIONS = (2, 8, 32)
#: Queries in a block; each pass over the candidates answers one block.
QUERY_BLOCK = 20_000
#: Queries times candidates compared at once.
TILE = 1 << 20
#: Pairs of a tile's matrix product that cost as much as one pair on its own.
PAIR_COST = 128
#: Scores are exact below this sum of absolute products, the integers that a double holds.
EXACT = 2.0 ** 53


class Statistics:
    """Scaled means and deviations of vectors at each resolution."""

    def __init__(self, vectors: np.ndarray):
        self.levels = []
        for segments in RESOLUTIONS:
            edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
            sizes = np.diff(edges)
            mean = np.add.reduceat(vectors, edges[:-1], axis=1) / sizes
            centred = vectors - np.repeat(mean, sizes, axis=1)
            deviation = np.sqrt(np.add.reduceat(centred ** 2, edges[:-1], axis=1) / sizes)
            self.levels.append(np.hstack([mean, deviation]) * np.sqrt(np.tile(sizes, 2)))


def _usable(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows whose vectors are whole and finite, and those vectors as ``floor(256 * x)``."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    starts = ends - sizes
    # Null components become NaN here.
    values = 256 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    np.floor(values, out=values)
    odd = np.flatnonzero(~np.isfinite(values))
    rows = np.flatnonzero((sizes > 0) & (np.searchsorted(odd, starts) == np.searchsorted(odd, ends)))
    return rows, [values[starts[i]:ends[i]] for i in rows]


def _by_width(rows: np.ndarray, vectors: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Only vectors of one width are compared with each other."""
    widths = np.array([len(v) for v in vectors])
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        yield rows[own], np.stack([vectors[i] for i in own])


def _longest(vectors: np.ndarray) -> float:
    """The greatest length; no sum of absolute products exceeds that of two sets multiplied."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())


class Queries:
    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids, self.vectors = rows, ids, vectors
        self.statistics = Statistics(vectors)
        self.longest = _longest(vectors)


class Best:
    """The k best candidates so far of each query: higher score first, then smaller id, then row."""

    def __init__(self, n: int, k: int):
        self.score = np.full((n, k), -np.inf)
        self.id = np.full((n, k), np.iinfo(np.int64).max)
        self.row = np.full((n, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Offer candidates; several may go to one query."""
        n, k = self.score.shape
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, k)])
        score = np.concatenate([score, self.score[touched].ravel()])
        ids = np.concatenate([ids, self.id[touched].ravel()])
        rows = np.concatenate([rows, self.row[touched].ravel()])
        order = np.lexsort((rows, ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, rank = order[rank < k], query[rank < k], rank[rank < k]
        self.score[query, rank], self.id[query, rank], self.row[query, rank] = score[order], ids[order], rows[order]


def _with_margin(least: np.ndarray) -> np.ndarray:
    """Least scores lowered by the rounding of bounds, which keeps candidates that tie with the worst of the best."""
    return least - np.abs(least) * 1e-9 - 1e-3


def _reaching(mine: np.ndarray, theirs: np.ndarray, least: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """The ``possible`` pairs of a tile whose bound is at least the query's ``least``."""
    if _many(possible):
        return possible & (mine @ theirs.T >= least[:, None])
    reached = np.zeros_like(possible)
    query, candidate = np.nonzero(possible)
    kept = np.einsum("ij,ij->i", mine[query], theirs[candidate]) >= least[query]
    reached[query[kept], candidate[kept]] = True
    return reached


def _many(possible: np.ndarray) -> bool:
    """Whether one matrix product of a whole tile costs less than its ``possible`` pairs one by one."""
    return np.count_nonzero(possible) * PAIR_COST > possible.size


def _search_tile(queries: Queries, best: Best, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Offer every vector that can be among a query's best."""
    least = best.score[:, -1]
    possible = queries.rows[:, None] != rows
    for mine, theirs in zip(queries.statistics.levels, Statistics(vectors).levels, strict=True):
        possible = _reaching(mine, theirs, _with_margin(least), possible)
    if _many(possible) and queries.longest * _longest(vectors) < EXACT:
        score = np.where(possible, queries.vectors @ vectors.T, -np.inf)
        # What is below a query's k best of this tile alone can't be among its best of all.
        k = min(best.score.shape[1], len(rows))
        possible &= score >= np.maximum(least, np.partition(score, -k, axis=1)[:, -k])[:, None]
    query, candidate = np.nonzero(possible)
    for at in range(0, len(query), TILE // 16):
        q, c = query[at:at + TILE // 16], candidate[at:at + TILE // 16]
        score = np.einsum("ij,ij->i", queries.vectors[q], vectors[c])
        good = score >= least[q]
        best.add(q[good], score[good], ids[c[good]], rows[c[good]])


FOUND = "query_row long, query_id long, vec_id long, row long, score long"


def _search(batches: Iterator[pa.RecordBatch], blocks: list[Queries], k: int) -> Iterator[pa.RecordBatch]:
    bests = [Best(len(block.ids), k) for block in blocks]
    for batch in batches:
        all_rows, all_ids = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("row", "vec_id"))
        for at, vectors in _by_width(*_usable(batch.column("embedding"))):
            for block, best in zip(blocks, bests, strict=True):
                if block.vectors.shape[1] != vectors.shape[1]:
                    continue
                size = max(TILE // len(block.ids), 1)
                for first in range(0, len(at), size):
                    own = at[first:first + size]
                    _search_tile(block, best, all_rows[own], all_ids[own], vectors[first:first + size])
    for block, best in zip(blocks, bests, strict=True):
        query, rank = np.nonzero(np.isfinite(best.score))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (block.rows[query], block.ids[query], best.id[query, rank], best.row[query, rank],
                                   best.score[query, rank].astype(np.int64))],
            ["query_row", "query_id", "vec_id", "row", "score"])


def _query_blocks(queries: DataFrame) -> Iterator[list[Queries]]:
    """Query vectors in blocks of bounded size, by width."""
    rows = queries.select("row", "vec_id", "embedding").toLocalIterator()
    while block := [r for _, r in zip(range(QUERY_BLOCK), rows, strict=False)]:
        number, ids = (np.array([r[i] for r in block], dtype=np.int64) for i in (0, 1))
        yield [Queries(number[at], ids[at], vectors) for at, vectors in
               _by_width(*_usable(pa.array([r[2] for r in block], pa.list_(pa.float64())))) if vectors.shape[1]]


def top_matches(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query row with every other row of ``vectors``.

    ``vectors`` has vec_id and embedding; components count as ``floor(256 * x)``.  Returns
    ``query_id, rank, vec_id, score``, ties to the smaller vec_id.  Vectors that are null or
    empty, hold null or non-finite components, or have no vec_id take no part; vectors of
    different widths aren't compared.  Repeated rows are rows of their own.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    rows = with_row(vectors, F.col("vec_id").cast("long").alias("vec_id"),
                    F.col("embedding").cast("array<double>").alias("embedding")).filter("vec_id IS NOT NULL")
    # Candidates go to tasks by hash, so that similar neighbours don't share one.
    spread = rows.repartition(F.xxhash64("row"))
    found = None
    for blocks in _query_blocks(rows.filter(is_query)):
        shared = vectors.sparkSession.sparkContext.broadcast(blocks)
        part = persisted(spread.mapInArrow(lambda batches, shared=shared: _search(batches, shared.value, k), FOUND))
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], FOUND)
    best = F.slice(F.sort_array(F.collect_list(F.struct(
        (-F.col("score")).alias("low"), "vec_id", "row"))), 1, k)
    return (found.groupBy("query_row", "query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "match"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "match.vec_id", (-F.col("match.low")).alias("score")))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
