"""Find benchmark phrases in training text through an FM-index per shard.

A shard is a run of documents, read as a sequence of word numbers.  Words that no phrase
holds can't be part of an occurrence, so they only part the sequence, and stretches shorter
than the shortest phrase are left out of the index.  That drops no occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import attach, read_table, with_row
from pulseboard.llm.text import ALPHANUMERIC, SLICE_BYTES, Words, slices

WINDOW = 10
#: Text bytes of an index shard.
SHARD_BYTES = 4 * SLICE_BYTES
#: Phrase bytes that tasks hold at once; further phrases take another pass over the documents.
PHRASE_BYTES = 4 << 20
#: Every so many sequence positions keep their suffix position.
SAMPLE_EVERY = 8
FOUND = "row long, n_words long, starts array<long>, ends array<long>, items array<long>"


class WaveletTree:
    """Ranks over a sequence of numbers: one bit vector with running counts per bit of the numbers."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(int(largest).bit_length(), 1))):
            ones = (values >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(values) - before[-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before position ``upto``."""
        low, high = np.zeros_like(upto), upto
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low, high = (np.where(one, zeros + before[x], x - before[x]) for x in (low, high))
        return high - low

    def at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each ``place`` and its rank there."""
        symbol, low = np.zeros_like(place), np.zeros_like(place)
        for bit, before, zeros in self.levels:
            one = (before[place + 1] - before[place]).astype(bool)
            symbol = symbol | one.astype(np.int64) << bit
            low, place = (np.where(one, zeros + before[x], x - before[x]) for x in (low, place))
        return symbol, place - low


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length that is compared."""
    n, width = len(values), 1
    rank = np.unique(values, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:-width or n] = rank[width:] + 1 if width < n else 0
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(n, dtype=np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank, width = new, 2 * width
        if width >= n or rank[order[-1]] == n - 1:
            return order


class FMIndex:
    """Backward search and location over ``values``; 0 ends the sequence and parts its stretches."""

    def __init__(self, values: np.ndarray):
        values = np.append(values, -1)  # the sole smallest symbol, so that suffixes differ
        order = suffix_array(values)
        last = np.maximum(values[order - 1] + 1, 0)  # symbols from 0 for the end mark
        self.tree = WaveletTree(last, last.max())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(last))])
        self.sampled = order % SAMPLE_EVERY == 0
        self.before = np.concatenate([[0], np.cumsum(self.sampled)])
        self.positions = order[self.sampled]
        self.n = len(values)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each row of ``phrases``, whose first ``lengths`` numbers count."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.n, dtype=np.int64)
        for k in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((k < lengths) & (low < high))
            symbol = phrases[live, k] + 1
            known = symbol < len(self.first) - 1
            high[live[~known]] = 0
            live, symbol = live[known], symbol[known]
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Sequence positions of suffixes, walking back to the nearest sampled one."""
        steps, places = np.zeros_like(places), places.copy()
        left = np.flatnonzero(~self.sampled[places])
        while len(left):
            symbol, rank = self.tree.at(places[left])
            places[left] = self.first[symbol] + rank
            steps[left] += 1
            left = left[~self.sampled[places[left]]]
        return self.positions[self.before[places]] + steps


class Phrases:
    """Windows of the benchmark items as word numbers from 1, each distinct window once."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.ids = [i for i, _ in items]
        hashes, windows, owners = [], [], []
        for part in slices(pa.array([t for _, t in items], pa.string())):
            words = Words(part, ALPHANUMERIC)
            hashes += [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        for i, own in enumerate(hashes):
            numbers = np.searchsorted(self.vocabulary, own) + 1
            for start in range(max(len(numbers) - WINDOW + 1, min(len(numbers), 1))):
                window = numbers[start:start + WINDOW]
                windows.append(np.pad(window, (0, WINDOW - len(window))))
                owners.append(i)
        found = np.array(windows, dtype=np.int64).reshape(-1, WINDOW)
        self.windows, which = np.unique(found, axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(axis=1)
        order = np.argsort(which, kind="stable")
        self.owners = np.array(owners, dtype=np.int64)[order]
        self.owner_bounds = np.searchsorted(which[order], np.arange(len(self.windows) + 1))
        self.shortest = int(self.lengths.min()) if len(self.lengths) else 0

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for those of no phrase."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and window of every occurrence in the documents of ``words``."""
    none = np.zeros(0, dtype=np.int64)
    if not phrases.shortest or not len(words.hashes):
        return none, none, none
    numbers = phrases.numbers(words.hashes)
    cut = np.zeros(len(numbers) + 1, dtype=bool)
    cut[words.bounds] = True
    known = numbers > 0
    starts = np.flatnonzero(known & (cut[:-1] | ~np.append(False, known[:-1])))
    ends = np.flatnonzero(known & (cut[1:] | ~np.append(known[1:], False))) + 1
    long = ends - starts >= phrases.shortest
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return none, none, none
    size = ends - starts + 1  # with a parting 0 after each stretch
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
    source = np.arange(size.sum()) + shift
    sequence = numbers[np.minimum(source, len(numbers) - 1)]
    sequence[np.cumsum(size) - 1] = 0
    index = FMIndex(sequence)
    low, high = index.search(phrases.windows, phrases.lengths)
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    places = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    first = source[index.locate(places)]
    return np.searchsorted(words.bounds, first, side="right") - 1, first, window


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans: overlapping and touching ones become one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def _search_batches(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(1).to_numpy()
        for part in slices(batch.column(0), SHARD_BYTES):
            words = Words(part, ALPHANUMERIC)
            docs, first, window = _occurrences(words, phrases)
            order = np.argsort(docs, kind="stable")
            docs, first, window = docs[order], first[order], window[order]
            bounds = np.searchsorted(docs, np.arange(part.n + 1))
            starts, ends, items = [[]] * part.n, [[]] * part.n, [[]] * part.n
            for i in np.unique(docs):
                own = slice(bounds[i], bounds[i + 1])
                begin = first[own] - words.bounds[i]
                spans = merged(begin, begin + phrases.lengths[window[own]])
                starts[i], ends[i] = spans[0].tolist(), spans[1].tolist()
                owners = {o for w in np.unique(window[own])
                          for o in phrases.owners[phrases.owner_bounds[w]:phrases.owner_bounds[w + 1]]}
                items[i] = sorted({phrases.ids[o] for o in owners} - {None})
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[part.first:part.first + part.n]), pa.array(np.diff(words.bounds)),
                 pa.array(starts, longs), pa.array(ends, longs), pa.array(items, longs)],
                ["row", "n_words", "starts", "ends", "items"])


def _blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size; at least one, which may be empty."""
    block, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append(tuple(item))
        size += len(item[1] or "")
        if size >= PHRASE_BYTES:
            yield Phrases(block)
            block, size = [], 0
    if block or not size:
        yield Phrases(block)


def benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs`` (text): ``row, n_words``, removal spans and the items found.

    ``starts`` and ``ends`` are word positions of the merged occurrences of all windows of
    ten words of ``benchmark`` (item_id, text); a shorter item is one window.  Null and
    blank texts have no words and hold nothing; null and blank items are never found; an
    item with a null id marks words but isn't listed.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    parts = None
    texts = with_row(docs, F.col("text"))
    for n, phrases in enumerate(_blocks(benchmark)):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        part = texts.mapInArrow(lambda batches, shared=shared: _search_batches(batches, shared.value), FOUND)
        parts = part if n == 0 else parts.unionAll(part)
    if not n:
        return parts
    joined = parts.groupBy("row").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list("starts")).alias("starts"),
        F.flatten(F.collect_list("ends")).alias("ends"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                r["starts"], r["ends"] = (x.tolist() for x in merged(np.array(r["starts"]), np.array(r["ends"])))
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return joined.mapInArrow(merge, FOUND)


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the words of each row's spans cut from its text; other rows stay as they are."""
    schema, place = docs.schema, docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts, ends = batch.column(place), batch.column(len(schema)), batch.column(len(schema) + 1)
            out = texts.to_pylist()
            for part in slices(texts):
                words = None
                for i in range(part.n):
                    row = part.first + i
                    if not len(starts[row].as_py() or []):
                        continue
                    words = words or Words(part, ALPHANUMERIC)
                    kept, at = [], part.offsets[i]
                    for a, b in zip(starts[row].as_py(), ends[row].as_py(), strict=True):
                        kept.append(part.data[at:words.starts[words.bounds[i] + a]])
                        at = words.ends[words.bounds[i] + b - 1]
                    out[row] = np.concatenate([*kept, part.data[at:part.offsets[i + 1]]]).tobytes().decode()
            columns = [*batch.columns[:len(schema)]]
            columns[place] = pa.array(out, texts.type)
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return attach(docs, spans.select("row", F.col("starts").alias("_starts"), F.col("ends").alias("_ends"))).mapInArrow(cut, schema)


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without any passage of ``benchmark``; its columns stay the same."""
    return without_spans(docs, benchmark_spans(docs, benchmark))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, those within a benchmark passage, and the items that it holds."""
    docs = read_table(spark, base, "documents")
    spans = benchmark_spans(docs, read_table(spark, base, "benchmark"))
    hit = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"), lambda n, s: n + s["ends"] - s["starts"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return attach(docs.select("doc_id"), spans).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
