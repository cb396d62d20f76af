"""How the tokens of two tokenizers lie over each other, and how often two of them meet.

Two tokens are linked where their bytes overlap.  How many documents link a pair is counted in
runs: the pairs of each run of documents are sorted, cut by their first token into buckets, and
compressed.  A merge of all runs of a bucket then adds up each pair.  All pairs of a first token
pass together, so that its most frequent partner is known at once, and the counts go back to the
runs.  A pair that all documents share costs one entry for each run.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.byte_pairs import BytePairEncoder, distinct_spans, spread
from pulseboard.llm.tables import read_table
from pulseboard.llm.text import Slice, slices
from pulseboard.session import work_path

#: Text bytes of one run.
RUN_BYTES = 4 << 20
BLANK = ord(" ")
DOCUMENT_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]


class PieceEncoder:
    """Token ids and bytes of a piece vocabulary that puts a blank before each text."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def text_of(self) -> list[bytes]:
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        return [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                for i, name in enumerate(names)]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(t) for t in self.text_of], dtype=np.int64)

    @cached_property
    def parts_at_blanks(self) -> bool:
        """Whether no piece goes on after a word into the next blank, so that words can be encoded alone."""
        return not any(b" " in t.lstrip(b" ") for t in self.text_of)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all documents, each document's bounds among them, and which keep their bytes.

        Each document that isn't empty begins with the blank that the vocabulary adds.
        """
        start = np.zeros(len(data) + 1, dtype=bool)
        if self.parts_at_blanks and len(data):
            start[1:-1] = (data[1:] == BLANK) & (data[:-1] != BLANK)
        start[offsets] = True
        starts = np.flatnonzero(start[:-1])
        which, one = distinct_spans(data, starts)
        ends = np.append(starts[1:], len(data))
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())]
        found = self.pieces.encode([w[1:].decode() for w in words], num_threads=1) if words else []
        alone = [self.pieces.piece_to_id("▁")]
        found = [ids or alone for ids in found]  # an empty text gets no blank
        every = np.fromiter(chain.from_iterable(found), dtype=np.int32)
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        same = np.ones(len(words), dtype=bool)
        if not (np.array_equal(np.add.reduceat(self.sizes[every], np.cumsum(counts) - counts) if words else counts, (ends - starts)[one])
                and b"".join(map(self.text_of.__getitem__, every.tolist())) == b"".join(words)):
            same = np.array([b"".join(map(self.text_of.__getitem__, ids)) == w for ids, w in zip(found, words)], dtype=bool)
        ids, bounds = spread(which, every, counts)
        first = np.searchsorted(starts, offsets)
        changed = np.concatenate([[0], np.cumsum(~same[which])])[first]
        return ids, bounds[first], np.diff(changed) == 0


class Alignment:
    """The tokens of a slice of documents under both tokenizers, with their links and groups."""

    def __init__(self, part: Slice, a: BytePairEncoder, b: PieceEncoder):
        full = np.diff(part.offsets) > 0
        data = np.insert(part.data, part.offsets[:-1][full], BLANK)
        offsets = part.offsets + np.concatenate([[0], np.cumsum(full)])
        self.a, a_bounds = a.encode(data, offsets)
        self.b, b_bounds, same = b.encode(data, offsets)
        if not same.all():
            self.a, a_bounds = self._only(same, self.a, a_bounds)
            self.b, b_bounds = self._only(same, self.b, b_bounds)
        sizes = np.where(same, np.diff(offsets), 0)
        total = int(sizes.sum())
        ends = np.zeros((2, total + 1), dtype=bool)
        ends[0, np.cumsum(a.sizes[self.a])] = True
        ends[1, np.cumsum(b.sizes[self.b])] = True
        self.cuts = np.flatnonzero(ends[0] | ends[1])  # each link ends where one of its tokens does
        self.a_ends, self.b_ends = ends[:, self.cuts]
        self.shared = self.a_ends & self.b_ends
        self.bounds = np.searchsorted(self.cuts, np.concatenate([[0], np.cumsum(sizes)]), side="right")
        self.n_a, self.n_b = np.diff(a_bounds), np.diff(b_bounds)
        self.n_links = np.diff(self.bounds)
        self.n_groups = np.diff(np.concatenate([[0], np.cumsum(self.shared)])[self.bounds])

    @staticmethod
    def _only(kept: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff(bounds)
        return ids[np.repeat(kept, counts)], np.concatenate([[0], np.cumsum(np.where(kept, counts, 0))])

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The two tokens of each link, in the order of the text."""
        return (self.a[np.cumsum(self.a_ends) - self.a_ends].astype(np.int64),
                self.b[np.cumsum(self.b_ends) - self.b_ends].astype(np.int64))

    def groups(self) -> Iterator[str]:
        """Each document's groups: ``a1,a2|b1;a3|b2,b3``, cut where tokens of both sides end together."""
        group = np.cumsum(self.shared) - self.shared
        n = int(self.shared.sum())
        of_a, of_b = group[self.a_ends], group[self.b_ends]
        a_counts, b_counts = np.bincount(of_a, minlength=n), np.bincount(of_b, minlength=n)
        order = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        order[np.arange(len(self.a)) + (np.cumsum(b_counts) - b_counts)[of_a]] = 4 * self.a.astype(np.int64) + self.shared[self.a_ends]
        order[np.arange(len(self.b)) + np.cumsum(a_counts)[of_b]] = 4 * self.b.astype(np.int64) + 2 + self.shared[self.b_ends]
        shown = _shown(int(order.max(initial=0) >> 2) + 1)
        bounds = np.concatenate([[0], np.cumsum(self.n_a + self.n_b)]).tolist()
        for first, last in zip(bounds, bounds[1:]):
            yield "".join(map(shown.__getitem__, order[first:last].tolist()))[:-1]


@cache
def _all_shown(n: int) -> list[str]:
    return [f"{token}{end}" for token in range(n) for end in ",|,;"]


def _shown(n: int) -> list[str]:
    """Each token id with what may follow it: at the end of its group or not, on either side."""
    return _all_shown(1 << (n - 1).bit_length())


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 1)


def _unpacked(data: bytes, kind: str, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=kind).reshape(columns, -1)


def aligned(docs: DataFrame, a: BytePairEncoder, b: PieceEncoder) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups`` for every row of ``docs`` (doc_id, text).

    ``groups`` lists the token ids of both sides as ``a1,a2|b1;a3|b2,b3``.  Null and empty texts,
    and those whose tokens don't give the text back, have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a, b))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = Alignment(part, *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.n), *(pa.array(getattr(found, c)) for c in DOCUMENT_COLUMNS[1:]),
                     pa.array(found.groups(), pa.string())], [*DOCUMENT_COLUMNS, "groups"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string")


def linked_runs(docs: DataFrame, a: BytePairEncoder, b: PieceEncoder, buckets: int) -> DataFrame:
    """One row for each run of documents: their own figures, and their linked pairs by bucket.

    ``pairs`` has a bucket's different pairs in order and how many documents hold each;
    ``places`` the documents of each pair and how often they link it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a, b))
    schema = ("documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>, "
              "buckets array<struct<bucket: int, pairs: binary>>, places binary")

    width = len(b.text_of)
    per_bucket = len(a.text_of) // buckets + 1

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), RUN_BYTES):
                found = Alignment(part, *shared.value)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups()]
                own = pa.StructArray.from_arrays(
                    [batch.column(0).slice(part.first, part.n), *(pa.array(getattr(found, c)) for c in DOCUMENT_COLUMNS[1:]),
                     pa.array(digests, pa.string())], [*DOCUMENT_COLUMNS, "groups_sha256"])
                left, right = found.links()
                document = np.repeat(np.arange(part.n), found.n_links)
                pair = (left % buckets * per_bucket + left // buckets) * width + right
                place, times = np.unique(pair * part.n + document, return_counts=True)
                pair = place // part.n
                first = np.flatnonzero(np.diff(pair, prepend=-1))
                pairs, holders = pair[first], np.diff(first, append=len(pair))
                edges = np.searchsorted(pairs, np.arange(buckets + 1) * per_bucket * width)
                lists = [{"bucket": k, "pairs": _packed(pairs[i:j], holders[i:j])}
                         for k, (i, j) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if j > i]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                     pa.array([lists], pa.list_(pa.struct([("bucket", pa.int32()), ("pairs", pa.binary())]))),
                     pa.array([_packed((place % part.n).astype(np.uint32), times.astype(np.uint32))], pa.binary())],
                    ["documents", "buckets", "places"])

    runs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(link, schema)
    return runs.select(F.monotonically_increasing_id().alias("run"), "*")


def merged_counts(bucket: pa.Table, width: int) -> pa.Table:
    """Add up the pairs of all runs of a bucket; for each run, its pairs' counts and which are their first token's highest.

    A pair is its first token's number times ``width``, plus its second token.
    """
    runs = [_unpacked(data.as_buffer(), "i8", 2) for data in bucket["pairs"]]
    firsts = [pairs // width for pairs, _ in runs]
    edges = [[*np.flatnonzero(np.diff(f, prepend=-1)).tolist(), len(f)] for f in firsts]
    answers = [np.empty(len(f), dtype=np.int64) for f in firsts]
    heap = [(int(f[0]), run, 0) for run, f in enumerate(firsts)]
    heapq.heapify(heap)
    while heap:
        token, blocks = heap[0][0], []
        while heap and heap[0][0] == token:
            _, run, k = heap[0]
            low, high = edges[run][k:k + 2]
            blocks.append((run, low, high))
            if high < len(firsts[run]):
                heapq.heapreplace(heap, (int(firsts[run][high]), run, k + 1))
            else:
                heapq.heappop(heap)
        pairs = np.concatenate([runs[run][0][low:high] for run, low, high in blocks])
        holders = np.concatenate([runs[run][1][low:high] for run, low, high in blocks])
        found, which = np.unique(pairs, return_inverse=True)
        total = np.zeros(len(found), dtype=np.int64)
        np.add.at(total, which, holders)
        answer = (total * 2 + (total == total.max()))[which]
        at = 0
        for run, low, high in blocks:
            answers[run][low:high] = answer[at:at + high - low]
            at += high - low
    return pa.table({"run": bucket["run"], "bucket": bucket["bucket"], "counts": pa.array([_packed(a) for a in answers], pa.binary())})


def _with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's links whose count is their first token's highest, and the sum of its links' counts."""
    for batch in batches:
        for documents, buckets, places, answers in zip(*(batch.column(k) for k in ("documents", "buckets", "places", "answers"))):
            own = documents.values
            best = total = np.zeros(len(own), dtype=np.int64)
            if len(buckets):
                holders = np.concatenate([_unpacked(x["pairs"].as_buffer(), "i8", 2)[1] for x in buckets])
                answer = np.concatenate([_unpacked(x["counts"].as_buffer(), "i8", 1)[0] for x in answers])
                document, times = _unpacked(places.as_buffer(), "u4", 2)
                order = np.argsort(document, kind="stable")
                edges = np.flatnonzero(np.diff(document[order], prepend=-1))
                answer, times = np.repeat(answer, holders)[order], times[order].astype(np.int64)
                best, total = best.copy(), total.copy()
                best[document[order][edges]] = np.add.reduceat(times * (answer & 1), edges)
                total[document[order][edges]] = np.add.reduceat(times * (answer >> 1), edges)
            yield pa.RecordBatch.from_arrays([*own.flatten(), pa.array(best), pa.array(total)],
                                             [*DOCUMENT_COLUMNS, "groups_sha256", "n_best", "count_sum"])


def link_counts(docs: DataFrame, a: BytePairEncoder, b: PieceEncoder, buckets: int | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its tokens, groups and links, and how common its links are.

    A pair's count is the number of rows that link it.  ``n_best`` is how many links have the
    highest count of their first token, ties included; ``count_sum`` adds up the counts of all.
    Null and empty texts, and those whose tokens don't give the text back, have no tokens:
    zeros, and an empty ``groups_sha256``.  Repeated rows count each; other columns are ignored.
    ``buckets`` (the session's shuffle partitions) only spreads the work.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_path(spark, "token_links", fresh=True)
    # A run is one large value, so the writer has to look at its memory after each.
    linked_runs(docs, a, b, buckets).write.options(**{
        "parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1, "compression": "none"}).parquet(path)
    runs = spark.read.parquet(path)
    lists, width = runs.select("run", F.inline("buckets")), len(b.text_of)
    answers = lists.groupBy("bucket").applyInArrow(lambda bucket: merged_counts(bucket, width), "run long, bucket int, counts binary")
    answers = answers.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts"))).alias("answers"))
    return runs.join(answers, "run", "left").select("documents", "buckets", "places", "answers").mapInArrow(
        _with_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")


def linked_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Per document, how a byte-level and a piece vocabulary of ``folder`` (TOKENIZER_DIR) lie over each other."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return link_counts(read_table(spark, base, "documents"), BytePairEncoder.from_merges(os.path.join(folder, "byte_bpe_50k.json")),
                       PieceEncoder(os.path.join(folder, "piece_bpe_32k.model")))
