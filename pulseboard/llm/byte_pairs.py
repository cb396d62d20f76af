"""Byte-level BPE encoding and decoding with a public vocabulary.

A text is split into matches of the vocabulary's pattern.  Equal matches of a slice of
documents are encoded once: they are put into matrices of rows about as long, and in each
round every row merges its leftmost pair of the lowest rank and closes up.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import read_table
from pulseboard.llm.text import mix, powers, slices

#: Text bytes encoded at once; a task holds little more than this and its longest document.
SLICE_BYTES = 4 << 20
#: Matches over this many bytes are merged by a heap; a matrix takes their length squared.
LONGEST_ROW = 512
OTHER, LETTER, NUMBER, BLANK = range(4)
_NONE = np.iinfo(np.int32).max
_BASE = 0xB5026F5AA96619E9
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def character_classes() -> np.ndarray:
    """For each code point, whether it is a letter, a number, a blank, or something else."""
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, points):
            table[ord(found[0][0]):ord(found[0][-1]) + 1] = kind
    table[0xD800:0xE000] = OTHER
    return table


def distinct_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal spans of ``data`` alike, and say where the first of each number is.

    Each span runs from one of ``starts`` to the next; together they cover ``data``.
    """
    sizes = np.diff(starts, append=len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=total[1:])
    which, found = pd.factorize((total[starts + sizes] - total[starts]) * powers(_INVERSE, len(data) + 1)[starts])
    one = np.zeros(len(found), dtype=np.int64)
    one[which[::-1]] = np.arange(len(starts))[::-1]
    like = one[which]
    if not (np.array_equal(sizes, sizes[like])
            and np.array_equal(data, data[np.arange(len(data)) + np.repeat(starts[like] - starts, sizes)])):
        return np.arange(len(starts)), np.arange(len(starts))  # different spans share a hash
    return which, one


def spread(which: np.ndarray, values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of group ``which[i]`` for each i in a row, and their bounds; ``counts`` has the groups' sizes."""
    begins = np.cumsum(counts) - counts
    n = counts[which]
    bounds = np.concatenate([[0], np.cumsum(n)])
    return values[np.arange(bounds[-1]) + np.repeat(begins[which] - bounds[:-1], n)], bounds


class PairTable:
    """Pairs of token ids, with the rank and the id of what they merge into, in a hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        self.shift = np.uint64(64 - max(int(len(left) * 4).bit_length(), 4))
        keys = self._key(left, right)
        order = np.argsort(self._slot(keys), kind="stable")
        keys, slots = keys[order], self._slot(keys[order])
        steps = np.arange(len(keys))
        places = steps + np.maximum.accumulate(slots - steps) if len(keys) else steps
        self.reach = int((places - slots).max(initial=0)) + 1
        size = (1 << 64 - int(self.shift)) + self.reach + len(keys)
        self.keys = np.full(size, -1, dtype=np.int64)
        self.rank = np.full(size, _NONE, dtype=np.int32)
        self.merged = np.zeros(size, dtype=np.int32)
        self.keys[places], self.rank[places], self.merged[places] = keys, rank[order], merged[order]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; the highest number stands for no such pair."""
        keys = self._key(left, right)
        place = self._slot(keys)
        found = self.keys[place]
        open_ = np.nonzero((found != keys) & (found != -1))
        for _ in range(self.reach):
            if not len(open_[0]):
                break
            place[open_] += 1
            found = self.keys[place[open_]]
            more = (found != keys[open_]) & (found != -1)
            open_ = tuple(axis[more] for axis in open_)
        same = self.keys[place] == keys
        return np.where(same, self.rank[place], _NONE), self.merged[place]


class BytePairEncoder:
    """Token ids of texts, and texts of token ids."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]] | None = None):
        """``tokens`` gives each token's id.

        ``merges`` lists the pairs that may merge, first ones first.  Without it any two tokens
        merge that make a third, in the order of its id, and a match that is itself a token
        stays whole.
        """
        self.tokens = tokens
        if merges is None:
            pairs = [(token[:k], token[k:], rank) for token, rank in tokens.items() for k in range(1, len(token))
                     if token[:k] in tokens and token[k:] in tokens]
        else:
            pairs = [(left, right, rank) for rank, (left, right) in enumerate(merges)]
        self.pairs = PairTable(*(np.array(column, dtype=np.int32) for column in (
            [tokens[a] for a, _, _ in pairs], [tokens[b] for _, b, _ in pairs], [rank for *_, rank in pairs],
            [tokens[a + b] for a, b, _ in pairs])))
        self.of_byte = np.array([tokens[bytes([b])] for b in range(256)], dtype=np.int32)
        self.classes = character_classes()
        self.text_of = [b""] * (max(tokens.values()) + 1)
        for token, number in tokens.items():
            self.text_of[number] = token
        self.sizes = np.array([len(t) for t in self.text_of], dtype=np.int64)
        self.whole: dict[bytes, int] = {}
        if merges is None:
            joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)
            ends = np.cumsum([len(t) for t in tokens])
            counts = self._merge_all(joined, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)[1]
            self.whole = {t: i for (t, i), n in zip(tokens.items(), counts) if n > 1}

    @classmethod
    def from_ranks(cls, path: str) -> BytePairEncoder:
        """A vocabulary file of lines that hold a token in base64 and its rank."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    @classmethod
    def from_merges(cls, path: str) -> BytePairEncoder:
        """A JSON vocabulary with ``model.vocab`` and ``model.merges``, one character for each byte."""
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that stand for themselves
        byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        raw = lambda token: bytes(map(byte_of.__getitem__, token))
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = {a + b for a, b in merges}
        return cls({raw(t): i for t, i in model["vocab"].items() if len(t) == 1 or t in made},
                   [(raw(a), raw(b)) for a, b in merges])

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where each match of the pattern starts, in documents of UTF-8 ``data`` cut at ``offsets``.

        The pattern: 's 't 're 've 'm 'll 'd; runs of letters, of numbers, or of other characters,
        each with one space before it; else blanks, of which the last before a word stands alone.
        """
        if not len(data):
            return np.zeros(0, dtype=np.int64)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        at = np.flatnonzero(data & 0xC0 != 0x80)
        n = len(points)
        first = np.zeros(n + 3, dtype=bool)
        first[np.searchsorted(at, offsets)] = True
        first[n:] = True
        kind = self.classes[points]
        start = first.copy()
        start[1:n] |= kind[1:] != kind[:-1]
        word = np.flatnonzero(start[:n] & (kind != BLANK) & ~first[:n])
        word = word[kind[word - 1] == BLANK]
        start[word - 1] = True
        start[word[points[word - 1] == 0x20]] = False
        quote = np.flatnonzero((points == ord("'")) & start[:n])
        quote = quote[~first[quote + 1]]
        after = points[quote + 1]
        then = np.where(first[quote + 2], 0, points[np.minimum(quote + 2, n - 1)])
        short = np.isin(after, [ord(c) for c in "stmd"])
        long = (then == ord("e")) & np.isin(after, [ord("r"), ord("v")]) | (then == ord("l")) & (after == ord("l"))
        start[quote[short | long] + 1] = False
        start[quote[short] + 2] = True
        start[quote[long] + 3] = True
        return at[start[:n]]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents in a row, and each document's bounds among them."""
        starts = self.matches(data, offsets)
        ends = np.append(starts[1:], len(data))
        which, one = distinct_spans(data, starts)
        ids, bounds = spread(which, *self._merge_all(data, starts[one], ends[one]))
        return ids, bounds[np.searchsorted(starts, offsets)]

    def _merge_all(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each span in a row, and how many each has."""
        sizes = ends - starts
        bucket = np.where(sizes > LONGEST_ROW, 64, np.ceil(np.log2(np.maximum(sizes, 1))).astype(int))
        merged = []
        counts = np.zeros(len(sizes), dtype=np.int64)
        for b in np.unique(bucket):
            here = np.flatnonzero(bucket == b)
            if b == 64:
                done = ((here[[i]], np.array([self._merge_long(self.of_byte[data[starts[r]:ends[r]]].tolist())], dtype=np.int32))
                        for i, r in enumerate(here))
            else:
                places = starts[here, None] + np.arange(1 << b)
                inside = places < ends[here, None]
                done = self._merge_rows(here, np.where(inside, self.of_byte[data[np.minimum(places, len(data) - 1)]], -1))
            for row, ids in done:
                used = ids >= 0
                counts[row] = used.sum(axis=1)
                merged.append((row, ids[used]))
        begins = np.cumsum(counts) - counts
        ids = np.empty(counts.sum(), dtype=np.int32)
        for row, tokens in merged:
            n = counts[row]
            ids[np.arange(len(tokens)) + np.repeat(begins[row] - np.cumsum(n) + n, n)] = tokens
        if self.whole:
            for i in np.flatnonzero(counts > 1):
                token = self.whole.get(data[starts[i]:ends[i]].tobytes())
                if token is not None:
                    at = int(counts[:i].sum())
                    ids = np.concatenate([ids[:at], [token], ids[at + counts[i]:]]).astype(np.int32)
                    counts[i] = 1
        return ids, counts

    def _merge_rows(self, row: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of ``ids`` (-1 after their end), once nothing in them merges any more."""
        rank, merged = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1:
            at = rank.argmin(axis=1)
            each = np.arange(len(row))
            go = rank[each, at] != _NONE
            if not go.all():
                yield row[~go], ids[~go]
                row, ids, rank, merged, at = row[go], ids[go], rank[go], merged[go], at[go]
                each = each[:len(row)]
            if not len(row):
                return
            n, width = ids.shape
            ids[each, at] = merged[each, at]
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(n, width - 1)
            keep = np.arange(width - 1) != at[:, None]
            rank, merged = rank[keep].reshape(n, width - 2), merged[keep].reshape(n, width - 2)
            for left in (at - 1, at):
                fits = np.flatnonzero((left >= 0) & (left < width - 2))
                place = fits, left[fits]
                rank[place], merged[place] = self.pairs.find(ids[place], ids[fits, left[fits] + 1])
        yield row, ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long match, whose pairs wait in a heap by rank and place."""
        n = len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        every = np.array(ids, dtype=np.int32)
        rank, merged = self.pairs.find(every[:-1], every[1:])
        heap = [(int(rank[i]), int(i), ids[i], ids[i + 1], int(merged[i])) for i in np.flatnonzero(rank != _NONE)]
        heapq.heapify(heap)
        known: dict[tuple[int, int], tuple[int, int]] = {}
        while heap:
            _, i, left, right, into = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j] = into, -1
            after[i] = j = after[j]
            if j < n:
                before[j] = i
            for a, b in ((before[i], i), (i, j)):
                if a >= 0 and b < n:
                    pair = ids[a], ids[b]
                    if pair not in known:
                        r, m = self.pairs.find(np.array([pair[0]]), np.array([pair[1]]))
                        known[pair] = int(r[0]), int(m[0])
                    if known[pair][0] != _NONE:
                        heapq.heappush(heap, (known[pair][0], a, *pair, known[pair][1]))
        return [i for i in ids if i >= 0]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.text_of.__getitem__, ids.tolist()))


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values`` between two ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def encoded(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs`` (doc_id, text), other columns ignored.

    The ids are little-endian unsigned 32-bit numbers, as training loaders map them into
    memory.  Null and empty texts have none.  Texts that look like special tokens are plain
    text.  Repeated rows are encoded alike, and a null id stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), SLICE_BYTES):
                ids, bounds = shared.value.encode(part.data, part.offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.n), binary_column(ids.astype("<u4"), bounds)],
                                                 ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, token_ids binary")


def decoded(tokens: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """The rows of ``tokens`` (doc_id, token_ids) with their ``text`` in UTF-8 bytes appended."""
    shared = tokens.sparkSession.sparkContext.broadcast(encoder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = [shared.value.decode(np.frombuffer(ids.as_buffer(), dtype="<u4")) if ids.is_valid else None for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "token_ids", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids binary, text binary")


def tokenized_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of their ids and of the text they give back.

    ``folder`` holds the vocabulary; by default the one that TOKENIZER_DIR names.
    """
    encoder = BytePairEncoder.from_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = decoded(encoded(read_table(spark, base, "documents"), encoder), encoder)
    return both.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
