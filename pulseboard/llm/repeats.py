"""Remove passages of 50 bytes or more that a document with a smaller id holds too.

Suffix arrays are built per shard by induced sorting.  So that every two equal passages meet
in one shard, each 50-byte window is sent by the smallest hash among its grams, and
only windows whose gram occurs in several documents are sent at all.  Windows of a frequent
gram are sent one by one, by the hash of all their bytes, so that no shard grows with it.  Windows that repeat
within one slice of documents are settled there, and only the first is sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import read_table, with_row
from pulseboard.llm.text import Slice, mix, powers, slices
from pulseboard.session import work_path

LENGTH, GRAM = 50, 16
#: Text bytes for each shard.
SHARD_BYTES = 3 << 19
#: Row numbers that differ only in these bits are one part of the documents, of 16,384 rows at most.
PART_BITS = 14
#: Different runs around a frequent gram, at least: what fills a quarter of a shard.
FREQUENT = SHARD_BYTES // (8 * LENGTH)
_BASE = 0xA0761D6478BD642F
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
LAST = np.iinfo(np.int64).max


class Windows:
    """Runs of window starts of a slice that share their smallest gram."""

    def __init__(self, part: Slice):
        n = len(part.data)
        self.total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_CODES[part.data] * powers(_BASE, n), out=self.total[1:])
        self.scale = powers(_INVERSE, n + 1)
        self.keys = self.starts = self.counts = self.docs = np.zeros(0, dtype=np.int64)
        if n < LENGTH:
            return
        grams = self.hashes(np.arange(n - GRAM + 1), GRAM)
        low = np.uint64((1 << n.bit_length()) - 1)
        least = grams & ~low | np.arange(len(grams), dtype=np.uint64)
        reach, width = 1, LENGTH - GRAM + 1
        while reach < width:
            shift = min(reach, width - reach)
            least = np.minimum(least[:-shift], least[shift:])
            reach += shift
        place = (least & low).astype(np.int64)
        whole = np.ones(n, dtype=bool)
        for back in range(1, LENGTH):
            at = part.offsets[1:] - back
            whole[at[at >= part.offsets[:-1]]] = False
        whole = whole[:len(place)]
        begins = whole.copy()
        begins[1:] &= (place[1:] != place[:-1]) | ~whole[:-1]
        ends = whole.copy()
        ends[:-1] &= (place[1:] != place[:-1]) | ~whole[1:]
        self.starts = np.flatnonzero(begins)
        self.counts = np.flatnonzero(ends) - self.starts + 1
        self.keys = grams[place[self.starts]].view(np.int64)
        self.docs = np.searchsorted(part.offsets, self.starts, side="right") - 1

    def hashes(self, starts: np.ndarray, sizes) -> np.ndarray:
        return mix((self.total[starts + sizes] - self.total[starts]) * self.scale[starts])


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([np.ascontiguousarray(a).tobytes() for a in arrays], pa.binary())


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    if not len(shard):
        return
    order = np.argsort(shard, kind="stable")
    ordered = shard[order]
    bounds = [0, *(np.flatnonzero(ordered[1:] != ordered[:-1]) + 1).tolist(), len(order)]
    for first, last in zip(bounds, bounds[1:], strict=False):
        yield int(ordered[first]), order[first:last]


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut where another part of the documents begins."""
    for batch in batches:
        part = batch.column(1).to_numpy() >> PART_BITS
        bounds = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        for first, last in zip(bounds, bounds[1:], strict=False):
            yield batch.slice(first, last - first)


def _grams(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """The grams of each slice by shard, once for each different run; those of several documents stand twice at least."""
    for batch in _by_part(batches):
        part_of = batch.column(1).to_numpy() >> PART_BITS
        for part in slices(batch.column(0)):
            found = Windows(part)
            if not len(found.keys):
                continue
            content = found.hashes(found.starts, found.counts + LENGTH - 1)
            order = np.lexsort((content, found.keys))
            keys, docs, content = found.keys[order], found.docs[order], content[order]
            new = np.append(True, keys[1:] != keys[:-1])
            other = np.append(True, content[1:] != content[:-1]) | new
            first = np.flatnonzero(new)
            copied = (np.add.reduceat(other, first) == 1) & (np.maximum.reduceat(docs, first) > docs[first])
            keys = np.concatenate([keys[other], keys[first[copied]]])
            split = list(_by_shard(keys.view(np.uint64) % np.uint64(shards)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in split], pa.int64()), pa.array([part_of[part.first]] * len(split), pa.int64()),
                 _binary([keys[i] for _, i in split])], ["shard", "part", "keys"])


def _shared(table: pa.Table, frequent: int) -> pa.Table:
    """Of each slice's grams in a shard, those that other documents hold too, and the frequent ones."""
    own = [np.frombuffer(k.as_py(), dtype=np.int64) for k in table["keys"]]
    keys, counts = np.unique(np.concatenate(own), return_counts=True)
    counts = [counts[np.searchsorted(keys, o)] for o in own]
    return pa.table({"part": table["part"]} | {
        name: _binary([np.unique(o[n >= least]) for o, n in zip(own, counts, strict=True)])
        for name, least in (("keys", 2), ("often", frequent))})


class PartFiles:
    """A table laid out so that the task which reads a part of the documents finds its rows."""

    def __init__(self, rows: DataFrame, name: str):
        self.path = work_path(rows.sparkSession, name, fresh=True)
        rows.repartition("part").write.partitionBy("part").parquet(self.path)

    def read(self, part: int) -> pa.Table | None:
        path = self.path if "://" in self.path or self.path.startswith("file:") else f"file://{self.path}"
        filesystem, root = pa.fs.FileSystem.from_uri(path)
        folder = f"{root}/part={part}"
        if filesystem.get_file_info(folder).type == pa.fs.FileType.NotFound:
            return None
        return pa.dataset.dataset(folder, filesystem=filesystem, format="parquet").to_table()


SENT = "shard long, docs binary, rows binary, starts binary, counts binary, keys binary, bytes binary"


def _passages(batches: Iterator[pa.RecordBatch], grams: PartFiles, shards: int) -> Iterator[pa.RecordBatch]:
    """Shared windows with their bytes by shard; the spans settled within a slice are a shard below 0."""
    keys = often = at = None
    for batch in _by_part(batches):
        rows = batch.column(1).to_numpy()
        ids = batch.column(2).fill_null(LAST).to_numpy()
        for part in slices(batch.column(0)):
            if at != rows[part.first] >> PART_BITS:
                at = rows[part.first] >> PART_BITS
                table = grams.read(at)
                keys, often = (np.unique(np.concatenate([np.zeros(0, np.int64), *(
                    np.frombuffer(k.as_py(), dtype=np.int64) for k in (table[name] if table else []))])) for name in ("keys", "often"))
            found = Windows(part)
            if not len(keys) or not len(found.keys):
                continue
            use = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, found.keys), len(keys) - 1)] == found.keys)
            if not len(use):
                continue
            starts, counts, docs, key = (x[use] for x in (found.starts, found.counts, found.docs, found.keys))
            single = np.isin(key, often)
            if single.any():
                times = np.where(single, counts, 1)
                run = np.repeat(np.arange(len(times)), times)
                starts = starts[run] + np.arange(len(run)) - (np.cumsum(times) - times)[run]
                counts, docs = np.where(single, 1, counts)[run], docs[run]
                key = key[run]
                key[single[run]] = found.hashes(starts[single[run]], LENGTH).view(np.int64)
            size = counts + LENGTH - 1
            doc_ids = ids[part.first + docs]
            same = found.hashes(starts, size)
            settled = _later_copies(same, doc_ids)
            in_doc = starts - part.offsets[docs]
            row = rows[part.first + docs]
            sent = [(-1 - int(rows[part.first]), *_joined(row[settled], in_doc[settled], size[settled]), None)] \
                if settled.any() else []
            rest = np.flatnonzero(~settled)
            for shard, i in _by_shard((key[rest].view(np.uint64) % np.uint64(shards)).astype(np.int64)):
                i = rest[i]
                ends = np.cumsum(size[i])
                text = part.data[np.arange(ends[-1]) + np.repeat(starts[i] - ends + size[i], size[i])]
                sent.append((shard, row[i], in_doc[i], counts[i], (doc_ids[i], key[i], text)))
            none = np.zeros(0, np.int64)
            docs, keys_sent, texts = zip(*(x[4] or (none, none, none) for x in sent), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in sent], pa.int64()), _binary(docs), *(_binary([x[i] for x in sent]) for i in (1, 2, 3)),
                 _binary(keys_sent), _binary(texts)], ["shard", "docs", "rows", "starts", "counts", "keys", "bytes"])


def _joined(rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of text order as ``rows, starts, window counts``, those that touch joined."""
    ends = starts + sizes
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])))
    last = np.append(first[1:], len(rows)) - 1
    return rows[first], starts[first], ends[last] - starts[first] - LENGTH + 1


def _later_copies(same: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which of the runs with equal hashes ``same`` stand in a document after the first that has them."""
    order = np.lexsort((docs, same))
    new = np.append(True, same[order][1:] != same[order][:-1])
    least = np.empty(len(order), dtype=np.int64)
    least[order] = docs[order][np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    return docs > least


def _in_several(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which of ``values`` also stand in another document."""
    order = np.lexsort((docs, values))
    values, docs = values[order], docs[order]
    new = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(order)])
    n = np.diff(np.append(new, len(order)))
    out = np.zeros(len(order), dtype=bool)
    out[order] = np.repeat(docs[new] != docs[new + n - 1], n)
    return out


def _may_repeat(data: np.ndarray, size: np.ndarray, keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which runs share more than their gram with another document.

    A window has 17 bytes or more before or after its gram, so one of these must be shared too.
    A run that holds its gram twice, or was sent for itself, always may.
    """
    begins = np.cumsum(size) - size
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * powers(_BASE, len(data)))])
    scale = powers(_INVERSE, len(data) + 1)
    hashes = lambda starts, n: mix((total[starts + n] - total[starts]) * scale[starts]).view(np.int64)
    run = np.repeat(np.arange(len(size)), size)[:len(data) - GRAM + 1]
    place = np.flatnonzero(hashes(np.arange(len(run)), GRAM) == keys[run])
    place = place[place + GRAM <= (begins + size)[run[place]]]
    run = run[place]
    keep = np.bincount(run, minlength=len(size)) != 1
    once = ~keep[run]
    place, run = place[once], run[once]
    side = (LENGTH - GRAM) // 2
    for start, fits in ((place - side, place - side >= begins[run]), (place, place + GRAM + side <= (begins + size)[run])):
        keep[run[fits][_in_several(hashes(start[fits], GRAM + side), docs[run[fits]])]] = True
    return keep


def _ranked(names: np.ndarray) -> np.ndarray:
    """Order of all suffixes of a short string over many names, ranking twice the length each time."""
    rank, width, n = names, 1, len(names)
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:max(n - width, 0)] = rank[width:] + 1
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(n, dtype=np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank, width = new, width * 2
        if width >= n or rank[order[-1]] == n - 1:
            return order


def _induce(text: np.ndarray, smaller: np.ndarray, placed: np.ndarray) -> np.ndarray:
    """Order all suffixes from the given order of the leftmost smaller ones, one letter at a time."""
    letters = int(text.max()) + 1
    first = [[] for _ in range(letters)]
    for letter, i in _by_shard(text[placed]):
        first[letter] = placed[i]

    def spread(start: list, wanted: bool, order: range) -> list[np.ndarray]:
        """Put each suffix's left neighbour, if of the wanted type, into its letter's bucket."""
        buckets = [[] for _ in range(letters)]

        def left_of(source: np.ndarray, letter: int) -> np.ndarray:
            """Deal out the left neighbours; those of the same letter are returned."""
            left = source[source > 0] - 1
            left = left[smaller[left] == wanted]
            here = left[:0]
            for other, i in _by_shard(text[left]):
                if other == letter:
                    here = left[i]
                else:
                    buckets[other].append(left[i])
            return here

        for letter in order:
            # Nothing but the letter itself adds to its bucket from here on.
            wave = np.concatenate([np.zeros(0, np.int64), *buckets[letter]])
            buckets[letter] = [wave]
            while len(wave):
                wave = left_of(wave, letter)
                buckets[letter].append(wave)
            if len(start[letter]):
                left_of(start[letter], letter)
        return [np.concatenate([np.zeros(0, np.int64), *b]) for b in buckets]

    larger = spread(first, False, range(letters))
    # From the right, buckets fill backwards; reversed runs keep the same code.
    back = spread([b[::-1] for b in larger], True, range(letters - 1, -1, -1))
    return np.concatenate([[len(text) - 1], *(x for a, b in zip(larger, back, strict=True) for x in (a, b[::-1]))])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in order; its last letter must be a sole 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, dtype=np.int64)
    # A suffix is smaller than its right neighbour by the next letter that differs.
    differ = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    at = differ[np.searchsorted(differ, np.arange(n - 1))]
    smaller = np.append(text[at] < text[np.minimum(at + 1, n - 1)], True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    # Sort the substrings between leftmost smaller positions, name equal ones alike, then
    # order their suffixes by names.
    order = _induce(text, smaller, leftmost)
    if len(leftmost) > 1:
        is_left = np.zeros(n, dtype=bool)
        is_left[leftmost] = True
        sorted_left = order[is_left[order]]
        ends = np.append(leftmost[1:] + 1, n)[np.searchsorted(leftmost, sorted_left)]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n))])
        content = (total[ends] - total[sorted_left]) * powers(_INVERSE, n + 1)[sorted_left] + (ends - sorted_left).astype(np.uint64)
        names = np.empty(len(leftmost), dtype=np.int64)
        names[np.searchsorted(leftmost, sorted_left)] = np.concatenate([[0], np.cumsum(content[1:] != content[:-1])])
        order = _induce(text, smaller, leftmost[_ranked(names)])
    return order


def _repeated(table: pa.Table) -> pa.Table:
    """Windows of a shard whose 50 bytes begin in a document with a smaller id."""
    docs, rows, starts, counts, keys = (np.concatenate([np.frombuffer(x.as_py(), dtype=np.int64) for x in table[name]])
                                        for name in ("docs", "rows", "starts", "counts", "keys"))
    if table["shard"][0].as_py() < 0:
        return pa.table({"row": rows, "start": starts, "end": starts + counts + LENGTH - 1})
    data = np.concatenate([np.frombuffer(x.as_py(), dtype=np.uint8) for x in table["bytes"]])
    # Runs that other slices hold byte for byte need no sorting; of those of one document, one does.
    size = counts + LENGTH - 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * powers(_BASE, len(data)))])
    ends = np.cumsum(size)
    same = mix((total[ends] - total[ends - size]) * powers(_INVERSE, len(data) + 1)[ends - size])
    settled = _later_copies(same, docs)
    whole = [rows[settled], starts[settled], starts[settled] + size[settled]]
    # Equal windows have equal smallest grams, so a gram left in one document has no partner.
    rest = np.flatnonzero(~settled)
    several = np.zeros(len(docs), dtype=bool)
    several[rest] = _in_several(keys[rest], docs[rest])
    data = data[np.repeat(several, size)]
    docs, rows, starts, counts, size, keys = (x[several] for x in (docs, rows, starts, counts, size, keys))
    if len(docs):
        several = _may_repeat(data, size, keys, docs)
        data = data[np.repeat(several, size)]
        docs, rows, starts, counts, size = (x[several] for x in (docs, rows, starts, counts, size))
    if not len(docs):
        return pa.table(dict(zip(("row", "start", "end"), whole, strict=True)))
    owner = np.repeat(np.arange(len(size)), size + 1)
    text = np.ones(len(data) + len(size) + 1, dtype=np.uint16)  # 1 parts passages, 0 ends the text
    ends = np.cumsum(size + 1) - 1
    inside = np.ones(len(owner), dtype=bool)
    inside[ends] = False
    text[:-1][inside] = data.astype(np.uint16) + 2
    text[-1] = 0
    order = suffix_array(text)
    offset = np.arange(len(owner)) - (ends - size)[owner]
    window = np.append(offset < counts[owner], False)
    order = order[window[order]]
    # Permuted common prefixes: each window against the one before it in order, at the one
    # length that matters.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(text.astype(np.uint64)) * powers(_BASE, len(text)))])
    content = (total[order + LENGTH] - total[order]) * powers(_INVERSE, len(text))[order]
    new = np.flatnonzero(np.append(True, content[1:] != content[:-1]))
    least = np.minimum.reduceat(docs[owner[order]], new)
    gone = np.sort(order[docs[owner[order]] > np.repeat(least, np.diff(np.append(new, len(order))))])
    begins = np.append(True, (np.diff(gone) != 1) | (np.diff(owner[gone]) != 0))[:len(gone)]
    finish = gone[np.append(begins[1:], True)[:len(gone)]]
    begin = gone[begins]
    at = starts[owner[begin]] + offset[begin]
    found = [rows[owner[begin]], at, at + finish - begin + LENGTH]
    return pa.table({name: np.concatenate(x) for name, *x in zip(("row", "start", "end"), whole, found, strict=True)})


def _cut(batches: Iterator[pa.RecordBatch], spans: PartFiles) -> Iterator[pa.RecordBatch]:
    """Each document's size, removed bytes and spans, and what is left of it."""
    at = rows = starts = ends = None
    for batch in _by_part(batches):
        numbers = batch.column(1).to_numpy()
        for part in slices(batch.column(0)):
            own = numbers[part.first:part.first + part.n]
            if at != own[0] >> PART_BITS:
                at = own[0] >> PART_BITS
                table = spans.read(at)
                rows, starts, ends = (table[c].to_numpy() if table else np.zeros(0, np.int64) for c in ("row", "start", "end"))
                order = np.argsort(rows, kind="stable")
                rows, starts, ends = rows[order], starts[order], ends[order]
            bounds = np.searchsorted(rows, [own, own + 1])
            # Bytes within a span: more spans have begun than ended.
            change = np.zeros(len(part.data) + 1, dtype=np.int64)
            for i in np.flatnonzero(bounds[1] > bounds[0]):
                mine = slice(bounds[0][i], bounds[1][i])
                np.add.at(change, part.offsets[i] + starts[mine], 1)
                np.add.at(change, part.offsets[i] + ends[mine], -1)
            gone = np.cumsum(change)[:-1] > 0
            first = gone & np.append(True, ~gone[:-1])[:len(gone)]
            edges = part.offsets[:-1][part.offsets[:-1] < len(gone)]
            first[edges] = gone[edges]
            removed, spans_begun = (np.concatenate([[0], np.cumsum(x)])[part.offsets] for x in (gone, first))
            left = [part.data[a:b][~gone[a:b]] for a, b in zip(part.offsets, part.offsets[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).slice(part.first, part.n), pa.array(np.diff(part.offsets)), pa.array(np.diff(removed)),
                 pa.array(np.diff(spans_begun)), pa.array([hashlib.sha256(x).hexdigest() for x in left]), _binary(left)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs`` (doc_id, text).

    Each byte covered by a 50-byte string that also starts in a document with a smaller
    doc_id is removed; ``kept`` is the rest.  Null and empty texts have no bytes.  Rows that
    repeat a doc_id don't count against each other, and a null doc_id comes after all
    others.  Other columns are ignored, and an empty table gives an empty result.
    """
    rows = with_row(docs, F.col("text"), F.col("doc_id").cast("long").alias("doc_id")).select("text", "row", "doc_id")
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    grams = PartFiles(rows.mapInArrow(lambda b: _grams(b, shards), "shard long, part long, keys binary").groupBy("shard")
                      .applyInArrow(lambda t: _shared(t, frequent), "part long, keys binary, often binary").filter("octet_length(keys) > 0"), "shared_grams")
    found = rows.mapInArrow(lambda b: _passages(b, grams, shards), SENT).groupBy("shard").applyInArrow(
        _repeated, "row long, start long, end long")
    spans = PartFiles(found.withColumn("part", F.shiftright("row", PART_BITS)), "repeats")
    return rows.mapInArrow(lambda b: _cut(b, spans), "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                                     "kept_sha256 string, kept binary")


def unrepeated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its bytes, those removed as repeats, and a digest of the rest."""
    return without_repeats(read_table(spark, base, "documents")).drop("kept")
