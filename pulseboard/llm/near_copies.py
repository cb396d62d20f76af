"""Find near copies by MinHash with tensored bands, and confirm each link on full shingle sets.

A table key pairs one band of a first collection with one of a second, so ``BANDS ** 2``
tables need the hashes of only ``2 * BANDS`` bands.  Documents that meet under a key and
whose sketches agree are gathered into clumps, and within a clump every pair of sets is
compared exactly, by matrix products over blocks of bounded size.  Identical sets count as
one throughout, and a clump gives links that span its components, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.components import components
from pulseboard.llm.tables import attach, persisted, read_table, with_row
from pulseboard.llm.text import SPACED, Words, mix, slices
from pulseboard.operators.ordering import prefix_aggregate

WIDTH = 5
#: Least shared part of two sets, in percent of their union.
SIMILAR = 75
#: Bands in each of both collections, and hashes in a band.
BANDS, BAND_HASHES = 8, 2
HASHES = 2 * BANDS * BAND_HASHES
#: Sketch positions that must agree of HASHES for two documents to share a clump.  Two bits
#: are kept of each hash: at 75 percent 26 agree on average, and fewer than 16 once in 50,000.
LEAST_AGREEING = 16
#: Shingles of a block; a task compares two blocks.
BLOCK_SHINGLES = 400_000
SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))
SIGNED = "row long, n_shingles long, set_id long, bands array<long>, sketch long"


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set size, set hash, band hashes and two-bit sketch."""
    for batch in batches:
        rows = batch.column(1).to_numpy()
        for part in slices(batch.column(0)):
            shingles, bounds = Words(part, SPACED).shingles(WIDTH)
            owner = np.repeat(np.arange(part.n), np.diff(bounds))
            order = np.lexsort((shingles, owner))
            shingles = shingles[order]
            new = np.append(True, (np.diff(shingles) != 0) | (np.diff(owner) != 0))[:len(shingles)]
            shingles, owner = shingles[new], owner[new]
            sizes = np.bincount(owner, minlength=part.n)
            some = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[some]
            set_id = np.zeros(part.n, dtype=np.uint64)
            least = np.zeros((part.n, HASHES), dtype=np.uint64)
            if len(some):
                set_id[some] = mix(np.add.reduceat(mix(shingles), starts) + sizes[some].astype(np.uint64))
                for k, seed in enumerate(SEEDS):
                    least[some, k] = np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), starts)
            bands = np.zeros((part.n, 2 * BANDS), dtype=np.uint64)
            for k in range(BAND_HASHES):
                bands = mix(bands + least[:, k::BAND_HASHES])
            bits = (mix(least) & np.uint64(3)) << (np.arange(HASHES, dtype=np.uint64) * np.uint64(2))
            sketch = np.bitwise_or.reduce(bits, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[part.first:part.first + part.n]), pa.array(sizes), pa.array(set_id.view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(part.n + 1, dtype=np.int32) * 2 * BANDS, pa.array(bands.ravel().view(np.int64))),
                 pa.array(sketch.view(np.int64))], ["row", "n_shingles", "set_id", "bands", "sketch"])


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch positions at which ``a`` and ``b`` agree."""
    differ = a ^ b
    return HASHES - np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555))


LED = "key long, set_id long, sketch long, leader long"


def _leaders(key: np.ndarray, ids: np.ndarray, sketch: np.ndarray) -> Iterator[tuple[int, int]]:
    """Within each run of one key, follow each set by an earlier one with an agreeing sketch.

    Yields ``(follower, leader)`` positions; a set may follow several leaders, and those that
    follow none lead.
    """
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    ends = np.append(starts[1:], len(key))
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
        left = np.arange(start, end)
        while len(left) > 1:
            near = _agreeing(sketch[left[1:]], sketch[left[0]]) >= LEAST_AGREEING
            for follower in left[1:][near]:
                yield int(follower), int(left[0])
            left = left[1:][~near]


def _reduced(key, ids, sketch) -> pa.RecordBatch:
    """Leaders of each key with themselves as leader, and their followers under key 0."""
    pairs = np.array(list(_leaders(key, ids, sketch)), dtype=np.int64).reshape(-1, 2)
    leads = np.ones(len(key), dtype=bool)
    leads[pairs[:, 0]] = False
    links = np.unique(np.column_stack([ids[pairs[:, 0]], ids[pairs[:, 1]]]), axis=0)
    zeros = np.zeros(len(links), dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(x)) for x in ((key[leads], zeros), (ids[leads], links[:, 0]),
                                               (sketch[leads].view(np.int64), zeros), (ids[leads], links[:, 1]))],
        ["key", "set_id", "sketch", "leader"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The table keys of each set, thinned to leaders within a batch before they are shuffled."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            ids = part.column(0).to_numpy()
            bands = part.column(1).flatten().to_numpy().view(np.uint64).reshape(len(ids), 2, BANDS)
            table = np.arange(BANDS * BANDS, dtype=np.uint64).reshape(BANDS, BANDS)
            keys = mix(bands[:, 0, :, None] * np.uint64(3) + bands[:, 1, None, :] + mix(table)).reshape(-1).view(np.int64)
            order = np.argsort(keys, kind="stable")
            yield _reduced(keys[order], np.repeat(ids, BANDS ** 2)[order],
                           np.repeat(part.column(2).to_numpy().view(np.uint64), BANDS ** 2)[order])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets under one key; rows come sorted by key, and a run may span batches."""
    kept = None
    for batch in batches:
        table = [batch.column(i).to_numpy() for i in range(3)]
        if kept is not None:
            table = [np.concatenate(x) for x in zip(kept, table, strict=True)]
        last = np.searchsorted(table[0], table[0][-1]) if len(table[0]) else 0
        kept = _only_leaders([x[last:] for x in table])
        if last:
            yield _links([x[:last] for x in table])
        yield kept.pop()
    if kept is not None:
        yield _links(kept)


def _only_leaders(run: list[np.ndarray]) -> list:
    """Thin an unfinished run to its leaders; the links found so far come last."""
    found = _reduced(run[0], run[1], run[2].view(np.uint64))
    leads = found.column(0).to_numpy() != 0
    return [*(found.column(i).to_numpy()[leads] for i in range(3)), found.filter(pa.array(~leads)).select(["set_id", "leader"])]


def _links(run: list[np.ndarray]) -> pa.RecordBatch:
    found = _reduced(run[0], run[1], run[2].view(np.uint64))
    return found.filter(pa.array(found.column(0).to_numpy() == 0)).select(["set_id", "leader"])


def clumps(sets: DataFrame) -> DataFrame:
    """``node, component`` over ``sets`` (set_id, bands, sketch) that may be near copies."""
    keyed = persisted(sets.select("set_id", "bands", "sketch").mapInArrow(_keyed, LED))
    met = (keyed.filter("key <> 0").select("key", "set_id", "sketch").repartition("key").sortWithinPartitions("key", "set_id")
           .mapInArrow(_met, "set_id long, leader long"))
    return components(keyed.filter("key = 0").select("set_id", "leader").unionAll(met).toDF("a", "b"))


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(0)):
            shingles, bounds = Words(part, SPACED).shingles(WIDTH)
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            rest = [c.slice(part.first, part.n) for c in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(sets, pa.binary())], ["set_id", "clump", "block", "blocks", "shingles"])


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by products of 0/1 matrices over shingles that both sides hold."""
    flat_a, flat_b = np.concatenate(a), np.concatenate(b)
    shared = np.intersect1d(flat_a, flat_b)
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    rows = [np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (a, b)]
    step = max((4 << 20) // max(len(a), len(b)), 64)
    places = [np.minimum(np.searchsorted(shared, flat), max(len(shared) - 1, 0)) for flat in (flat_a, flat_b)]
    valid = [shared[p] == flat if len(shared) else np.zeros(len(flat), bool) for p, flat in zip(places, (flat_a, flat_b), strict=True)]
    for at in range(0, len(shared), step):
        sides = []
        for n, row, place, ok in zip((len(a), len(b)), rows, places, valid, strict=True):
            own = ok & (place >= at) & (place < at + step)
            matrix = np.zeros((n, min(step, len(shared) - at)), dtype=np.float32)
            matrix[row[own], place[own] - at] = 1
            sides.append(matrix)
        out += sides[0] @ sides[1].T
    return out


def _confirmed(table: pa.Table) -> pa.Table:
    """Links that span the components of two blocks of a clump, each confirmed on full sets."""
    first = table["block"].to_numpy() == table["low"].to_numpy()
    ids = table["set_id"].to_numpy()
    sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in table["shingles"]]
    sides = [x for x in (np.flatnonzero(first), np.flatnonzero(~first)) if len(x)]
    a, b = sides[0], sides[-1]
    common = _common([sets[i] for i in a], [sets[i] for i in b]).astype(np.int64)
    sizes = np.array([len(s) for s in sets])
    linked = 100 * common >= SIMILAR * (sizes[a][:, None] + sizes[b][None, :] - common)
    # Least position over links, to and fro, until nothing moves: each step follows real links.
    place = np.arange(len(ids))
    while True:
        now = place.copy()
        now[a] = np.minimum(now[a], np.where(linked, place[b][None, :], len(ids)).min(axis=1))
        now[b] = np.minimum(now[b], np.where(linked, now[a][:, None], len(ids)).min(axis=0))
        if (now == place).all():
            break
        place = now
    moved = np.flatnonzero(place != np.arange(len(ids)))
    return pa.table({"a": ids[moved], "b": ids[place[moved]]})


def near_copies(docs: DataFrame) -> DataFrame:
    """``row, doc_id, n_shingles, component_id, group`` for every row of ``docs`` (doc_id, text).

    A set holds the distinct runs of five blank-parted words, A-Z folded; fewer words make
    one run.  Rows are linked where the sets share 75 percent or more of their union, and
    ``component_id`` is the smallest doc_id reachable.  Null and blank texts have no set and
    stay alone, repeated rows are linked, and a null doc_id gives no name to its component.
    ``group`` tells components apart whatever their doc_ids, and is null without a set.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = with_row(docs, F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    signed = persisted(rows.select("text", "row").mapInArrow(_signed, SIGNED)
                       .join(rows.select("row", "doc_id"), "row"))
    # One row stands for all that share a set.
    stands = signed.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    clump = clumps(stands)
    members = stands.join(clump, stands["set_id"] == clump["node"]).select(
        "row", "set_id", "n_shingles", F.col("component").alias("clump"))
    placed = prefix_aggregate(members, F.col("n_shingles"), "sum", "upto", [F.col("set_id")], within=["clump"]).select(
        "row", "set_id", "clump", F.floor((F.col("upto") - F.col("n_shingles")) / BLOCK_SHINGLES).alias("block"))
    blocks = placed.groupBy("clump").agg(F.max("block").alias("blocks"))
    placed = persisted(placed.join(blocks, "clump"))
    full = (rows.select("row", "text").join(placed, "row").select("text", "set_id", "clump", "block", "blocks")
            .mapInArrow(_with_sets, "set_id long, clump long, block long, blocks long, shingles binary"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks"))).alias("other")
    paired = full.select("*", other).select(
        "set_id", "clump", "block", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = persisted(paired.groupBy("clump", "low", "high").applyInArrow(_confirmed, "a long, b long"))
    found = components(links)
    named = signed.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "row", "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("group"))
    least = named.filter("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(least, "group", "left").select(
        "row", "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"), "group")


def first_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest doc_id, then place."""
    found = near_copies(docs).withColumn("alone", F.when(F.col("group").isNull(), F.col("row")))
    kept = found.groupBy("group", "alone").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("kept"))
    return attach(docs, kept.select("kept.row"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the size of its set, its group of near copies, and whether it is kept."""
    found = near_copies(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
