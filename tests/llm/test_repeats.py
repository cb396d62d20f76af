"""Removed bytes against a plain scan of all 50-byte strings."""

import hashlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseboard.llm.repeats import LAST, _grams, _passages, _shared, suffix_array, unrepeated_documents, without_repeats


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=60))
def test_suffix_array(letters):
    text = [*letters, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def plain(docs):
    first, out = {}, []
    data = [(LAST if i is None else i, (t or "").encode()) for i, t in docs]
    for doc_id, text in data:
        for i in range(len(text) - 49):
            first[text[i:i + 50]] = min(first.get(text[i:i + 50], LAST), doc_id)
    for (doc_id, _), (order, text) in zip(docs, data):
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < order:
                gone[i:i + 50] = b"\1" * 50
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_odd_documents(spark):
    passage = "The same passage of well over fifty bytes, with é and ö in it. "
    docs = [(5, passage * 3), (3, "begin " + passage + "end"), (9, passage[:40]), (8, None), (7, ""), (4, "x" * 300), (6, "x" * 120 + "y" * 99),
            (3, passage), (None, passage), (None, "only here, but twice without any id, so neither of them goes away"),
            (None, "only here, but twice without any id, so neither of them goes away"), (10, passage[:55] + "z" + passage[3:]), (11, "long " * 60000)]
    df = spark.createDataFrame([(*d, "r", "p") for d in docs], "doc_id long, text string, row string, part string").checkpoint()
    got = without_repeats(df).drop("kept").collect()
    assert sorted((tuple(r) for r in got), key=str) == plain(docs)
    assert without_repeats(df.limit(0)).count() == 0


def around_phrase(n):
    """Made-up documents that share a phrase of under fifty bytes; some repeat the text around it too."""
    sides = [hashlib.sha256(str(i - (i % 10 == 1)).encode()).hexdigest() for i in range(n)]
    return [(i, side + " a phrase that many documents hold " + side[::-1]) for i, side in enumerate(sides)]


def test_frequent_phrase_is_spread_over_shards():
    docs = around_phrase(400)
    # One batch for each document, so that each is a slice of its own.
    batches = [pa.record_batch([pa.array([t]), pa.array([i]), pa.array([i])], ["text", "row", "doc_id"]) for i, t in docs]
    grams = pa.Table.from_batches(list(_grams(iter(batches), 1)))

    class Held:
        def read(self, part):
            return _shared(grams, 128)

    sent = {}
    for batch in _passages(iter(batches), Held(), 16):
        for shard, data in zip(batch["shard"].to_pylist(), batch["bytes"].to_pylist()):
            sent[shard] = sent.get(shard, 0) + len(data)
    assert max(sent.values()) < 0.2 * sum(sent.values())


def test_frequent_grams(spark):
    docs = [*around_phrase(60), (70, around_phrase(1)[0][1]), (None, around_phrase(3)[2][1][20:])]
    df = spark.createDataFrame(docs, "doc_id long, text string").checkpoint()
    got = without_repeats(df, frequent=2).drop("kept").collect()
    assert sorted((tuple(r) for r in got), key=str) == plain(docs)


def test_whole_table(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in unrepeated_documents(spark, sf001).collect()), key=str) == plain(docs)
