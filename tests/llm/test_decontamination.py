"""Spans of benchmark passages against a plain search."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseboard.llm.decontamination import FMIndex, benchmark_spans, contaminated_documents, decontaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, row string, starts string, lang string, source string, n_chars long"


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain(docs, items):
    out = []
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(len(own) - 9, min(len(own), 1))):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    lengths = {len(w) for w in windows}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if ids := windows.get(tuple(own[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        found -= {None}
        ids = ",".join(sorted(map(str, found)))
        out.append((doc_id, len(own), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=60), st.lists(st.integers(1, 5), min_size=1, max_size=4))
def test_index_finds_every_place(values, phrase):
    index = FMIndex(np.array(values))
    padded = np.array([phrase + [0] * (4 - len(phrase))])
    low, high = index.search(padded, np.array([len(phrase)]))
    got = sorted(index.locate(np.arange(low[0], high[0])).tolist())
    assert got == [i for i in range(len(values)) if values[i:i + len(phrase)] == phrase]


def test_odd_documents(spark):
    passage = "Alpha beta, gamma delta; epsilon zeta eta theta iota kappa lambda mu"
    items = [(10, passage), (9, "Short Item"), (8, None), (7, " ?! "), (None, "Nameless phrase"), (9, "short item")]
    docs = [(1, None), (2, ""), (3, f"one. {passage.upper()} two"), (4, "a short\nitem and a nameless-phrase short item"),
            (4, "a short\nitem"), (5, "y" * 70000 + " " + "short x " * 90000 + passage), (None, "short"), (6, passage[:50]),
            (7, "mu short"), (8, "item é")]
    df = spark.createDataFrame([(*d, "r", "s", "l", "s", 1) for d in docs], DOCS).checkpoint()
    bench = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, row string")
    spans = benchmark_spans(df, bench).collect()
    assert sorted((r["n_words"], sum(b - a for a, b in zip(r["starts"], r["ends"])), len(r["items"])) for r in spans) == \
        sorted(x[1:4] for x in plain(docs, items))
    clean = decontaminated(df, bench)
    assert clean.schema == df.schema
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert texts[3] == "one.  two" and texts[1] is None and texts[6] == passage[:50]
    assert not any(x[2] for x in plain([(r["doc_id"], r["text"]) for r in clean.collect()], items))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", "", "", "", "", 1)], DOCS)
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["starts"] for r in benchmark_spans(docs, none).collect()] == [[]]
    assert benchmark_spans(docs.limit(0), none).count() == 0


def test_whole_table(spark, sf001):
    tables = [[tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(k, "text").collect()]
              for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))]
    got = sorted((tuple(r) for r in contaminated_documents(spark, sf001).collect()), key=str)
    assert got == plain(*tables) and any(r[5] for r in got)
