"""Groups of near copies against a comparison of all pairs."""

import re
from itertools import combinations

import pytest

from pulseboard.llm import near_copies as module
from pulseboard.llm.components import components
from pulseboard.llm.near_copies import document_groups, first_of_each, near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, row string, component_id string, lang string"


def sets(text):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain(docs):
    own = [sets(t) for _, t in docs]
    group = list(range(len(docs)))
    find = lambda i: i if group[i] == i else find(group[i])
    holders = {}
    for i, s in enumerate(own):
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, j in {p for h in holders.values() for p in combinations(h, 2)}:
        both = len(own[i] & own[j])
        if 100 * both >= 75 * (len(own[i]) + len(own[j]) - both):
            group[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[find(i)] = min((x for x in (least.get(find(i)), doc_id) if x is not None), default=None)
    return sorted(((d, len(s), least[find(i)]) for i, ((d, _), s) in enumerate(zip(docs, own))), key=str)


def test_components(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, 60), (100, 101), (103, 102), (102, 101), (7, 7), (-3, 200)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {5: 5, **{i: 5 for i in range(10, 61)}, **{i: 100 for i in range(100, 104)}, -3: -3, 200: -3}


@pytest.mark.parametrize("block", [400_000, 40])
def test_odd_documents(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_SHINGLES", block)
    base = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(base[:20 + i] + [f"x{i}"] + base[21 + i:])) for i in range(30)]
    docs += [(40, None), (41, ""), (42, " \n"), (43, "Two words"), (44, "two\tWORDS"), (45, "one"), (43, "Two words"),
             (None, "two words"), (None, "nameless one"), (50, "v " * 50000), (51, "v " * 9), (52, " ".join(base))]
    df = spark.createDataFrame([(*d, "r", "c", "l") for d in docs], DOCS).checkpoint()
    got = near_copies(df).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted((tuple(r) for r in got), key=str) == plain(docs)
    kept = first_of_each(df)
    assert kept.schema == df.schema
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(
        map(str, [0, 40, 41, 42, 43, 45, None, 50]))


def test_different_texts_stay_without_distinct_ids(spark):
    texts = [(None, "first nameless text"), (None, "second nameless text"), (7, "one text"), (7, "another text"),
             (None, "a copied text"), (None, "a copied text")]
    df = spark.createDataFrame([(*d, "r", "c", "l") for d in texts], DOCS).checkpoint()
    assert sorted(r["text"] for r in first_of_each(df).collect()) == sorted({t for _, t in texts})


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_whole_table(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = document_groups(spark, sf001).drop("kept").collect()
    assert sorted((tuple(r) for r in got), key=str) == plain(docs)
