"""Phrases and notices against a plain scan of each text."""

import random
import re

from pulseboard.llm.licenses import CONTAINMENT, NOTICES, PHRASES, licences, licensed_documents, notice_lines

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain(doc_id, text):
    own = words(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own))
              if own[i:i + len(phrase.split())] == phrase.split()]
    base = {label for _, label in places}
    best = {label: max(len(set(words(line)) & set(words(notice))) / len(set(words(notice))) for line in (text or "").split("\n"))
            for label, notice in NOTICES.items()}
    found = {label: share for label, share in best.items() if share >= 0.8}
    starts = [i for i, _ in places]
    return (doc_id, len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | set(found))), 1.0 if places else max(found.values(), default=0.0))


def test_odd_documents(spark):
    docs = [(1, None), (2, ""), (3, "--"), (4, "CC-BY cc by, CC by\nMIT\nlicense"), (5, "all\nrights reserved"),
            (6, "ALL Rights x reserved."), (7, "é the permission is hereby granted free of charge to any person with a copy of software"),
            (8, "word " * 50000 + "apache license"), (8, "Apache_License"), (None, "mit licenses"), (9, "accc by mit license")]
    df = spark.createDataFrame([(*d, "l", "s", "w") for d in docs], "doc_id long, text string, line string, score string, words string")
    got = licences(df).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted((plain(*d) for d in docs), key=str)
    assert licences(df.limit(0)).count() == 0


def test_parts_of_notices(spark):
    # Made-up lines: some words of a notice in any order and case, a Kelvin sign for a K, and long marks.
    rng = random.Random(4)
    docs = [(1, "This wor\u212A is licensed under the GNU General Public License, version 3"), (2, "MIT License mit license\tMIT--LICENSE"),
            (3, "\u0130 CC BY \u00C9"), (4, "cc\u00A0by")]
    for i in range(5, 400):
        lines = []
        for notice in rng.sample(list(NOTICES.values()), 2):
            own = [w.upper() if rng.random() < 0.3 else w for w in re.findall(r"\w+", notice)]
            lines.append(rng.choice(" -,.").join(rng.sample(own, rng.randint(len(own) * 2 // 3, len(own)))))
        docs.append((i, rng.choice("\n ").join(lines)))
    df = spark.createDataFrame(docs, "doc_id long, text string").checkpoint()
    assert sorted(tuple(r) for r in licences(df).collect()) == sorted(plain(*d) for d in docs)


def test_texts_are_split_into_words_once_for_notices(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    plan = notice_lines(docs, NOTICES, CONTAINMENT)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "parquet" not in plan


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = licensed_documents(spark, sf001).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain(*d) for d in docs)
