"""Every source gets its words, and no document is repeated more often than allowed."""

import pytest
from pyspark.sql import functions as F

from pulseboard.llm.mixing import mix_sources, mixed_documents, source_targets, training_mix

SCHEMA = "doc_id long, source string, text string, size string, row string"


def rows(mix):
    taken = mix.schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return [r.asDict() for r in mix.documents.join(taken, "row", "left").collect()]


def test_targets_reshare_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 290), (None, 200)], "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes, (5, 2, 1), 3).collect()}
    # a stops at 30; b, c and null share 970 by 2, 1, 5, and null stops at 600.
    assert got == pytest.approx({"a": 30, None: 600, "b": 370 * 2 / 3, "c": 370 / 3})


def test_odd_documents(spark):
    docs = [(1, "a", "one two three"), (1, "a", "one two three"), (2, "a", None), (3, None, "x " * 5000), (4, "b", ""),
            (None, "c", "w w v" * 40), (5, "é", "y\n" * 700)]
    df = spark.createDataFrame([(*d, "clash", "clash") for d in docs], SCHEMA).checkpoint()
    got = rows(mix_sources(df, block_words=1))
    assert len(got) == len(docs)
    assert all((r["taken"] or 0) <= 3 * r["size"] for r in got)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert sum(r["taken"] or 0 for r in own) == pytest.approx(own[0]["target"], abs=4)


def test_empty_table(spark):
    mix = mix_sources(spark.createDataFrame([], SCHEMA))
    assert mix.documents.count() == mix.schedule.count() == 0


def test_whole_table_meets_targets_and_repeats(spark, sf001):
    got = mixed_documents(spark, sf001).toPandas()
    assert (got.taken <= 3 * got["size"]).all()
    by = got.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (by.taken / by.target - 1).abs().max() < 0.01
    again = mixed_documents(spark, sf001).toPandas()
    assert got.sort_values("doc_id").values.tolist() == again.sort_values("doc_id").values.tolist()


def test_written_mix_holds_the_target_words(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("*", F.lit("x").alias("words_taken"))
    got = training_mix(docs).select(*docs.columns, "first_slot").toPandas()
    texts = docs.toPandas().set_index("doc_id").text
    words = got.text.str.count(r"[^\x20\x09-\x0D]+")
    assert (words == got.words_taken).all()
    assert all(texts[i].startswith(t) for i, t in zip(got.doc_id, got.text))
    targets = {r["source"]: r["target"] for r in mix_sources(docs).documents.select("source", "target").distinct().collect()}
    for source, taken in words.groupby(got.source.fillna("none")).sum().items():
        assert taken == pytest.approx(targets[None if source == "none" else source], rel=0.01)


def test_written_mix_of_odd_rows(spark):
    docs = [(1, "a", " one two  three "), (1, "a", " one two  three "), (2, "a", None), (3, None, "x " * 500), (4, "b", "")]
    df = spark.createDataFrame([(*d, "clash", "clash") for d in docs], SCHEMA.replace("row ", "first_slot ")).checkpoint()
    got = training_mix(df)
    assert sorted(got.columns) == sorted([*df.columns, "words_taken"])
    rows = got.collect()
    assert {r["doc_id"] for r in rows} == {1, 3}
    assert all(len(r["text"].split()) == r["words_taken"] for r in rows)
    assert training_mix(df.limit(0)).count() == 0
