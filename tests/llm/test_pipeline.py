"""Every stage works on what the one before it kept."""

import corpus_pipeline


def test_stages_apply_in_turn(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ids, seen = {r.doc_id for r in docs.select("doc_id").collect()}, []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf001)
        if name != "mixing":
            assert result.schema == docs.schema
        docs = result.checkpoint()
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now and now <= ids
        ids = now
        seen.append(len(now))
    assert seen[0] > seen[1] and seen[1] == seen[2] == seen[3]
    assert docs.filter("words_taken <= 0 OR first_slot IS NULL").count() == 0
