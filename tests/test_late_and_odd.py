"""Late messages, replays, text after JSON, topic order and extreme values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.metrics import label, round_half_up_text
from pulseboard.operators import ingest
from pulseboard.operators.sketches import approx_top_pages
from pulseboard.streaming import board, feeds, io, landing
from pulseboard.streaming.storage import VersionedTable
from tests.helpers import envelope, messages


def land(spark, root, checkpoint):
    stream = io.message_stream(spark, f"{root}/in", max_files_per_trigger=1)
    landing.start_ingest_readings(stream, f"{root}/readings", f"{root}/{checkpoint}", available_now=True).awaitTermination()
    return sorted(r.seq for r in landing.landed_readings(spark, f"{root}/readings").collect())


def test_late_messages_land_once_whatever_the_checkpoint(spark, tmp_path):
    root = str(tmp_path)
    new = messages(spark, [(i, 7200 + i, envelope()) for i in range(10)])
    late = messages(spark, [(i - 100, i, envelope()) for i in range(10)] + [(-100, 0, envelope())])
    new.coalesce(1).write.parquet(f"{root}/in")
    assert land(spark, root, "a") == list(range(10))
    late.coalesce(1).write.mode("append").parquet(f"{root}/in")
    both = [*range(-100, -90), *range(10)]
    assert land(spark, root, "a") == both
    # A new checkpoint delivers everything again under batch ids from 0.
    assert land(spark, root, "b") == both
    messages(spark, [(50, 50, envelope())]).coalesce(1).write.mode("append").parquet(f"{root}/in")
    assert land(spark, root, "c") == sorted([*both, 50])


def test_feeds_and_raw_topic_keep_late_messages(spark, tmp_path):
    root = str(tmp_path)
    for first in (7200, 0):  # the second file is two hours older
        messages(spark, [(first + i, first + i, envelope()) for i in range(9)]).coalesce(1) \
            .write.mode("append").parquet(f"{root}/in")
        stream = io.message_stream(spark, f"{root}/in")
        for query in (*feeds.start_feed_fanout(stream, f"{root}/full", f"{root}/partial", f"{root}/ck3", available_now=True),
                      landing.start_notification_source(stream, f"{root}/raw", f"{root}/ck1", available_now=True),
                      landing.start_readings_feed(stream, f"{root}/feed", f"{root}/rejects", f"{root}/ck2", available_now=True)):
            query.awaitTermination()
    assert landing.landed_messages(spark, f"{root}/raw").count() == landing.landed_messages(spark, f"{root}/full").count() == 18
    assert landing.published_readings(spark, f"{root}/feed").count() == 15 * 18
    assert feeds.thinned(spark, f"{root}/partial", "seq long").count() == 6


def test_readings_are_published_once_without_a_search_among_their_windows(spark, tmp_path):
    root = str(tmp_path)
    messages(spark, [(i, i, envelope()) for i in range(9)] + [(0, 0, envelope())]).coalesce(1).write.parquet(f"{root}/in")
    for checkpoint in ("a", "b"):  # the second one delivers everything again
        landing.start_readings_feed(io.message_stream(spark, f"{root}/in"), f"{root}/feed", f"{root}/rejects", f"{root}/{checkpoint}",
                                    available_now=True).awaitTermination()
    feed = landing.published_readings(spark, f"{root}/feed")
    assert feed.count() == feed.distinct().count() == 15 * 9
    assert "Exchange" not in feed._jdf.queryExecution().executedPlan().toString()


def test_board_goes_on_after_a_batch_committed_before_a_crash(spark, tmp_path):
    root = str(tmp_path)
    text = '{"state":"NY","count":1,"pressure":50.0,"temperature":%d}'
    messages(spark, [(1, 1, text % 20)]).coalesce(1).write.parquet(f"{root}/in")
    # The table holds batch 0, which the fresh checkpoint has yet to run.
    VersionedTable(spark, f"{root}/board", f"{root}/ck").commit(0, board.aggregates_stream(messages(spark, [(1, 1, text % 20)])))
    for seq, want in ((None, 20.0), (2, 25.0)):
        if seq:
            messages(spark, [(seq, seq, text % 25)]).coalesce(1).write.mode("append").parquet(f"{root}/in")
        board.start_state_board(io.message_stream(spark, f"{root}/in"), f"{root}/board", f"{root}/ck",
                                available_now=True).awaitTermination()
        assert VersionedTable(spark, f"{root}/board").latest().first()["temperature"] == want


def test_text_after_the_json_is_malformed(spark):
    good = envelope()
    # Deliberately corrupted messages, made up for the test.
    bad = [good + " junk", good + good, f"{good},{good}", good + "] junk", good + "} junk", good + "}} junk", good + ",1", "[" + good + "]"]
    inner = [envelope('{"state":"NY","county":1,"pressure":1,"temp":2}' + tail) for tail in (" x", "{}", ",null", " ] x")]
    rows = messages(spark, [(i, i, v) for i, v in enumerate([*bad, *inner, good, f" {good}\n"])])
    got = {r.seq: r.reason for r in ingest.decode_messages(rows).collect()}
    assert got == {**{i: "malformed" for i in range(12)}, 12: None, 13: None}


def test_nested_state_is_another(spark):
    # Payloads made up for the test: only the outermost "state" is the reading's.
    payload = '{"sensor":{"state":5,"tags":[{"state":6}]},"note":"\\"state\\": 7, {","temp":1,"pressure":2,"county":3,"state": 36.0,"more":[{"state":8}]}'
    assert ingest.decode_messages(messages(spark, [(1, 1, envelope(payload))])).first()["state"] == "36.0"


@pytest.mark.parametrize("number", ["36.0", "1.50", "1e2", "-7", "36"])
def test_numeric_state_keeps_its_text(spark, number):
    row = messages(spark, [(1, 1, envelope('{"temp":1,"pressure":2,"county":3,"state": %s}' % number))])
    assert ingest.decode_messages(row).first()["state"] == number


def test_newer_message_of_any_partition_comes_later(spark):
    rows = [(2, "2026-03-02 08:00:00.001", 5, 900), (1, "2026-03-02 08:00:00.000", 7, 5000), (3, "2026-03-02 08:00:00.002", 0, 1),
            (4, "2026-03-02 08:00:00.002", 0, 2), (5, "2026-03-02 08:00:00.002", 1, 0)]
    df = spark.createDataFrame(rows, "n int, t string, p int, o long")
    ordered = df.orderBy(io.topic_position(F.col("t").cast("timestamp"), F.col("p"), F.col("o")))
    assert [r.n for r in ordered.collect()] == [1, 2, 3, 4, 5]


def test_even_log_still_has_top_pages(spark):
    visits = spark.range(8000).select(F.concat(F.lit("p"), F.col("id") % 4000).alias("destURL"))
    got = approx_top_pages(visits, k=20).collect()
    assert len(got) == 20 and all(2 - 8 <= r.approx_visits <= 2 for r in got)


def test_huge_values_stop_nothing(spark):
    df = spark.createDataFrame([(1e20,), (1e17,), (-1.005,), (None,)], "x double")
    got = df.select(round_half_up_text(F.col("x"), 2), label(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [(1e20, "1" + "0" * 20), (1e17, "1" + "0" * 17), (-1.0, "-1"), (None, None)]


def test_large_batches_are_searched_for_repeats_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "TASK_MESSAGES", 100)
    batch = messages(spark, [(i % 1000, i % 1000, "made up") for i in range(1500)])
    new = landing.new_messages(batch, f"{tmp_path}/seen")
    assert new.rdd.getNumPartitions() == 16
    assert sorted(r["seq"] for r in new.collect()) == list(range(1000))
