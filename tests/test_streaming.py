"""Streams over small made-up inputs: restarts, late rows and counters."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from pulseboard.operators import board as board_ops
from pulseboard.operators import feed as feed_ops
from pulseboard.operators import series, windows
from pulseboard.streaming import board, feeds, held, io, landing, playback
from pulseboard.streaming.storage import VersionedTable
from tests.helpers import envelope, messages


def _payload(i):
    """A made-up reading payload."""
    return {"temp": 20.0 + i % 5, "pressure": 50.0 + i % 3, "county": i % 4,
            "state": ["NY", "CA", "TX"][i % 3]}


def _land(spark, folder, name, rows):
    messages(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def _wait(qs):
    for q in (qs if isinstance(qs, tuple) else (qs,)):
        q.awaitTermination()
        assert q.exception() is None


MESSAGES = "seq long, arrival_time timestamp, value string"


def _rows(df, *drop):
    """Rows in any order, with sums free of the order in which they were added."""
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.drop(*drop).collect()), key=repr)


def test_board_merge_ignores_older_late_aggregate(spark, tmp_path):
    root = str(tmp_path)

    def agg(st, n, p, t):
        return json.dumps({"state": st, "count": n, "pressure": p, "temperature": t})
    _land(spark, f"{root}/in", "p0", [(10, 0, agg("NY", 2, 112.0, 46.0))])
    _land(spark, f"{root}/in", "p1", [(5, 1, agg("NY", 1, 10.0, 10.0)),
                                       (11, 2, agg("CA", 0, 7.0, 8.0))])
    stream = io.message_stream(spark, f"{root}/in/*/*.parquet", max_files_per_trigger=1)
    _wait(board.start_board_merge(stream, f"{root}/board", f"{root}/ck", available_now=True))
    regions = spark.createDataFrame([("NY", "New York")], "state string, state_name string")
    rows = {r.state: r for r in board.read_board(spark, f"{root}/board", regions).collect()}
    assert (rows["NY"].temperature, rows["NY"].pressure, rows["NY"].color) == (23.0, 56.0, "#7eb7ef")
    assert rows["NY"].state_name == "New York"
    assert (rows["CA"].temperature, rows["CA"].pressure, rows["CA"].color) == (8.0, 7.0, None)


def test_fanout_counter_survives_restart(spark, tmp_path):
    root = str(tmp_path)
    rows = [(i, i, json.dumps({"state": "NY", "count": 1, "pressure": 1.0, "temperature": 1.0}))
            for i in range(1, 11)]

    def run():
        stream = io.message_stream(spark, f"{root}/in/*/*.parquet", max_files_per_trigger=1)
        return feeds.start_feed_fanout(stream, f"{root}/full", f"{root}/partial", f"{root}/ck",
                                       available_now=True)
    _land(spark, f"{root}/in", "p0", rows[:4])
    _wait(run())
    _land(spark, f"{root}/in", "p1", rows[4:])
    _wait(run())
    kept = sorted(r.seq for r in feeds.thinned(spark, f"{root}/partial", MESSAGES).collect())
    assert kept == [1, 4, 7, 10]
    assert landing.landed_messages(spark, f"{root}/full").count() == 10
    batch = feed_ops.decimate(messages(spark, rows), 2)
    assert sorted(r.seq for r in batch.collect()) == kept


def test_versioned_table_commit_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.commit(0, spark.range(3))
    assert not table.commit(0, spark.range(5))
    assert table.commit(1, spark.range(2))
    assert table.latest().count() == 2 and table.latest(before=1).count() == 3
    assert VersionedTable(spark, str(tmp_path / "t"), "new").commit(0, spark.range(7))


def test_ingest_rerun_and_resume_keep_each_seq_once(spark, tmp_path):
    root = str(tmp_path)
    rows = [(i, i * 0.5, envelope(_payload(i))) for i in range(60)]
    rows += [(100, 10.0, envelope(timestamp="2016"))]

    def run():
        stream = io.message_stream(spark, f"{root}/in/*/*.parquet")
        return landing.start_ingest_readings(stream, f"{root}/landed", f"{root}/ck", available_now=True)
    _land(spark, f"{root}/in", "p0", rows[:30] + rows[:3])
    _wait(run())
    _land(spark, f"{root}/in", "p1", rows[30:] + rows[28:31])
    _wait(run())
    _wait(run())
    readings = landing.landed_readings(spark, f"{root}/landed")
    rejects = landing.landed_rejects(spark, f"{root}/landed")
    assert readings.count() == 60 and readings.select("seq").distinct().count() == 60
    assert [(r.seq, r.reason) for r in rejects.collect()] == [(100, "short_timestamp")]


def test_visit_landing_writes_only_new_objects(spark, tmp_path):
    schema, path = "object_key string, line_no long, value string", str(tmp_path / "visits")
    first = [("o", 1, "1,u,d,1.5,a,c,l,w,3"), ("o", 2, "bad")]
    files = lambda: set((tmp_path / "visits").rglob("*.parquet"))
    landing.ingest_visits(spark, spark.createDataFrame(first, schema), path)
    before = files()
    landing.ingest_visits(spark, spark.createDataFrame(first + [("p", 1, "1,u,d,2,a,c,l,w,3")], schema), path)
    new = [str(f) for f in files() - before]
    assert {r[0] for r in spark.read.parquet(*new).select("object_key").collect()} == {"p"}
    assert landing.landed_visits(spark, path).count() == 2
    assert landing.landed_visit_rejects(spark, path).count() == 1


def test_landing_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "visits")
    landing.ingest_visits(spark, spark.createDataFrame([], "object_key string, line_no long, value string"), path)
    assert landing.landed_visits(spark, path).count() == landing.landed_visit_rejects(spark, path).count() == 0


def test_playback_goes_on_after_a_restart(spark, tmp_path):
    root = str(tmp_path)
    text = '{"state":"%s","count":1,"pressure":50.0,"temperature":%d}'
    # Bursts longer than their time, so that values of the first run still wait in the second.
    rows = [(i, 0.1 * i, text % (("NY", "CA")[i % 5 == 0], i + 1)) for i in range(30)] + [(i, 4 + 0.1 * i, text % ("NY", i)) for i in range(30, 40)]
    for name, part in (("p0", rows[:25] + rows[:3]), ("p1", rows[20:])):
        _land(spark, f"{root}/in", name, part)
        _wait(playback.start_playback(io.message_stream(spark, f"{root}/in/*/*.parquet"), f"{root}/schedule", f"{root}/ck", available_now=True))
    metrics = board_ops.valid_metrics(feed_ops.aggregate_source(messages(spark, rows)))
    paced = series.paced_series(metrics)
    assert _rows(playback.scheduled(spark, f"{root}/schedule")) == _rows(paced.select("state", "metric", "seq", "value", "arrival_tick", "release_tick"))
    shown = playback.played(spark, f"{root}/schedule")
    assert _rows(shown) == _rows(series.playback(paced))
    last = {r.state: r for r in shown.orderBy("tick").collect()}
    assert all(r.temperature_waiting == r.dew_point_waiting == r.humidity_waiting == 0 for r in last.values())


def test_held_series_goes_on_after_a_restart_and_in_silence(spark, tmp_path):
    root = str(tmp_path)
    text = '{"state":"%s","count":1,"pressure":50.0,"temperature":%d}'
    # Made-up messages; the second run repeats some of the first, and some of its own are late.
    rows = [(i, 0.3 * i, text % (("NY", "CA")[i % 4 == 0], i + 1)) for i in range(30)]
    for name, part in (("p0", rows[3:20] + rows[5:8]), ("p1", rows[:3] + rows[15:])):
        _land(spark, f"{root}/in", name, part)
        _wait(held.start_held_series(io.message_stream(spark, f"{root}/in/*/*.parquet"), f"{root}/points", f"{root}/ck", available_now=True))
    batch = series.sample_and_hold(board_ops.valid_metrics(feed_ops.aggregate_source(messages(spark, rows))))
    live = held.held_series(spark, f"{root}/points")
    assert _rows(live) == _rows(batch)
    assert _rows(series.trailing_series(live)) == _rows(series.trailing_series(batch))
    newest = {r.state: r for r in batch.orderBy("tick").collect()}
    later = held.held_series(spark, f"{root}/points", until=newest["NY"].tick_time + dt.timedelta(minutes=1))
    silent = {r.state: r for r in later.orderBy("tick").collect()}
    for state, row in newest.items():
        assert silent[state].tick == row.tick + 80
        assert [silent[state][m] for m in series.METRICS] == [row[m] for m in series.METRICS]
    nothing = held.held_series(spark, f"{root}/points", until=batch.agg(F.min("tick_time")).first()[0] - dt.timedelta(hours=1))
    assert nothing.count() == 0


def test_playback_shows_and_counts_what_waits(spark):
    seconds = lambda ms: dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
    rows = [(1, seconds(100), "NY", 70.0, None, None), (2, seconds(200), "NY", 71.0, None, None), (3, seconds(3100), "NY", 75.0, None, None)]
    metrics = spark.createDataFrame(rows, "seq long, arrival_time timestamp, state string, temperature_f double, dew_point_f double, humidity double")
    got = series.playback(series.release_ticks(metrics)).orderBy("tick").collect()
    assert [(r.tick, r.temperature_f, r.temperature_waiting, r.humidity) for r in got] == [
        (1, 70.0, 1, 0.0), (2, 71.0, 0, 0.0), (3, 71.0, 0, 0.0), (4, 71.0, 0, 0.0), (5, 75.0, 0, 0.0)]


def test_new_checkpoint_on_an_old_table_loses_nothing(spark, tmp_path):
    root = str(tmp_path)
    text = '{"state":"NY","count":1,"pressure":50.0,"temperature":%d}'
    for k, checkpoint in enumerate("ab"):  # the second one delivers the first messages again
        _land(spark, f"{root}/in", f"p{k}", [(i, i, text % i) for i in range(5 * k, 5 * k + 5)])
        stream = lambda: io.message_stream(spark, f"{root}/in/*/*.parquet")
        _wait(feeds.start_feed_fanout(stream(), f"{root}/full", f"{root}/partial", f"{root}/ck_{checkpoint}", available_now=True))
        _wait(board.start_board_merge(stream(), f"{root}/board", f"{root}/ck2_{checkpoint}", available_now=True))
    assert landing.landed_messages(spark, f"{root}/full").count() == 10
    assert sorted(r.seq for r in feeds.thinned(spark, f"{root}/partial", MESSAGES).collect()) == [0, 3, 6, 9]
    assert VersionedTable(spark, f"{root}/board").latest().first()["temperature"] == 9.0


def test_board_restart_keeps_latest_rows(spark, tmp_path):
    root = str(tmp_path)

    def agg(st, t):
        return json.dumps({"state": st, "count": 1, "pressure": 50.0, "temperature": t})

    def run():
        stream = io.message_stream(spark, f"{root}/in/*/*.parquet")
        return board.start_state_board(stream, f"{root}/board", f"{root}/ck", available_now=True)
    _land(spark, f"{root}/in", "p0", [(1, 0, agg("NY", 20.0)), (2, 1, agg("CA", 21.0))])
    _wait(run())
    _land(spark, f"{root}/in", "p1", [(3, 2, agg("NY", 25.0))])
    _wait(run())
    regions = spark.createDataFrame([], "state string, state_name string")
    rows = {r.state: r.temperature for r in board.read_board(spark, f"{root}/board",
                                                             regions).collect()}
    assert rows == {"NY": 25.0, "CA": 21.0}


def test_processing_time_trigger_runs_until_stopped(spark, tmp_path):
    root = str(tmp_path)
    rows = [(i, i * 0.7, envelope(_payload(i))) for i in range(40)]
    _land(spark, f"{root}/in", "p0", rows)
    stream = io.message_stream(spark, f"{root}/in/*/*.parquet")
    feed = landing.start_readings_feed(stream, f"{root}/out", f"{root}/rej", f"{root}/ck",
                                       interval="1 second")
    try:
        assert feed.isActive
        feed.processAllAvailable()
    finally:
        feed.stop()
    assert landing.published_readings(spark, f"{root}/out").count() == 15 * 40


def test_changelog_compaction_keeps_latest_rows(spark, tmp_path):
    from pulseboard.streaming.storage import ChangelogTable
    log = ChangelogTable(spark, str(tmp_path / "log"), ["k"])
    log.append(0, spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"))
    log.append(1, spark.createDataFrame([("a", 2)], "k string, v long"))
    assert log.compact(1)
    log.append(2, spark.createDataFrame([("b", 3), ("c", 1)], "k string, v long"))
    got = {r.k: r.v for r in log.current().collect()}
    assert got == {"a": 2, "b": 3, "c": 1}
