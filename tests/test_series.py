"""Ordered operators: thinning, sample-and-hold, trailing arrays, pacing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulseboard.operators import feed, ordering, series
from pulseboard.plans import dashboard

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _metrics(spark, rows):
    """(seq, ms after the epoch, state, temperature_f) as detail metrics; values made up."""
    return spark.createDataFrame(
        [(s, EPOCH + dt.timedelta(milliseconds=ms), st, v, None, None) for s, ms, st, v in rows],
        "seq long, arrival_time timestamp, state string, temperature_f double, "
        "dew_point_f double, humidity double")


EXAMPLE = [(1, 100, "NY", 70.0), (2, 200, "NY", 71.0), (3, 300, "NY", 72.0), (4, 3100, "NY", 75.0),
           (5, 4000, "NY", None)]


def test_decimate_keeps_one_in_step_plus_one(spark):
    rows = spark.range(1, 8).selectExpr("id AS seq", "cast(id AS string) AS value")
    assert [r.seq for r in feed.decimate(rows, 2).orderBy("seq").collect()] == [1, 4, 7]
    assert feed.decimate(rows, 0).count() == 7


def test_number_rows_is_partition_independent(spark):
    df = spark.range(1000).selectExpr("id AS seq", "cast(id % 3 AS string) AS state")
    for parts in (1, 3, 11):
        got = ordering.number_rows(df.repartition(parts), [F.col("seq").asc()], "n",
                                   within=["state"], partitions=parts)
        bad = got.filter(F.col("n") != F.floor(F.col("seq") / 3) + 1).count()
        assert bad == 0 and got.count() == 1000


def test_sample_and_hold_example(spark):
    held = series.sample_and_hold(_metrics(spark, EXAMPLE)).orderBy("tick").collect()
    assert [r.tick for r in held] == [1, 2, 3, 4, 5, 6]
    assert [r.temperature_f for r in held] == [70, 70, 70, 70, 75, 75]
    assert all(r.humidity == 0.0 for r in held)


def test_trailing_series_example(spark):
    held = series.sample_and_hold(_metrics(spark, EXAMPLE))
    last = series.trailing_series(held).filter("tick = 6").first()
    assert last.temperature_f == [0.0] * 54 + [70.0, 70.0, 70.0, 70.0, 75.0, 75.0]


def test_chunked_fill_and_trailing_match_single_chunk(spark, sf001):
    metrics = dashboard.valid_metrics(spark, sf001)
    small = series.sample_and_hold(metrics, chunk=97)
    large = series.sample_and_hold(metrics)
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
    state = large.groupBy("state").count().orderBy(F.desc("count"), "state").first().state
    one = large.filter(F.col("state") == state)
    a = series.trailing_series(one, chunk=64).orderBy("tick").collect()
    rows = one.orderBy("tick").collect()
    vals = [r.humidity for r in rows]
    for i, r in enumerate(a):
        want = ([0.0] * 60 + vals[: i + 1])[-60:]
        assert r.humidity == want


def test_paced_example(spark):
    out = series.paced_series(_metrics(spark, EXAMPLE)).orderBy("seq").collect()
    assert [(r.arrival_tick, r.release_tick) for r in out] == [(1, 1), (1, 2), (1, 3), (5, 5)]
    assert [r.backlog for r in out] == [2, 1, 0, 0]


def test_detail_series_positions(spark):
    out = series.detail_series(_metrics(spark, EXAMPLE)).orderBy("position").collect()
    assert [r.position for r in out] == list(range(60))
    assert [r.temperature_f for r in out][-6:] == [70, 70, 70, 70, 75, 75]
    assert out[-1].temperature_label == "75 F" and out[0].temperature_label == "0 F"


def test_prefix_aggregate_is_partition_independent(spark):
    df = spark.range(600).selectExpr("id AS seq", "cast(id % 2 AS string) AS state",
                                     "cast((id * 7919) % 101 AS long) AS v")
    want = {}
    best = {"0": -1, "1": -1}
    total = {"0": 0, "1": 0}
    for seq in range(600):
        st, v = str(seq % 2), (seq * 7919) % 101
        best[st] = max(best[st], v)
        total[st] += v
        want[seq] = (best[st], total[st])
    for parts in (1, 5):
        mx = ordering.prefix_aggregate(df.repartition(parts), F.col("v"), "max", "m",
                                       [F.col("seq").asc()], within=["state"], partitions=parts)
        sm = ordering.prefix_aggregate(mx, F.col("v"), "sum", "s", [F.col("seq").asc()],
                                       within=["state"], partitions=parts)
        got = {r.seq: (r.m, r.s) for r in sm.collect()}
        assert got == want


def test_null_keys_are_numbered_not_dropped(spark):
    df = spark.createDataFrame([(1, None), (2, "a"), (3, None), (4, "a"), (5, None)],
                               "seq long, state string")
    got = {r.seq: r.n for r in ordering.number_rows(df, [F.col("seq").asc()], "n",
                                                    within=["state"], partitions=3).collect()}
    assert got == {1: 1, 3: 2, 5: 3, 2: 1, 4: 2}
    run = ordering.prefix_aggregate(df, F.col("seq"), "sum", "s", [F.col("seq").asc()],
                                    within=["state"], partitions=3)
    assert {r.seq: r.s for r in run.collect()} == {1: 1, 3: 4, 5: 9, 2: 2, 4: 6}
