"""Sliding window totals and the readings replay."""

from __future__ import annotations

from pulseboard.operators import windows
from tests.helpers import at


def _readings(spark, rows):
    return spark.createDataFrame(
        [(seq, at(t), st, co, p, tt) for seq, t, st, co, p, tt in rows],
        "seq long, arrival_time timestamp, state string, county int, pressure double, "
        "temperature double")


def test_sliding_example(spark):
    r = _readings(spark, [(1, 1, "NY", 3, 55.0, 22.0), (2, 3, "NY", 5, 57.0, 24.0),
                          (3, 3, "CA", 7, 60.0, 25.0)])
    t0 = at(0).replace(tzinfo=None)
    out = {(row.state, int((row.window_end - t0).total_seconds())): row
           for row in windows.sliding_state_totals(r).collect()}
    assert len(out) == 31
    assert (out[("NY", 2)]["count"], out[("NY", 2)].county) == (1, 3)
    for end in range(4, 31, 2):
        row = out[("NY", end)]
        assert (row.county, row["count"], row.pressure, row.temperature) == (3, 2, 112.0, 46.0)
    assert (out[("NY", 32)].county, out[("NY", 32)]["count"]) == (5, 1)
    assert all(out[("CA", e)]["count"] == 1 for e in range(4, 33, 2))


def test_replay_fifteen_windows_per_reading(spark):
    r = _readings(spark, [(1, 1.5, "NY", 3, 55.0, 22.0), (2, 59.9, "CA", 1, 50.0, 20.0)])
    out = windows.sliding_readings_replay(r).collect()
    assert len(out) == 30
    for seq in (1, 2):
        starts = sorted(row.window_start for row in out if row.seq == seq)
        assert all((b - a).total_seconds() == 2 for a, b in zip(starts, starts[1:]))
        assert all(row.window_start <= row.arrival_time < row.window_end
                   for row in out if row.seq == seq)


def test_totals_do_not_depend_on_partitioning(spark):
    rows = [(i, i * 0.37, "S" + str(i % 3), i % 5, float(i % 7), float(i % 11))
            for i in range(400)]
    r = _readings(spark, rows)
    a = sorted(windows.sliding_state_totals(r.repartition(1)).collect())
    b = sorted(windows.sliding_state_totals(r.repartition(7)).collect())
    assert a == b
    assert sum(row["count"] for row in a) == 15 * 400
