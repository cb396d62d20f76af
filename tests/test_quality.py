"""Delivery-order lateness against a brute-force scan of the written order."""

from __future__ import annotations

import pyarrow.parquet as pq

from pulseboard.plans import telemetry
from pulseboard.sources.tables import table_path


def test_delivery_lateness_matches_brute_force(spark, odd):
    got = {r.minute.replace(tzinfo=None): (r.messages, r.late_messages, round(r.max_lateness_s, 6))
           for r in telemetry.delivery_lateness(spark, odd).collect()}
    table = pq.read_table(table_path(odd, "device_messages"), columns=["seq", "arrival_time"])
    newest = None
    seen = set()
    want: dict = {}
    for seq, t in zip(table.column("seq").to_pylist(), table.column("arrival_time").to_pylist()):
        t = t.replace(tzinfo=None)
        newest = t if newest is None or t > newest else newest
        if seq in seen:
            continue
        seen.add(seq)
        late = (newest - t).total_seconds()
        minute = t.replace(second=0, microsecond=0)
        n, k, mx = want.get(minute, (0, 0, 0.0))
        want[minute] = (n + 1, k + (late > 0), max(mx, round(late, 6)))
    assert got == want
