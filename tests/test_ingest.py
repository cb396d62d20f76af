"""Device message decoding: accepted readings, other types and reject reasons."""

from __future__ import annotations

import json

from pulseboard.operators import ingest
from tests.helpers import envelope, messages

GOOD = {"temp": 22.5, "pressure": 55.1, "units": "SI", "county": 3, "state": "NY"}


def _decode(spark, text):
    df = ingest.decode_messages(messages(spark, [(1, 0, text)]))
    return df.select("outcome", "reason", "state", "county", "pressure", "temperature").first()


def test_accepted_variants(spark):
    for text in [envelope(), envelope(notification="NOTIFICATIONTEMPERATUREPRESSURE"),
                 envelope(extra={"tags": ["a"], "note": "café ☕"})]:
        row = _decode(spark, text)
        assert row.outcome == "reading"
        assert (row.state, row.county, row.pressure, row.temperature) == ("NY", 3, 55.1, 22.5)


def test_integer_temp_and_numeric_state_are_converted(spark):
    row = _decode(spark, envelope(dict(GOOD, temp=22)))
    assert row.outcome == "reading" and row.temperature == 22.0
    row = _decode(spark, envelope(dict(GOOD, state=7)))
    assert row.outcome == "reading" and row.state == "7"


def test_other_type_is_dropped_not_rejected(spark):
    row = _decode(spark, envelope({"level": 54}, notification="notificationBatteryLevel"))
    assert row.outcome == "other_type" and row.reason is None


def test_reject_reasons(spark):
    # Truncated and mistyped messages, made up for the test.
    cases = {
        envelope()[:40]: "malformed",
        envelope('{"temp":22.5,"pres'): "malformed",
        envelope(drop=("parameters",)): "missing_field",
        json.dumps({"deviceGuid": "d", "notification": "notificationTemperaturePressure",
                    "timestamp": "2026-03-02T12:34:56.789", "parameters": {}}): "missing_field",
        envelope({k: v for k, v in GOOD.items() if k != "temp"}): "missing_field",
        envelope(dict(GOOD, county=3.0)): "malformed",
        envelope(dict(GOOD, pressure="55.0")): "malformed",
        envelope(timestamp="2016"): "short_timestamp",
        envelope(dict(GOOD, temp=None)): "missing_field",
        envelope(drop=("deviceGuid",)): "missing_field",
        envelope(guid=5): "malformed",
        "": "malformed",
        "[1, 2]": "malformed",
    }
    for text, reason in cases.items():
        row = _decode(spark, text)
        assert (row.outcome, row.reason) == ("rejected", reason), text


def test_time_of_day_and_law(spark):
    rows = [(1, 0, envelope()), (1, 0, envelope()), (2, 1, envelope(timestamp="2016")),
            (3, 2, envelope({"level": 1}, notification="deviceError"))]
    msgs = messages(spark, rows)
    readings = ingest.parse_readings(msgs).collect()
    assert [r.timestamp for r in readings] == ["12:34:56"]
    rejects = ingest.message_rejects(msgs).collect()
    assert [(r.seq, r.reason) for r in rejects] == [(2, "short_timestamp")]
    assert len(readings) + len(rejects) + 1 == 3


def test_strict_mode_raises_on_first_reject(spark):
    import pytest
    from pulseboard.operators import visits
    ok = messages(spark, [(1, 0, envelope())])
    assert ingest.parse_readings(ok, strict=True).count() == 1
    with pytest.raises(ingest.RejectedInput):
        ingest.parse_readings(messages(spark, [(2, 0, "{")]), strict=True)
    lines = spark.createDataFrame([("o", 1, "a,b")], "object_key string, line_no long, value string")
    with pytest.raises(ingest.RejectedInput):
        visits.parse_visits(lines, strict=True)
