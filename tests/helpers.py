"""Builders for small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

from pulseboard.sources.tables import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def envelope(payload: dict | str | None = None, *, notification="notificationTemperaturePressure",
             timestamp="2026-03-02T12:34:56.789", guid="dev-1", drop=(), extra=None) -> str:
    """A device message as its JSON text; the device and values are made up for tests."""
    if payload is None:
        payload = {"temp": 22.5, "pressure": 55.1, "units": "SI", "county": 3, "state": "NY"}
    inner = payload if isinstance(payload, str) else json.dumps(payload)
    env = {"deviceGuid": guid, "notification": notification, "timestamp": timestamp,
           "parameters": {"jsonString": inner}}
    env.update(extra or {})
    for key in drop:
        env.pop(key, None)
    return json.dumps(env)


def messages(spark, rows):
    """``rows`` of (seq, seconds after T0, text) as a raw message table."""
    return spark.createDataFrame([(s, at(t), v) for s, t, v in rows], MESSAGE_SCHEMA)
