"""JSON encodings of readings and aggregates in their wire field order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field order of a reading on the readings feed.
READING_FIELDS = ["deviceGuid", "timestamp", "state", "county", "pressure", "temperature"]

#: Field order of a published per-region aggregate (pressure and temperature are sums).
AGGREGATE_FIELDS = ["state", "county", "count", "pressure", "temperature"]


def to_json_object(fields: list[str]) -> Column:
    """A flat JSON object of ``fields`` in order; NULLs are written as ``null``."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def reading_json() -> Column:
    return to_json_object(READING_FIELDS)


def aggregate_json() -> Column:
    return to_json_object(AGGREGATE_FIELDS)
