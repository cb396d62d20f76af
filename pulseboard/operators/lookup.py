"""Dimension lookups with a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension, in rows, that is shipped to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    dimension is returned unmarked and the optimizer picks a shuffle join.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def with_state_names(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``state_name``; codes are matched exactly and unknown codes keep NULL."""
    return rows.join(regions.select("state", "state_name"), on="state", how="left")


def unknown_region_codes(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Per state text without a display name: how many readings carry it and the first seq."""
    return (readings.join(regions.select("state"), on="state", how="left_anti")
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("seq").alias("first_seq")))
