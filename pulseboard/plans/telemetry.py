"""Batch jobs over the device topic: ingest, region totals, windows and quality.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
landed tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.encode import aggregate_json, reading_json
from pulseboard.operators import board, feed, ingest, lookup, quality, series, windows
from pulseboard.operators.visits import rejected_visits as _rejected_visits
from pulseboard.session import checkpoint_root
from pulseboard.sources import tables

def decoded(spark: SparkSession, base: str) -> DataFrame:
    return ingest.decode_messages(tables.device_messages(spark, base))


def readings(spark: SparkSession, base: str) -> DataFrame:
    return ingest.readings_from_decoded(decoded(spark, base))


#: Reading columns the region totals need.
TOTALS_COLUMNS = ["seq", "arrival_time", "state", "county", "pressure", "temperature"]


def totals_input(spark: SparkSession, base: str) -> DataFrame:
    """Readings narrowed to what the totals need before the per-seq dedup.

    Catalyst cannot drop columns below a ``distinct``, so narrowing first keeps
    the device id and timestamp text out of the dedup exchange.
    """
    d = decoded(spark, base).filter(F.col("outcome") == ingest.READING)
    return ingest.one_per_seq(d.select(*TOTALS_COLUMNS))


def parse_envelopes(spark: SparkSession, base: str) -> DataFrame:
    return ingest.parse_envelopes(tables.device_messages(spark, base))


def filter_notification_type(spark: SparkSession, base: str) -> DataFrame:
    return ingest.filter_notification_type(parse_envelopes(spark, base))


def parse_readings(spark: SparkSession, base: str) -> DataFrame:
    return readings(spark, base)


def message_rejects(spark: SparkSession, base: str) -> DataFrame:
    return ingest.rejects_from_decoded(decoded(spark, base))


def reading_time_of_day(spark: SparkSession, base: str) -> DataFrame:
    return ingest.reading_time_of_day(parse_envelopes(spark, base))


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    return readings(spark, base).select("seq", reading_json().alias("value"))


def state_names(spark: SparkSession, base: str) -> DataFrame:
    return lookup.with_state_names(readings(spark, base), tables.region_names(spark, base)) \
        .select(*ingest.READING_COLUMNS, "state_name")


def unknown_region_codes(spark: SparkSession, base: str) -> DataFrame:
    return lookup.unknown_region_codes(totals_input(spark, base), tables.region_names(spark, base))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_deliveries({
        "device": tables.device_messages(spark, base),
        "aggregate": tables.agg_messages(spark, base),
    })


def state_totals(spark: SparkSession, base: str) -> DataFrame:
    return windows.state_totals(totals_input(spark, base))


def sliding_state_totals(spark: SparkSession, base: str) -> DataFrame:
    return windows.sliding_state_totals(totals_input(spark, base))


def sliding_readings_replay(spark: SparkSession, base: str) -> DataFrame:
    return windows.sliding_readings_replay(readings(spark, base))


def state_monitor_batch(spark: SparkSession, base: str) -> DataFrame:
    """The monitor's published rows computed in one batch pass."""
    return sliding_state_totals(spark, base).select(
        "window_start", "window_end", "state", aggregate_json().alias("value"))


def readings_feed_batch(spark: SparkSession, base: str) -> DataFrame:
    """The readings feed computed in one batch pass."""
    return sliding_readings_replay(spark, base).select(
        "window_start", "window_end", "seq", reading_json().alias("value"))


def event_time_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings stamped with the device's own time instead of arrival time."""
    d = decoded(spark, base).filter(F.col("outcome") == ingest.READING)
    rows = d.select("seq", "state", "county", "pressure", "temperature",
                    ingest.event_time(F.col("timestamp")).alias("event_time"))
    return ingest.one_per_seq(rows.filter(F.col("event_time").isNotNull()))


def event_time_state_totals(spark: SparkSession, base: str) -> DataFrame:
    return windows.sliding_state_totals(event_time_readings(spark, base), time_col="event_time")


def ingest_audit(spark: SparkSession, base: str) -> DataFrame:
    return quality.ingest_audit(decoded(spark, base))


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.reject_summary({
        "device": message_rejects(spark, base),
        "aggregate": feed.aggregate_rejects(tables.agg_messages(spark, base)),
        "visit": _rejected_visits(tables.visit_lines(spark, base)),
    })


def window_heat_map(spark: SparkSession, base: str) -> DataFrame:
    return board.window_heat_map(sliding_state_totals(spark, base),
                                 tables.region_names(spark, base))


def state_window_metrics(spark: SparkSession, base: str) -> DataFrame:
    return board.state_window_metrics(sliding_state_totals(spark, base))


def monitor_board(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The board from the monitor's own windows as of ``as_of``.

    By default ``as_of`` is the latest arrival rounded down to a whole 2 s,
    which is exactly the latest window start; the window totals are
    checkpointed so that finding it does not recompute them.
    """
    totals = sliding_state_totals(spark, base)
    if as_of is None:
        checkpoint_root(spark)
        totals = totals.checkpoint(eager=True)
        as_of = totals.agg(F.max("window_start")).first()[0]
    return board.monitor_board(totals, tables.region_names(spark, base), as_of)


def windows_as_aggregates(totals: DataFrame) -> DataFrame:
    """Window totals as a feed: arriving at ``window_end``, ordered by (end, state)."""
    return totals.select(F.struct("window_end", "state").alias("seq"),
                         F.col("window_end").alias("arrival_time"), "state", "count",
                         "pressure", "temperature")


def monitor_detail(spark: SparkSession, base: str) -> DataFrame:
    aggs = windows_as_aggregates(sliding_state_totals(spark, base))
    return series.detail_series(board.valid_metrics(aggs))


def delivery_lateness(spark: SparkSession, base: str) -> DataFrame:
    """How far device messages are written out of arrival order, per minute."""
    raw = spark.read.schema(tables.MESSAGE_SCHEMA).parquet(
        tables.table_path(base, "device_messages"))
    positioned = raw.select("seq", "arrival_time",
                            F.col("_metadata.file_path").alias("file_key"),
                            F.col("_metadata.row_index").alias("row_index"))
    return quality.delivery_lateness(positioned)


def device_clock_skew(spark: SparkSession, base: str) -> DataFrame:
    """Per region, how far accepted readings' device timestamps trail their arrival."""
    d = decoded(spark, base).filter(F.col("outcome") == ingest.READING)
    rows = ingest.one_per_seq(d.select("seq", "state", "arrival_time",
                                       ingest.event_time(F.col("timestamp")).alias("event_time")))
    return quality.device_clock_skew(rows)
