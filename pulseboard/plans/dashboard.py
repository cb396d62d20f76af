"""Batch jobs over the published aggregate feed: board, metrics and detail series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import board, feed, series
from pulseboard.sources import tables


def aggregates(spark: SparkSession, base: str) -> DataFrame:
    return feed.aggregate_source(tables.agg_messages(spark, base))


def aggregate_source(spark: SparkSession, base: str) -> DataFrame:
    return aggregates(spark, base)


def aggregate_rejects(spark: SparkSession, base: str) -> DataFrame:
    return feed.aggregate_rejects(tables.agg_messages(spark, base))


def state_averages(spark: SparkSession, base: str) -> DataFrame:
    return board.state_averages(aggregates(spark, base)).select(
        "seq", "state", "count", "avg_pressure", "avg_temperature")


def latest_per_state(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return feed.latest_per_state(aggregates(spark, base), as_of).select(*feed.AGGREGATE_COLUMNS)


def busiest_state(aggs: DataFrame) -> str | None:
    """The state with the most aggregates (ties to the smaller code)."""
    row = aggs.groupBy("state").count().orderBy(F.desc("count"), "state").first()
    return None if row is None else row["state"]


def filter_state(spark: SparkSession, base: str, state: str | None = "busiest") -> DataFrame:
    aggs = aggregates(spark, base)
    if state == "busiest":
        state = busiest_state(aggs)
    return feed.filter_state(aggs, state)


def decimate_feed(spark: SparkSession, base: str, step: int = feed.DEFAULT_STEP) -> DataFrame:
    return feed.decimate_feed(tables.agg_messages(spark, base), step)


def decimate_feed_per_state(spark: SparkSession, base: str,
                            step: int = feed.DEFAULT_STEP) -> DataFrame:
    return feed.decimate_per_state(aggregates(spark, base), step)


def feed_fanout(spark: SparkSession, base: str) -> DataFrame:
    return feed.feed_fanout(tables.agg_messages(spark, base))


def valid_metrics(spark: SparkSession, base: str) -> DataFrame:
    return board.valid_metrics(aggregates(spark, base))


def temperature_fahrenheit(spark: SparkSession, base: str) -> DataFrame:
    return board.temperature_fahrenheit(board.state_averages(aggregates(spark, base)))


def dew_point(spark: SparkSession, base: str) -> DataFrame:
    return board.dew_point(board.state_averages(aggregates(spark, base)))


def rounded_averages(spark: SparkSession, base: str) -> DataFrame:
    return board.rounded_averages(board.state_averages(aggregates(spark, base)))


def metric_labels(spark: SparkSession, base: str) -> DataFrame:
    return board.metric_labels(valid_metrics(spark, base))


def heat_scale(spark: SparkSession, base: str) -> DataFrame:
    return board.heat_scale(board.state_averages(aggregates(spark, base)))


def sample_and_hold(spark: SparkSession, base: str) -> DataFrame:
    return series.sample_and_hold(valid_metrics(spark, base))


def trailing_series(spark: SparkSession, base: str) -> DataFrame:
    return series.trailing_series(sample_and_hold(spark, base))


def paced_series(spark: SparkSession, base: str) -> DataFrame:
    return series.paced_series(valid_metrics(spark, base))


def state_board(spark: SparkSession, base: str) -> DataFrame:
    return board.state_board(aggregates(spark, base), tables.region_names(spark, base))


def state_detail(spark: SparkSession, base: str) -> DataFrame:
    return series.detail_series(valid_metrics(spark, base))


def state_detail_partial_feed(spark: SparkSession, base: str) -> DataFrame:
    kept = feed.decimate_feed(tables.agg_messages(spark, base), feed.DEFAULT_STEP)
    return series.detail_series(board.valid_metrics(feed.aggregate_source(kept)))
