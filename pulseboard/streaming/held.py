"""The held 750 ms series of every region, kept from the live aggregate feed.

Each micro-batch appends the first value of every region, metric and tick that it holds.  The
first of those is the tick's value, so a repeated batch changes nothing, and a late message takes
its place by ``seq``.  Ticks without a value are filled when the series is read, up to any time:
a silent region, or a silent feed, goes on holding its last values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.board import valid_metrics
from pulseboard.operators.series import METRICS, hold_points, tick_of, tick_time
from pulseboard.session import checkpoint_root
from pulseboard.streaming import io
from pulseboard.streaming.board import aggregates_stream
from pulseboard.streaming.storage import append, read_appended

POINTS = "state string, tick long, " + ", ".join(f"{m} struct<seq: long, value: double>" for m in METRICS) + ", day date"


def start_held_series(messages: DataFrame, path: str, checkpoint: str, interval: str | None = io.BATCH_INTERVAL,
                      available_now: bool = False):
    """Keep the values of the feed by tick; read them with :func:`held_series`."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("state", tick_of(F.col("arrival_time")).alias("tick")).agg(*(
            F.min(F.when(F.col(m).isNotNull(), F.struct("seq", F.col(m).alias("value")))).alias(m) for m in METRICS))
        append(firsts.withColumn("day", tick_time(F.col("tick")).cast("date")), path, ["day"])

    writer = (valid_metrics(aggregates_stream(messages)).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(keep))
    return io.with_trigger(writer, interval, available_now).start()


def held_series(spark: SparkSession, path: str, until=None) -> DataFrame:
    """What each region shows at every tick up to the newest arrival, or up to the time ``until``."""
    checkpoint_root(spark)
    points, last = read_appended(spark, path, POINTS), None
    if until is not None:
        last = spark.range(1).select(tick_of(F.lit(until).cast("timestamp")) - 1).first()[0]
        points = points.filter(F.col("tick") <= last)
    merged = points.groupBy("state", "tick").agg(*(F.min(m)["value"].alias(m) for m in METRICS))
    return hold_points(merged.checkpoint(eager=True), last)
