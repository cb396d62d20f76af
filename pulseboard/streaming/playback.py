"""Live playback of the aggregate feed without loss: one queued value per region, metric and tick.

When a value arrives, its turn is known: the tick after the last one given out, or its own.  So
the queue is a schedule.  Each micro-batch appends its values with their ticks, and the last tick
given out per region and metric, in one commit; after a restart the queue goes on from there.
Values whose turn is still to come are released as time passes, also when the feed is silent.
A message that arrives in a later micro-batch than its successors queues up behind them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.board import valid_metrics
from pulseboard.operators.series import playback, release_ticks, tick_of
from pulseboard.streaming import io
from pulseboard.streaming.board import aggregates_stream
from pulseboard.streaming.landing import new_messages, note_seen
from pulseboard.streaming.storage import VersionedTable

#: Rows without ``seq`` hold the last release of their region and metric.
SCHEDULE = "state string, metric string, seq long, value double, arrival_tick long, release_tick long"
KEYS = ["state", "metric"]


def start_playback(messages: DataFrame, path: str, checkpoint: str, interval: str | None = io.BATCH_INTERVAL,
                   available_now: bool = False):
    """Schedule every metric value of the feed; read it with :func:`scheduled` or :func:`played`."""
    table = VersionedTable(messages.sparkSession, path, checkpoint)

    def schedule(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        if not table.is_committed(batch_id):
            before = table.latest()
            if before is not None:
                before = before.filter("seq IS NULL").select(*KEYS, "release_tick")
            released = release_ticks(new_messages(batch, f"{path}_seen"), before).drop("_i").persist(StorageLevel.MEMORY_AND_DISK)
            last = released.select(*KEYS, "release_tick")
            last = (last if before is None else last.unionByName(before)).groupBy(*KEYS).agg(F.max("release_tick").alias("release_tick"))
            table.commit(batch_id, released.unionByName(last, allowMissingColumns=True))
            released.unpersist()
        note_seen(batch, f"{path}_seen")
        batch.unpersist()

    writer = (valid_metrics(aggregates_stream(messages)).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(schedule))
    return io.with_trigger(writer, interval, available_now).start()


def scheduled(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path).history(SCHEDULE).filter("seq IS NOT NULL")


def played(spark: SparkSession, path: str, until=None) -> DataFrame:
    """What each region shows at every tick and how many values wait; by default until nothing waits."""
    rows = playback(scheduled(spark, path))
    return rows if until is None else rows.filter(F.col("tick") < tick_of(F.lit(until).cast("timestamp")))
