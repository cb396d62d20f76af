"""Feed thinning on streams with counters that survive restarts.

Each micro-batch numbers its new messages in ``seq`` order with
:func:`pulseboard.operators.ordering.number_rows` -- distributed, no single-task window -- goes on
from the counts of the batch before, and keeps one message in ``step + 1``.  The kept messages and
the new counts are committed together.  Which messages were counted is noted by period of arrival,
so that a repeated delivery is found without reading the whole history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.feed import DEFAULT_STEP
from pulseboard.operators.ordering import number_rows
from pulseboard.streaming import io
from pulseboard.streaming.landing import new_messages, note_seen, start_notification_source
from pulseboard.streaming.storage import VersionedTable


def start_thinning(rows: DataFrame, path: str, checkpoint: str, keys: list[str], step: int = DEFAULT_STEP,
                   interval: str | None = io.BATCH_INTERVAL, available_now: bool = False):
    """Keep one row of ``rows`` (seq, arrival_time, ...) in ``step + 1``, counted within ``keys``; ``n`` is its number."""
    spark = rows.sparkSession
    table = VersionedTable(spark, path, checkpoint)

    def thin(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        if not table.is_committed(batch_id):
            fresh = new_messages(batch, f"{path}_seen")
            before = table.latest()
            before = spark.createDataFrame([], ", ".join([*(f"{k} string" for k in keys), "total long"])) if before is None \
                else before.filter("total IS NOT NULL").select(*keys, "total")
            numbered = number_rows(fresh, [F.col("seq").asc()], "n", within=keys)
            if keys:
                numbered = numbered.join(before, keys, "left")
            else:
                numbered = numbered.withColumn("total", F.lit(before.agg(F.sum("total")).first()[0]))
            numbered = numbered.withColumn("n", F.col("n") + F.coalesce("total", F.lit(0))).drop("total")
            counts = numbered.groupBy(*keys).agg(F.max("n").alias("total")).unionByName(before).groupBy(*keys).agg(
                F.coalesce(F.max("total"), F.lit(0)).alias("total"))
            kept = numbered.filter(F.pmod(F.col("n") - 1, F.lit(step + 1)) == 0)
            table.commit(batch_id, kept.unionByName(counts, allowMissingColumns=True))
        note_seen(batch, f"{path}_seen")
        batch.unpersist()

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(thin)
    return io.with_trigger(writer, interval, available_now).start()


def thinned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All kept rows, with the columns of ``schema``."""
    return VersionedTable(spark, path).history(f"{schema}, total long").filter("total IS NULL").drop("total")


def start_feed_fanout(messages: DataFrame, full_path: str, partial_path: str, checkpoint: str,
                      step: int = DEFAULT_STEP, interval: str | None = io.BATCH_INTERVAL,
                      available_now: bool = False):
    """The raw feed in full and thinned, each message once however late: two queries with a checkpoint each."""
    return (start_notification_source(messages, full_path, f"{checkpoint}/full", interval, available_now),
            start_thinning(messages, partial_path, f"{checkpoint}/partial", [], step, interval, available_now))


def start_decimate_per_state(aggregates: DataFrame, out_path: str, checkpoint: str,
                             step: int = DEFAULT_STEP, interval: str | None = io.BATCH_INTERVAL,
                             available_now: bool = False):
    """Keep one aggregate in ``step + 1`` per region; counters carried across batches."""
    rows = aggregates.select("seq", "arrival_time", "state", "count", "pressure", "temperature")
    return start_thinning(rows, out_path, checkpoint, ["state"], step, interval, available_now)
