"""Stream sources, sinks and triggers for the message topics and the log store."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulseboard.sources.tables import MESSAGE_SCHEMA, VISIT_LINE_SCHEMA
from pulseboard.streaming.storage import append

#: The reference cadence: one micro-batch every two seconds.
BATCH_INTERVAL = "2 seconds"

#: How late a message may be written after newer ones and still count.
DEFAULT_LATENESS = "10 minutes"


def table_glob(base: str, name: str) -> str:
    """A file-stream path for a landed single-file table ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def message_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw messages (``seq, arrival_time, value``) from parquet files, fixed schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_position(timestamp: Column, partition: Column, offset: Column) -> Column:
    """One number that orders messages by broker time, then partition, then offset.

    Milliseconds fill the upper bits, so a newer message of any partition comes later.
    Below them are 9 bits of the partition and 13 of the offset, which tell messages of the
    same millisecond apart.
    """
    return (F.shiftleft(F.unix_millis(timestamp), 22)
            + F.shiftleft(F.pmod(partition.cast("long"), F.lit(512)), 13) + F.pmod(offset, F.lit(8192)))


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "earliest") -> DataFrame:
    """Raw messages from a Kafka topic; the message key is ignored.

    ``arrival_time`` is the broker timestamp and ``seq`` is the
    message's :func:`topic_position`.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    seq = topic_position(F.col("timestamp"), F.col("partition"), F.col("offset"))
    return raw.select(seq.alias("seq"), F.col("timestamp").alias("arrival_time"),
                      F.col("value").cast("string").alias("value"))


def visit_line_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = 1) -> DataFrame:
    """Visit-log lines (``object_key, line_no, value``) as new objects land."""
    reader = spark.readStream.schema(VISIT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def with_trigger(writer: DataStreamWriter, interval: str | None = BATCH_INTERVAL,
                 available_now: bool = False) -> DataStreamWriter:
    """Run every ``interval`` until stopped, or once over all available input."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def publish_to_folder(values: DataFrame, path: str, checkpoint: str,
                      interval: str | None = BATCH_INTERVAL,
                      available_now: bool = False):
    """Write one text line per message (column ``value``); exactly once per checkpoint."""
    writer = (values.select("value").writeStream.format("text")
              .option("path", path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return with_trigger(writer, interval, available_now).start()


def publish_to_kafka(values: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                     interval: str | None = BATCH_INTERVAL, available_now: bool = False):
    """Write one keyless message per row, acknowledged by the partition leader."""
    writer = (values.select("value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic)
              .option("kafka.acks", "1")
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return with_trigger(writer, interval, available_now).start()


def write_table(rows: DataFrame, path: str, checkpoint: str,
                interval: str | None = BATCH_INTERVAL, available_now: bool = False,
                partition_by: list[str] | None = None):
    """Append a stream to a parquet table (the file sink is exactly-once)."""
    writer = (rows.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, interval, available_now).start()


def append_table(rows: DataFrame, path: str, checkpoint: str, partition_by: list[str],
                 interval: str | None = BATCH_INTERVAL, available_now: bool = False):
    """Append a stream to a Parquet table at least once; its readers drop repeats.

    Unlike the file sink, which takes the first batches of a new checkpoint for old ones, this
    loses nothing when a new checkpoint meets an old table.
    """
    writer = (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: append(batch, path, partition_by)))
    return with_trigger(writer, interval, available_now).start()


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start streaming queries with ``n`` state partitions (default: one per core).

    A query takes ``spark.sql.shuffle.partitions`` from the session when it
    starts and keeps it in its checkpoint; the session's own value is restored
    afterwards.  Used by run-once jobs over landed tables, where the default
    of 200 would mean 200 state stores per stateful step for small inputs.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)
