"""Landing jobs: topics and visit logs as typed tables, with what was rejected beside them.

Each micro-batch decodes its messages once and appends their outcomes, however late they are,
partitioned by period of arrival.  Repeated deliveries, batches that run again and
new checkpoints may write a message more than once; the readers below return it once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.encode import reading_json
from pulseboard.operators import ingest
from pulseboard.operators.feed import AGGREGATE_COLUMNS, decode_aggregates
from pulseboard.operators.visits import VISIT_FIELDS, split_lines
from pulseboard.operators.windows import floor_div, sliding_readings_replay
from pulseboard.streaming import io
from pulseboard.streaming.storage import VersionedTable, append, read_appended

#: Length of the periods that tables are partitioned by, so that jobs find rows near a time.
PERIOD_SECONDS = 600
#: Messages that one task searches for repeats, so that they fit its memory however large a batch is.
TASK_MESSAGES = 200_000

ACCEPTED = "accepted"
MESSAGES = "seq long, arrival_time timestamp, value string, period long"
REPLAYED = "window_start timestamp, window_end timestamp, seq long, value string"
SEEN = "seq long, period long"
#: ``value`` is kept for rejects only.
OUTCOMES = ("seq long, arrival_time timestamp, value string, reason string, deviceGuid string, timestamp string, "
            "state string, county int, pressure double, temperature double, outcome string, period long")
AGGREGATES = ("seq long, arrival_time timestamp, value string, reason string, state string, county int, count long, "
              "pressure double, temperature double, outcome string, period long")
VISITS = (f"object_key string, line_no long, value string, n_fields int, reason string, "
          f"{', '.join(f + (' double' if f == 'adRevenue' else ' string') for f in VISIT_FIELDS)}, outcome string")


def period_of(time: Column) -> Column:
    """Number of the period that holds ``time``."""
    return floor_div(F.unix_seconds(time), PERIOD_SECONDS)


def new_messages(batch: DataFrame, seen_path: str) -> DataFrame:
    """The rows of ``batch`` (seq, arrival_time, ...), one per ``seq``, that :func:`note_seen` hasn't noted."""
    counts = batch.groupBy(period_of(F.col("arrival_time"))).count().collect()
    seen = read_appended(batch.sparkSession, seen_path, SEEN).filter(F.col("period").isin([r[0] for r in counts])).select("seq")
    tasks = max(batch.sparkSession.sparkContext.defaultParallelism, sum(r[1] for r in counts) // TASK_MESSAGES + 1)
    return batch.repartition(tasks, "seq").dropDuplicates(["seq"]).join(seen, "seq", "left_anti").select(*batch.columns)


def note_seen(batch: DataFrame, seen_path: str) -> None:
    append(batch.select("seq", period_of(F.col("arrival_time")).alias("period")), seen_path, ["period"])


def start_notification_source(messages: DataFrame, out_path: str, checkpoint: str,
                              interval: str | None = io.BATCH_INTERVAL,
                              available_now: bool = False):
    """Land the raw topic as a table, text unparsed."""
    return io.append_table(messages.withColumn("period", period_of(F.col("arrival_time"))), out_path, checkpoint,
                           ["period"], interval, available_now)


def landed_messages(spark: SparkSession, path: str) -> DataFrame:
    return ingest.one_per_seq(read_appended(spark, path, MESSAGES).drop("period"))


def outcomes(messages: DataFrame) -> DataFrame:
    """Each device message as it is landed: a reading, a reject with its text and reason, or another type."""
    decoded = ingest.decode_messages(messages)
    return decoded.select(
        "seq", "arrival_time", F.when(F.col("outcome") == ingest.REJECTED, F.col("value")).alias("value"), "reason",
        "deviceGuid", ingest.time_of_day(F.col("timestamp")).alias("timestamp"), "state", "county", "pressure", "temperature",
        "outcome", period_of(F.col("arrival_time")).alias("period"))


def start_ingest_readings(messages: DataFrame, path: str, checkpoint: str, interval: str | None = io.BATCH_INTERVAL,
                          available_now: bool = False):
    """Land device messages; read them with :func:`landed_readings` and :func:`landed_rejects`."""
    return io.append_table(outcomes(messages), path, checkpoint, ["period"], interval, available_now)


def landed_readings(spark: SparkSession, path: str, periods: list[int] | None = None) -> DataFrame:
    """Readings, one per message; with ``periods`` only those that arrived in them."""
    rows = read_appended(spark, path, OUTCOMES).filter(F.col("outcome") == ingest.READING)
    if periods is not None:
        rows = rows.filter(F.col("period").isin(periods))
    return ingest.one_per_seq(rows.select(*ingest.READING_COLUMNS))


def landed_rejects(spark: SparkSession, path: str) -> DataFrame:
    rows = read_appended(spark, path, OUTCOMES).filter(F.col("outcome") == ingest.REJECTED)
    return ingest.one_per_seq(rows.select(*ingest.REJECT_COLUMNS))


def start_readings_feed(messages: DataFrame, feed_path: str, rejects_path: str, checkpoint: str,
                        interval: str | None = io.BATCH_INTERVAL, available_now: bool = False):
    """Publish each reading once per window holding it, however late; keep the rejects.

    Repeats are dropped by ``seq`` before a reading is replayed, so that nobody has to look for
    them among its many rows.  Read the feed with :func:`published_readings`.
    """
    table = VersionedTable(messages.sparkSession, feed_path, checkpoint)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = outcomes(new_messages(batch, f"{feed_path}_seen")).persist(StorageLevel.MEMORY_AND_DISK)
        readings = rows.filter(F.col("outcome") == ingest.READING).select("arrival_time", "seq", reading_json().alias("value"))
        table.commit(batch_id, sliding_readings_replay(readings).select("window_start", "window_end", "seq", "value"))
        append(rows.filter(F.col("outcome") == ingest.REJECTED), rejects_path, ["period"])
        note_seen(rows, f"{feed_path}_seen")
        rows.unpersist()

    writer = (messages.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return io.with_trigger(writer, interval, available_now).start()


def published_readings(spark: SparkSession, feed_path: str) -> DataFrame:
    return VersionedTable(spark, feed_path).history(REPLAYED)


def start_ingest_aggregates(messages: DataFrame, path: str, checkpoint: str, interval: str | None = io.BATCH_INTERVAL,
                            available_now: bool = False):
    """Land the aggregate feed; read it with :func:`landed_aggregates` and :func:`landed_aggregate_rejects`."""
    decoded = decode_aggregates(messages)
    rejected = F.col("reason").isNotNull()
    rows = decoded.select("seq", "arrival_time", F.when(rejected, F.col("value")).alias("value"), "reason", "state", "county",
                          "count", "pressure", "temperature", F.when(rejected, ingest.REJECTED).otherwise(ACCEPTED).alias("outcome"),
                          period_of(F.col("arrival_time")).alias("period"))
    return io.append_table(rows, path, checkpoint, ["period"], interval, available_now)


def landed_aggregates(spark: SparkSession, path: str) -> DataFrame:
    rows = read_appended(spark, path, AGGREGATES).filter(F.col("outcome") == ACCEPTED)
    return ingest.one_per_seq(rows.select(*AGGREGATE_COLUMNS))


def landed_aggregate_rejects(spark: SparkSession, path: str) -> DataFrame:
    rows = read_appended(spark, path, AGGREGATES).filter(F.col("outcome") == ingest.REJECTED)
    return ingest.one_per_seq(rows.select("seq", "arrival_time", "value", "reason"))


def ingest_visits(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Land the lines of log objects that the table does not hold in full yet.

    An object counts as landed when the table has as many of its lines as ``lines`` has.  Read
    the tables with :func:`landed_visits` and :func:`landed_visit_rejects`.
    """
    landed = read_appended(spark, path, VISITS).select("object_key", "line_no").distinct().groupBy("object_key").agg(
        F.count(F.lit(1)).alias("landed"))
    done = lines.groupBy("object_key").agg(F.count_distinct("line_no").alias("there")).join(landed, "object_key").filter("landed >= there")
    rows = split_lines(lines.join(done, "object_key", "left_anti")).select(
        "object_key", "line_no", "value", "n_fields", "reason",
        *(F.col(f) if f == "adRevenue" else F.get(F.col("_fields"), i).alias(f) for i, f in enumerate(VISIT_FIELDS)),
        F.when(F.col("reason").isNull(), ACCEPTED).otherwise(ingest.REJECTED).alias("outcome"))
    append(rows, path, ["outcome"])


def landed_visits(spark: SparkSession, path: str) -> DataFrame:
    return read_appended(spark, path, VISITS).filter(F.col("outcome") == ACCEPTED) \
        .select("object_key", "line_no", *VISIT_FIELDS).distinct()


def landed_visit_rejects(spark: SparkSession, path: str) -> DataFrame:
    return read_appended(spark, path, VISITS).filter(F.col("outcome") == ingest.REJECTED) \
        .select("object_key", "line_no", "value", "n_fields", "reason").distinct()
