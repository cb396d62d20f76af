"""Data-quality reports: repeated deliveries, ingest reconciliation, reject counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.operators import ingest
from pulseboard.operators.ordering import prefix_aggregate


def duplicate_deliveries(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and ``seq`` delivered more than once: copies and whether all agree.

    ``same_value`` compares arrival time exactly and the message text through two
    independent 64- and 32-bit hashes plus its length, which keeps the
    aggregation buffer fixed-width (a hash aggregate with map-side combining)
    instead of carrying whole texts through a sort-based aggregate.
    """
    parts = [df.select(F.lit(name).alias("source"), "seq", "arrival_time",
                       F.xxhash64("value").alias("_h1"), F.hash("value").alias("_h2"),
                       F.length("value").alias("_len"), F.col("value").isNull().alias("_nul"))
             for name, df in sources.items()]
    rows = reduce(DataFrame.unionByName, parts)
    g = rows.groupBy("source", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("arrival_time").alias("_t0"), F.max("arrival_time").alias("_t1"),
        F.min("_h1").alias("_a0"), F.max("_h1").alias("_a1"),
        F.min("_h2").alias("_b0"), F.max("_h2").alias("_b1"),
        F.min("_len").alias("_l0"), F.max("_len").alias("_l1"),
        F.min(F.col("_nul").cast("int")).alias("_n0"), F.max(F.col("_nul").cast("int")).alias("_n1"))
    same = ((F.col("_t0") == F.col("_t1")) & (F.col("_n0") == F.col("_n1"))
            & ((F.col("_n0") == 1) | ((F.col("_a0") == F.col("_a1")) & (F.col("_b0") == F.col("_b1"))
                                       & (F.col("_l0") == F.col("_l1")))))
    return g.filter(F.col("copies") > 1).select("source", "seq", "copies",
                                                same.alias("same_value"))


def ingest_audit(decoded: DataFrame) -> DataFrame:
    """Per arrival minute: messages, accepted readings, rejects and other types."""
    per_msg = decoded.select("seq", F.date_trunc("minute", "arrival_time").alias("minute"),
                             "outcome").distinct()
    out = per_msg.groupBy("minute").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("outcome") == ingest.READING).alias("accepted"),
        F.count_if(F.col("outcome") == ingest.REJECTED).alias("rejected"))
    return out.select("minute", "messages", "accepted", "rejected",
                      (F.col("messages") - F.col("accepted") - F.col("rejected"))
                      .alias("other_types"))


def reject_summary(rejects: dict[str, DataFrame]) -> DataFrame:
    """Per source and reason: the number of rejected inputs."""
    parts = [df.select(F.lit(name).alias("source"), "reason") for name, df in rejects.items()]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows")))


def delivery_lateness(positioned: DataFrame) -> DataFrame:
    """Per arrival minute: how far messages are written out of arrival order.

    ``positioned`` holds ``seq, arrival_time, file_key, row_index`` where the
    last two give the order in which rows were written.  A message's lateness
    is the newest arrival time written before it minus its own arrival time.
    A repeated delivery is measured at its first copy.  The running maximum
    is a distributed prefix scan over the write order.
    """
    first = positioned.groupBy("seq").agg(
        F.min_by(F.struct("file_key", "row_index", "arrival_time"),
                 F.struct("file_key", "row_index")).alias("_f")) \
        .select("seq", "_f.file_key", "_f.row_index", "_f.arrival_time")
    ran = prefix_aggregate(first, F.unix_micros("arrival_time"), "max", "_newest",
                           [F.col("file_key").asc(), F.col("row_index").asc()])
    late_s = (F.col("_newest") - F.unix_micros("arrival_time")) / F.lit(1_000_000.0)
    return ran.select(F.date_trunc("minute", "arrival_time").alias("minute"),
                      late_s.alias("_late")) \
        .groupBy("minute").agg(F.count(F.lit(1)).alias("messages"),
                               F.count_if(F.col("_late") > 0).alias("late_messages"),
                               F.max("_late").alias("max_lateness_s"))


def device_clock_skew(stamped: DataFrame) -> DataFrame:
    """Per region: how far device timestamps trail arrival times.

    ``stamped`` holds readings with ``state, arrival_time, event_time`` (NULL
    when the device time cannot be read).  Sizes the watermark of event-time
    windows: readings behind by more than the allowed lateness are dropped.
    """
    behind = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    rows = stamped.select("state", F.col("event_time").isNotNull().alias("_ok"),
                          behind.alias("_behind"))
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("_ok").alias("stamped"),
        F.count_if(F.col("_behind") > 60).alias("behind_over_1m"),
        F.max("_behind").alias("max_behind_s"),
        F.avg("_behind").alias("mean_behind_s"))
