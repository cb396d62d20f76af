"""The current-conditions board maintained from the aggregate feed stream.

The board table stores, per state, the raw aggregate with the greatest
``seq`` seen so far; board columns (rounded means, colour, display name) are
derived when it is read.  Each micro-batch merges into the table and a row is
replaced only by an aggregate with a greater ``seq``, so an older aggregate
written late never wins.  The table is small (one row per region), so each
batch writes a new committed version of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.board import BOARD_COLUMNS, board_rows
from pulseboard.operators.feed import AGGREGATE_COLUMNS, decode_aggregates, latest_per_state
from pulseboard.streaming import io
from pulseboard.streaming.storage import VersionedTable, read_through


def aggregates_stream(messages: DataFrame) -> DataFrame:
    """Decoded aggregates of a raw feed stream (rejects dropped)."""
    return decode_aggregates(messages).filter(F.col("reason").isNull()) \
        .select(*AGGREGATE_COLUMNS)


def _merger(table: VersionedTable):
    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id):
            read_through(batch)
            return
        prev = table.latest()
        rows = batch.select(*AGGREGATE_COLUMNS)
        if prev is not None:
            rows = prev.select(*AGGREGATE_COLUMNS).unionByName(rows)
        table.commit(batch_id, latest_per_state(rows).select(*AGGREGATE_COLUMNS))
    return merge


def start_state_board(messages: DataFrame, table_path: str, checkpoint: str,
                      interval: str | None = io.BATCH_INTERVAL, available_now: bool = False):
    """Latest aggregate per state kept in the state store (update mode), upserted per batch."""
    spark = messages.sparkSession
    latest = aggregates_stream(messages).groupBy("state").agg(
        F.max_by(F.struct(*AGGREGATE_COLUMNS), "seq").alias("_r")).select("_r.*")
    writer = (latest.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_merger(VersionedTable(spark, table_path, checkpoint))))
    return io.with_trigger(writer, interval, available_now).start()


def start_board_merge(messages: DataFrame, table_path: str, checkpoint: str,
                      interval: str | None = io.BATCH_INTERVAL, available_now: bool = False):
    """Merge each batch's aggregates into the board table, keeping the greater seq."""
    spark = messages.sparkSession
    writer = (aggregates_stream(messages).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_merger(VersionedTable(spark, table_path, checkpoint))))
    return io.with_trigger(writer, interval, available_now).start()


def read_board(spark, table_path: str, regions: DataFrame) -> DataFrame:
    """Board columns of the latest committed board table."""
    latest = VersionedTable(spark, table_path).latest()
    if latest is None:
        return spark.createDataFrame([], "state string, state_name string, temperature double, "
                                         "pressure double, color string")
    return board_rows(latest, regions).select(*BOARD_COLUMNS)
