"""Per-page totals kept up to date as visit-log objects arrive.

* :func:`start_page_popularity` -- a streaming aggregation (update mode): the
  state store holds running totals per page and each micro-batch appends the
  pages it changed to a changelog table; the table's current rows are the
  totals.  Every ``compact_every`` batches the table is snapshotted so readers
  never scan the whole history.
* :func:`merge_visit_batch` -- a batch upsert: the totals of objects not merged
  before are added to a stored table, and the merged object keys are recorded,
  so rerunning a batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.lookup import bounded_broadcast
from pulseboard.operators.visits import page_popularity, parse_visits, rejected_visits
from pulseboard.streaming import io
from pulseboard.streaming.storage import ChangelogTable, VersionedTable


def start_page_popularity(lines: DataFrame, table_path: str, rejects_path: str,
                          checkpoint: str, interval: str | None = io.BATCH_INTERVAL,
                          available_now: bool = False, compact_every: int = 50):
    spark = lines.sparkSession
    totals = page_popularity(parse_visits(lines))
    log = ChangelogTable(spark, table_path, ["destURL"], checkpoint)

    def record(df: DataFrame, batch_id: int) -> None:
        log.append(batch_id, df)
        if batch_id > 0 and batch_id % compact_every == 0:
            log.compact(batch_id)

    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", f"{checkpoint}/totals")
              .foreachBatch(record))
    query = io.with_trigger(writer, interval, available_now).start()
    rejects = io.write_table(rejected_visits(lines), rejects_path, f"{checkpoint}/rejects",
                             interval, available_now)
    return query, rejects


def current_page_totals(spark: SparkSession, table_path: str) -> DataFrame:
    cur = ChangelogTable(spark, table_path, ["destURL"]).current()
    if cur is None:
        return spark.createDataFrame([], "destURL string, visits long, revenue double")
    return cur.select("destURL", "visits", "revenue")


def merge_visit_batch(spark: SparkSession, lines: DataFrame, store_path: str) -> int:
    """Add the totals of not-yet-merged objects in ``lines`` to the stored table.

    Each committed version holds the page totals and the keys of every object
    merged so far (rows with ``object_key`` set), so totals and the object log
    change in one atomic commit.  Returns the committed version.
    """
    store = VersionedTable(spark, store_path)
    version = store.next_version()
    prev = store.latest()
    fresh = lines
    if prev is not None:
        seen = prev.filter(F.col("object_key").isNotNull()).select("object_key")
        fresh = lines.join(bounded_broadcast(seen), on="object_key", how="left_anti")
    batch = page_popularity(parse_visits(fresh)).select(
        "destURL", "visits", "revenue", F.lit(None).cast("string").alias("object_key"))
    keys = fresh.select(F.lit(None).cast("string").alias("destURL"),
                        F.lit(None).cast("long").alias("visits"),
                        F.lit(None).cast("double").alias("revenue"), "object_key").distinct()
    if prev is not None:
        pages = prev.filter(F.col("object_key").isNull()).unionByName(batch) \
            .groupBy("destURL").agg(F.sum("visits").alias("visits"),
                                    F.sum("revenue").alias("revenue")) \
            .select("*", F.lit(None).cast("string").alias("object_key"))
        objects = prev.filter(F.col("object_key").isNotNull()).unionByName(keys)
    else:
        pages, objects = batch, keys
    store.commit(version, pages.unionByName(objects))
    return version


def stored_page_totals(spark: SparkSession, store_path: str) -> DataFrame:
    latest = VersionedTable(spark, store_path).latest()
    if latest is None:
        return spark.createDataFrame([], "destURL string, visits long, revenue double")
    return latest.filter(F.col("object_key").isNull()).select("destURL", "visits", "revenue")


def merged_objects(spark: SparkSession, store_path: str) -> DataFrame:
    latest = VersionedTable(spark, store_path).latest()
    if latest is None:
        return spark.createDataFrame([], "object_key string")
    return latest.filter(F.col("object_key").isNotNull()).select("object_key")
