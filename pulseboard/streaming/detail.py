"""The 750 ms detail series maintained across micro-batches of the aggregate feed.

State is a small committed table in long form ``(state, metric, tick, seq,
value)``:

* per region and metric, the first non-null value (smallest seq) of every tick
  in the last 60 ticks up to ``K``, the tick of the latest arrival;
* per region and metric, one carried point: the newest tick before that range,
  which seeds the held value;
* one marker row per region seen, and one row holding ``K``.

Each batch merges its own points, advances ``K``, folds points that fall out
of the range into the carried point, and commits a new version.  The table is
bounded by regions x metrics x 61 rows however long the stream runs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.board import valid_metrics
from pulseboard.operators.series import METRICS, SERIES_POINTS, hold_forward, tick_of, tick_time
from pulseboard.functions.metrics import label
from pulseboard.streaming import io
from pulseboard.streaming.board import aggregates_stream
from pulseboard.streaming.storage import VersionedTable

SEEN = "_seen"
LATEST = "_latest"
STATE_SCHEMA = "state string, metric string, tick long, seq long, value double"


def _long_points(metrics: DataFrame) -> DataFrame:
    rows = metrics.select("state", "seq", tick_of(F.col("arrival_time")).alias("tick"),
                          F.explode(F.array(*(F.struct(F.lit(m).alias("metric"),
                                                       F.col(m).alias("value"))
                                              for m in METRICS))).alias("_m"))
    points = rows.select("state", "_m.metric", "tick", "seq", "_m.value") \
        .filter(F.col("value").isNotNull())
    seen = rows.select("state", F.lit(SEEN).alias("metric"), F.lit(None).cast("long").alias("tick"),
                       F.lit(None).cast("long").alias("seq"),
                       F.lit(None).cast("double").alias("value")).distinct()
    latest = metrics.agg(F.max(tick_of(F.col("arrival_time"))).alias("tick")).select(
        F.lit(None).cast("string").alias("state"), F.lit(LATEST).alias("metric"), "tick",
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("double").alias("value"))
    return points.unionByName(seen).unionByName(latest)


def _merge(prev: DataFrame | None, batch: DataFrame, n: int) -> DataFrame:
    rows = batch if prev is None else prev.unionByName(batch)
    k = rows.filter(F.col("metric") == LATEST).agg(F.max("tick")).first()[0]
    seen = rows.filter(F.col("metric") == SEEN).select("state", "metric", "tick", "seq",
                                                       "value").distinct()
    latest = rows.sparkSession.createDataFrame([(None, LATEST, k, None, None)], STATE_SCHEMA)
    points = rows.filter(~F.col("metric").isin(SEEN, LATEST))
    firsts = points.groupBy("state", "metric", "tick").agg(
        F.min_by(F.struct("seq", "value"), "seq").alias("_p")) \
        .select("state", "metric", "tick", "_p.seq", "_p.value")
    if k is None:
        return firsts.unionByName(seen).unionByName(latest)
    lo = k - n + 1
    recent = firsts.filter(F.col("tick") >= F.lit(lo))
    carried = firsts.filter(F.col("tick") < F.lit(lo)).groupBy("state", "metric").agg(
        F.max_by(F.struct("tick", "seq", "value"), "tick").alias("_p")) \
        .select("state", "metric", "_p.tick", "_p.seq", "_p.value")
    return recent.unionByName(carried).unionByName(seen).unionByName(latest)


def start_detail(metrics: DataFrame, table_path: str, checkpoint: str, n: int = SERIES_POINTS,
                 interval: str | None = io.BATCH_INTERVAL, available_now: bool = False):
    """Keep the series of a stream of ``metrics`` (as from ``valid_metrics``)."""
    table = VersionedTable(metrics.sparkSession, table_path, checkpoint)

    def update(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id):
            return
        points = _long_points(batch.persist(StorageLevel.MEMORY_AND_DISK))
        table.commit(batch_id, _merge(table.latest(), points, n).coalesce(1))
        batch.unpersist()

    writer = (metrics.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(update))
    return io.with_trigger(writer, interval, available_now).start()


def start_state_detail(messages: DataFrame, table_path: str, checkpoint: str,
                       n: int = SERIES_POINTS, interval: str | None = io.BATCH_INTERVAL,
                       available_now: bool = False):
    """The series of the published aggregate feed."""
    return start_detail(valid_metrics(aggregates_stream(messages)), table_path, checkpoint, n, interval, available_now)


def read_state_detail(spark, table_path: str, n: int = SERIES_POINTS) -> DataFrame:
    """The last ``n`` ticks per region from the committed series state, with labels."""
    rows = VersionedTable(spark, table_path).latest()
    if rows is None:
        rows = spark.createDataFrame([(None, LATEST, None, None, None)], STATE_SCHEMA)
    k = rows.filter(F.col("metric") == LATEST).first().tick or 0  # no tick: no regions either
    lo = k - n + 1
    states = rows.filter(F.col("metric") == SEEN).select("state").distinct()
    points = rows.filter(~F.col("metric").isin(SEEN, LATEST)).groupBy("state", "tick").agg(
        *(F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in METRICS))
    held = hold_forward(points, states, lo, k, chunk=n)
    return held.select(
        "state", (F.col("tick") - F.lit(lo)).cast("int").alias("position"),
        tick_time(F.col("tick")).alias("tick_time"), *METRICS,
        label(F.col("temperature_f"), " F").alias("temperature_label"),
        label(F.col("dew_point_f")).alias("dew_point_label"),
        label(F.col("humidity"), " %").alias("humidity_label"))
