"""Streaming jobs run once over the landed topics, returning what their sinks hold.

Each job streams a landed table (``availableNow``: all input present, then
stop), writes to its own sink and checkpoint under the shared checkpoint
folder, and returns the sink read back as a table.  In production the same
``start_*`` functions run on a 2-second processing-time trigger over Kafka
topics or landing folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import ingest, visits
from pulseboard.operators.series import trailing_series
from pulseboard.session import work_path
from pulseboard.sources import tables, visit_logs
from pulseboard.streaming import board, detail, held, io, landing, monitor, playback


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def _run(spark: SparkSession, starter) -> None:
    """Start queries with one state partition per core, then wait for them."""
    with io.state_partitions(spark):
        queries = starter()
    _wait(*(queries if isinstance(queries, tuple) else (queries,)))


def notification_source(spark: SparkSession, base: str) -> DataFrame:
    """The device topic landed as raw messages, one row per distinct seq."""
    root = work_path(spark, "notification_source", fresh=True)
    stream = io.message_stream(spark, io.table_glob(base, "device_messages"))
    _run(spark, lambda: landing.start_notification_source(stream, f"{root}/out", f"{root}/ck",
                                                          available_now=True))
    return landing.landed_messages(spark, f"{root}/out")


def readings_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every reading once per 30 s window holding it, as JSON, from a stream."""
    root = work_path(spark, "readings_feed", fresh=True)
    stream = io.message_stream(spark, io.table_glob(base, "device_messages"))
    _run(spark, lambda: landing.start_readings_feed(stream, f"{root}/out", f"{root}/rejects",
                                                    f"{root}/ck", available_now=True))
    return landing.published_readings(spark, f"{root}/out")


def micro_batch_feed(spark: SparkSession, base: str, available_now: bool = True,
                     interval: str = io.BATCH_INTERVAL) -> DataFrame:
    """The readings feed over all input present, at once or in batches every ``interval``.

    Either way it stops after that input; :func:`landing.start_readings_feed` runs on.
    """
    root = work_path(spark, "micro_batch_feed", fresh=True)
    stream = io.message_stream(spark, io.table_glob(base, "device_messages"))
    with io.state_partitions(spark):
        query = landing.start_readings_feed(stream, f"{root}/out", f"{root}/rejects", f"{root}/ck",
                                            interval=interval, available_now=available_now)
    if available_now:
        _wait(query)
    else:
        query.processAllAvailable()
        query.stop()
    return landing.published_readings(spark, f"{root}/out")


def ingest_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings table landed by the ingest stream (its rejects lie beside them)."""
    root = work_path(spark, "ingest_readings", fresh=True)
    stream = io.message_stream(spark, io.table_glob(base, "device_messages"))
    _run(spark, lambda: landing.start_ingest_readings(
        stream, f"{root}/landed", f"{root}/ck", available_now=True))
    return landing.landed_readings(spark, f"{root}/landed")


def _monitored(spark: SparkSession, base: str, name: str) -> str:
    """Run the monitor once over the device topic; the folder that holds its ``windows``."""
    root = work_path(spark, name, fresh=True)
    stream = io.message_stream(spark, io.table_glob(base, "device_messages"))
    _run(spark, lambda: monitor.start_state_monitor(stream, f"{root}/landed", f"{root}/windows", f"{root}/ck", available_now=True))
    return root


def state_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Per window and region one JSON message of its totals, kept by a stream."""
    return monitor.as_messages(monitor.monitor_windows(spark, f"{_monitored(spark, base, 'state_monitor')}/windows"))


def state_monitor_quiet(spark: SparkSession, base: str) -> DataFrame:
    """The monitor's windows as they are sent by the clock, after the topic has fallen silent."""
    root = _monitored(spark, base, "state_monitor_quiet")
    _run(spark, lambda: monitor.start_publisher(spark, f"{root}/windows", f"{root}/outbox", f"{root}/ck_out", available_now=True))
    return monitor.outbox(spark, f"{root}/outbox").select("window_start", "window_end", "state", "value")


def publish_feed(spark: SparkSession, base: str) -> DataFrame:
    """The monitor's windows published as keyless text messages, read back from the topic."""
    root = _monitored(spark, base, "publish_feed")
    _run(spark, lambda: monitor.start_publisher(spark, f"{root}/windows", f"{root}/outbox", f"{root}/ck_out", available_now=True))
    _run(spark, lambda: io.publish_to_folder(monitor.outbox_stream(spark, f"{root}/outbox"), f"{root}/topic", f"{root}/ck_topic",
                                             available_now=True))
    return spark.read.text(f"{root}/topic")


def monitor_board(spark: SparkSession, base: str) -> DataFrame:
    """The board kept by a second stream over the monitor's windows."""
    root = _monitored(spark, base, "monitor_board")
    _run(spark, lambda: monitor.start_monitor_board(spark, f"{root}/windows", f"{root}/board", f"{root}/ck_board", available_now=True))
    return monitor.read_monitor_board(spark, f"{root}/board", tables.region_names(spark, base))


def monitor_detail(spark: SparkSession, base: str) -> DataFrame:
    """The detail series kept by a second stream over the monitor's windows."""
    root = _monitored(spark, base, "monitor_detail")
    _run(spark, lambda: monitor.start_monitor_detail(spark, f"{root}/windows", f"{root}/series", f"{root}/ck_series", available_now=True))
    return detail.read_state_detail(spark, f"{root}/series")


def ingest_visits(spark: SparkSession, base: str) -> DataFrame:
    """Visits table landed from all visit lines (its rejects lie beside them)."""
    root = work_path(spark, "ingest_visits", fresh=True)
    landing.ingest_visits(spark, tables.visit_lines(spark, base), f"{root}/visits")
    return landing.landed_visits(spark, f"{root}/visits")


def state_board(spark: SparkSession, base: str) -> DataFrame:
    """The board kept by a stream over the aggregate feed."""
    root = work_path(spark, "state_board", fresh=True)
    stream = io.message_stream(spark, io.table_glob(base, "agg_messages"))
    _run(spark, lambda: board.start_state_board(stream, f"{root}/board", f"{root}/ck",
                                                available_now=True))
    return board.read_board(spark, f"{root}/board", tables.region_names(spark, base))


def live_playback(spark: SparkSession, base: str) -> DataFrame:
    """Every region's metrics played back tick by tick, until no value waits."""
    root = work_path(spark, "live_playback", fresh=True)
    stream = io.message_stream(spark, io.table_glob(base, "agg_messages"))
    _run(spark, lambda: playback.start_playback(stream, f"{root}/schedule", f"{root}/ck", available_now=True))
    return playback.played(spark, f"{root}/schedule")


def _held_series(spark: SparkSession, base: str, name: str) -> DataFrame:
    root = work_path(spark, name, fresh=True)
    stream = io.message_stream(spark, io.table_glob(base, "agg_messages"))
    _run(spark, lambda: held.start_held_series(stream, f"{root}/points", f"{root}/ck", available_now=True))
    return held.held_series(spark, f"{root}/points")


def live_series(spark: SparkSession, base: str) -> DataFrame:
    """Every region's metrics at every tick, held while no new value comes, from the live feed."""
    return _held_series(spark, base, "live_series")


def live_trailing_series(spark: SparkSession, base: str) -> DataFrame:
    """Per region and tick, the newest 60 values of each metric, from the live feed."""
    return trailing_series(_held_series(spark, base, "live_trailing_series"))


def message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected device messages written to a quarantine table and read back."""
    path = work_path(spark, "message_rejects", fresh=True)
    ingest.message_rejects(tables.device_messages(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def _landed_aggregates(spark: SparkSession, base: str, name: str) -> str:
    root = work_path(spark, name, fresh=True)
    stream = io.message_stream(spark, io.table_glob(base, "agg_messages"))
    _run(spark, lambda: landing.start_ingest_aggregates(stream, f"{root}/landed", f"{root}/ck", available_now=True))
    return f"{root}/landed"


def aggregate_source(spark: SparkSession, base: str) -> DataFrame:
    """Aggregates decoded from the feed read as a stream with a fixed schema."""
    return landing.landed_aggregates(spark, _landed_aggregates(spark, base, "aggregate_source"))


def aggregate_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine table of undecodable feed messages."""
    return landing.landed_aggregate_rejects(spark, _landed_aggregates(spark, base, "aggregate_rejects"))


def rejected_visits(spark: SparkSession, base: str) -> DataFrame:
    """The rejected-lines table written by the visits landing job."""
    root = work_path(spark, "rejected_visits", fresh=True)
    landing.ingest_visits(spark, tables.visit_lines(spark, base), f"{root}/visits")
    return landing.landed_visit_rejects(spark, f"{root}/visits")


def _written(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, name, fresh=True)
    report.write.parquet(path)
    return spark.read.parquet(path)


def top_pages_report(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The report over all visit logs, written to a table and read back."""
    report = visits.top_pages_report(
        visits.page_popularity(visits.parse_visits(tables.visit_lines(spark, base))), k)
    return _written(spark, report, "top_pages_report")


def top_pages(spark: SparkSession, base: str, max_files: int = visit_logs.DEFAULT_MAX_FILES,
              k: int = 20) -> DataFrame:
    """The report over the first ``max_files`` listed objects, with their rejected lines logged.

    Rejected lines of the chosen objects are written to a table beside the
    report, each with its field count and reason.
    """
    root = work_path(spark, "top_pages", fresh=True)
    manifest = visit_logs.input_manifest(tables.log_objects(spark, base), max_files)
    lines = visit_logs.visit_log_scan(manifest, tables.visit_lines(spark, base))
    visits.rejected_visits(lines).write.parquet(f"{root}/rejected_lines")
    report = visits.top_pages_report(visits.page_popularity(visits.parse_visits(lines)), k)
    report.write.parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")
