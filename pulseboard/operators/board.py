"""The current-conditions board and per-aggregate metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions import metrics as M
from pulseboard.operators.feed import latest_per_state
from pulseboard.operators.lookup import with_state_names

BOARD_COLUMNS = ["state", "state_name", "temperature", "pressure", "color"]


def state_averages(aggregates: DataFrame) -> DataFrame:
    """Means of pressure and temperature; the sums pass through when count is 0."""
    return aggregates.select(
        "*",
        M.mean_or_sum(F.col("pressure"), F.col("count")).alias("avg_pressure"),
        M.mean_or_sum(F.col("temperature"), F.col("count")).alias("avg_temperature"))


def temperature_fahrenheit(averages: DataFrame) -> DataFrame:
    return averages.select("seq", "state",
                           M.fahrenheit(F.col("avg_temperature")).alias("temperature_f"))


def dew_point(averages: DataFrame) -> DataFrame:
    dc = M.dew_point_c(F.col("avg_temperature"), F.col("avg_pressure"))
    return averages.select("seq", "state", dc.alias("dew_point_c"),
                           M.fahrenheit(dc).alias("dew_point_f"))


def rounded_averages(averages: DataFrame) -> DataFrame:
    return averages.select("seq", "state",
                           M.round_half_up_text(F.col("avg_temperature"), 1).alias("temperature"),
                           M.round_half_up_text(F.col("avg_pressure"), 2).alias("pressure"))


def heat_scale(averages: DataFrame) -> DataFrame:
    live = F.col("count") != 0
    return averages.select("seq", "state",
                           F.when(live, M.heat(F.col("avg_temperature"))).alias("heat"),
                           F.when(live, M.heat_color(F.col("avg_temperature"))).alias("color"))


def valid_metrics(aggregates: DataFrame) -> DataFrame:
    """Detail-chart metrics per aggregate, each NULL when its guard fails."""
    return aggregates.select("seq", "arrival_time", "state",
                             *M.guarded_metrics(F.col("count"), F.col("pressure"),
                                                F.col("temperature")))


def metric_labels(metrics: DataFrame) -> DataFrame:
    return metrics.select("seq",
                          M.label(F.col("temperature_f"), " F").alias("temperature_label"),
                          M.label(F.col("dew_point_f")).alias("dew_point_label"),
                          M.label(F.col("humidity"), " %").alias("humidity_label"))


def board_rows(aggregates: DataFrame, regions: DataFrame) -> DataFrame:
    """Board columns for aggregates that already hold one row per state."""
    avg = state_averages(aggregates)
    live = F.col("count") != 0
    rows = avg.select(
        "*",
        M.round_half_up_text(F.col("avg_temperature"), 1).alias("_temperature"),
        M.round_half_up_text(F.col("avg_pressure"), 2).alias("_pressure"),
        F.when(live, M.heat_color(F.col("avg_temperature"))).alias("color"))
    rows = rows.drop("temperature", "pressure") \
        .withColumnRenamed("_temperature", "temperature") \
        .withColumnRenamed("_pressure", "pressure")
    return with_state_names(rows, regions)


def state_board(aggregates: DataFrame, regions: DataFrame) -> DataFrame:
    """Per state the latest aggregate (greatest seq) as rounded means, name and colour."""
    return board_rows(latest_per_state(aggregates), regions).select(*BOARD_COLUMNS)


def window_heat_map(windows: DataFrame, regions: DataFrame) -> DataFrame:
    """Per window and state: mean temperature, display name and heat colour."""
    avg = F.try_divide(F.col("temperature"), F.col("count"))
    rows = windows.select("window_start", "window_end", "state", avg.alias("avg_temperature"))
    rows = rows.select("*", M.heat_color(F.col("avg_temperature")).alias("color"))
    return with_state_names(rows, regions).select(
        "window_start", "window_end", "state", "state_name", "avg_temperature", "color")


def state_window_metrics(windows: DataFrame) -> DataFrame:
    return windows.select("window_start", "window_end", "state", "count",
                          *M.guarded_metrics(F.col("count"), F.col("pressure"),
                                             F.col("temperature")))


def monitor_board(windows: DataFrame, regions: DataFrame, as_of) -> DataFrame:
    """Per state its window with the greatest end at or before ``as_of``, as a board row."""
    done = windows.filter(F.col("window_end") <= F.lit(as_of).cast("timestamp"))
    latest = latest_per_state(done, order_col="window_end")
    return board_rows(latest, regions).select("state", "state_name", "window_end",
                                              "temperature", "pressure", "color")
