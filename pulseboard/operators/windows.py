"""Per-region totals over all readings and over sliding arrival-time windows.

Windows are ``[s, s + size)`` for every ``s`` that is a whole multiple of
``slide`` since the epoch, so with the defaults (30 s sliding by 2 s) every
reading falls in 15 windows.  Totals keep **sums** of pressure and temperature,
not means; consumers divide by ``count``.  The representative ``county`` is that
of the reading with the smallest ``seq``.

Batch plan: readings are first reduced to per-state *panes* of one slide
(2 s), then each pane row is fanned out to the windows that contain it and
reduced again.  The 15x expansion therefore applies to pane totals rather than
raw readings, and both reductions run with map-side partial aggregation, so a
hot region costs no more than its pane count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000
WINDOW_SECONDS = 30
SLIDE_SECONDS = 2


def floor_div(col: Column, n: int) -> Column:
    """Exact integer floor division of a bigint column by a positive constant."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def _check(size_s: int, slide_s: int) -> int:
    if size_s <= 0 or slide_s <= 0 or size_s % slide_s:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_s // slide_s


def state_totals(readings: DataFrame) -> DataFrame:
    """Count, sums and one representative county per state over all readings."""
    return readings.groupBy("state").agg(
        F.min_by("county", "seq").alias("county"),
        F.count(F.lit(1)).alias("count"),
        F.sum("pressure").alias("pressure"),
        F.sum("temperature").alias("temperature"),
    )


def window_bounds(start_slot: Column, size_s: int, slide_s: int) -> list[Column]:
    start = F.timestamp_micros(start_slot * F.lit(slide_s * MICROS))
    return [start.alias("window_start"),
            F.timestamp_micros(start_slot * F.lit(slide_s * MICROS)
                               + F.lit(size_s * MICROS)).alias("window_end")]


def sliding_state_totals(readings: DataFrame, size_s: int = WINDOW_SECONDS,
                         slide_s: int = SLIDE_SECONDS,
                         time_col: str = "arrival_time") -> DataFrame:
    """Per state and sliding window: count, sums and the county of the first reading.

    ``readings`` needs ``seq, state, county, pressure, temperature`` and the
    time column; rows with a NULL time are left out.  A window with no reading
    of a state has no row.
    """
    n = _check(size_s, slide_s)
    pane = floor_div(F.unix_micros(F.col(time_col)), slide_s * MICROS)
    panes = (readings.filter(F.col(time_col).isNotNull())
             .groupBy("state", pane.alias("_pane"))
             .agg(F.min("seq").alias("_seq"),
                  F.min_by("county", "seq").alias("_county"),
                  F.count(F.lit(1)).alias("_n"),
                  F.sum("pressure").alias("_p"),
                  F.sum("temperature").alias("_t")))
    fanned = panes.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"))
    wins = (fanned.groupBy("state", (F.col("_pane") - F.col("_k")).alias("_slot"))
            .agg(F.min_by("_county", "_seq").alias("county"),
                 F.sum("_n").alias("count"),
                 F.sum("_p").alias("pressure"),
                 F.sum("_t").alias("temperature")))
    return wins.select(*window_bounds(F.col("_slot"), size_s, slide_s), "state", "county",
                       "count", "pressure", "temperature")


def sliding_readings_replay(readings: DataFrame, size_s: int = WINDOW_SECONDS,
                            slide_s: int = SLIDE_SECONDS,
                            time_col: str = "arrival_time") -> DataFrame:
    """Each reading once per window that contains it; no shuffle, ``size/slide`` rows each."""
    n = _check(size_s, slide_s)
    pane = floor_div(F.unix_micros(F.col(time_col)), slide_s * MICROS)
    cols = list(readings.columns)
    out = readings.filter(F.col(time_col).isNotNull()).select(
        *cols, pane.alias("_pane"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"))
    return out.select(*window_bounds(F.col("_pane") - F.col("_k"), size_s, slide_s), *cols)
