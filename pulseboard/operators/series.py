"""Regular 750 ms detail series per region: sample-and-hold, trailing windows, pacing.

Tick ``k`` consumes the arrivals whose epoch milliseconds lie in
``[(k - 1) * 750, k * 750)`` and is stamped ``k * 750`` ms after the epoch.  Per
state, tick and metric the *first* non-null value (smallest ``seq``) is kept;
ticks without one hold the previous value, initially 0.

Long grids are filled in chunks of ticks: each chunk carries in the last value
of all earlier chunks from a small per-chunk summary table, so a window
partition holds at most one chunk of one region however long the series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.metrics import label
from pulseboard.operators.ordering import number_rows, prefix_aggregate
from pulseboard.operators.windows import floor_div
from pulseboard.session import checkpoint_root

TICK_MS = 750
SERIES_POINTS = 60
METRICS = ["temperature_f", "dew_point_f", "humidity"]

#: Ticks per chunk when filling a grid (4096 ticks is about 51 minutes).
CHUNK_TICKS = 4096


def tick_of(ts: Column) -> Column:
    return floor_div(F.unix_millis(ts), TICK_MS) + F.lit(1)


def tick_time(tick: Column) -> Column:
    return F.timestamp_millis(tick * F.lit(TICK_MS))


def first_per_tick(metrics: DataFrame, order_col: str = "seq",
                   names: list[str] = METRICS) -> DataFrame:
    """Per state and tick, each metric's non-null value with the smallest ``order_col``."""
    rows = metrics.select("state", tick_of(F.col("arrival_time")).alias("tick"), order_col, *names)
    return rows.groupBy("state", "tick").agg(
        *(F.min_by(m, F.when(F.col(m).isNotNull(), F.col(order_col))).alias(m) for m in names))


def hold_forward(points: DataFrame, states: DataFrame, lo: int, hi: int,
                 names: list[str] = METRICS, chunk: int = CHUNK_TICKS) -> DataFrame:
    """Values held at every tick ``lo..hi`` for every state in ``states``.

    ``points`` holds ``state, tick`` and the metrics (NULL where a tick has no
    value); points before ``lo`` only seed the held value.
    """
    c = F.col
    n_chunks = (hi - lo) // chunk + 1
    chunk_of = F.greatest(F.lit(-1), floor_div(c("tick") - F.lit(lo), chunk))
    pts = points.filter(c("tick") <= F.lit(hi)).select("state", "tick",
                                                      chunk_of.alias("_chunk"), *names)
    last_in_chunk = pts.groupBy("state", "_chunk").agg(
        *(F.max_by(m, F.when(c(m).isNotNull(), c("tick"))).alias(m) for m in names))
    chunk_grid = states.select("state", F.explode(F.sequence(F.lit(-1), F.lit(n_chunks - 1)))
                               .alias("_chunk"))
    earlier = Window.partitionBy("state").orderBy("_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = (chunk_grid.join(last_in_chunk, on=["state", "_chunk"], how="left")
             .select("state", "_chunk",
                     *(F.last(m, ignorenulls=True).over(earlier).alias(f"_carry_{m}")
                       for m in names))
             .filter(c("_chunk") >= 0))
    first_tick = F.lit(lo) + c("_chunk") * F.lit(chunk)
    last_tick = F.least(F.lit(hi), first_tick + F.lit(chunk - 1))
    grid = carry.select("state", "_chunk", *(f"_carry_{m}" for m in names),
                        F.explode(F.sequence(first_tick, last_tick)).alias("tick"),
                        F.lit(1).alias("_grid"))
    events = pts.filter(c("_chunk") >= 0).select("*", F.lit(0).alias("_grid"))
    rows = grid.unionByName(events, allowMissingColumns=True)
    upto = Window.partitionBy("state", "_chunk").orderBy("tick", "_grid") \
        .rowsBetween(Window.unboundedPreceding, 0)
    held = rows.select(
        "state", "tick", "_grid",
        *(F.coalesce(F.last(m, ignorenulls=True).over(upto), c(f"_carry_{m}"),
                     F.lit(0.0)).alias(m) for m in names))
    return held.filter(c("_grid") == 1).drop("_grid")


def tick_range(points: DataFrame) -> tuple[int, int]:
    """Smallest and largest ``tick`` (two scalars); ``(0, -1)`` without points."""
    row = points.agg(F.min("tick").alias("lo"), F.max("tick").alias("hi")).first()
    return (0, -1) if row["lo"] is None else (int(row["lo"]), int(row["hi"]))


def ticked_points(metrics: DataFrame, order_col: str = "seq") -> DataFrame:
    """:func:`first_per_tick`, checkpointed: the tick range, the regions and the fill
    all read this small table instead of recomputing the input three times."""
    checkpoint_root(metrics.sparkSession)
    return first_per_tick(metrics, order_col).checkpoint(eager=True)


def sample_and_hold(metrics: DataFrame, order_col: str = "seq",
                    chunk: int = CHUNK_TICKS) -> DataFrame:
    """Every state seen, every tick from the first to the last arrival, held metrics."""
    return hold_points(ticked_points(metrics, order_col), chunk=chunk)


def hold_points(points: DataFrame, last: int | None = None, chunk: int = CHUNK_TICKS) -> DataFrame:
    """The series of ``points`` (state, tick, metrics) up to tick ``last``, or up to their newest."""
    lo, hi = tick_range(points)
    if last is not None and lo <= hi:
        hi = last
    states = points.select("state").distinct()
    held = hold_forward(points, states, lo, hi, chunk=chunk)
    return held.select("state", "tick", tick_time(F.col("tick")).alias("tick_time"), *METRICS)


def trailing_series(held: DataFrame, n: int = SERIES_POINTS,
                    chunk: int = CHUNK_TICKS) -> DataFrame:
    """Per state and tick, arrays of the newest ``n`` held values, zero-padded on the left.

    Rows are windowed per (state, chunk of ticks); the last ``n - 1`` ticks of
    each chunk are copied into the next chunk as a halo so that every window
    frame is complete.
    """
    c = F.col
    home = floor_div(c("tick"), chunk)
    in_halo = F.pmod(c("tick"), F.lit(chunk)) >= F.lit(chunk - (n - 1))
    rows = held.select("state", "tick", *METRICS, home.alias("_home"),
                       F.explode(F.array(home, F.when(in_halo, home + 1))).alias("_chunk")) \
        .filter(c("_chunk").isNotNull())
    frame = Window.partitionBy("state", "_chunk").orderBy("tick").rowsBetween(-(n - 1), 0)

    def padded(m: str) -> Column:
        vals = F.collect_list(m).over(frame)
        return F.concat(F.array_repeat(F.lit(0.0), F.lit(n) - F.size(vals)), vals).alias(m)

    out = rows.select("state", "tick", "_home", "_chunk", *(padded(m) for m in METRICS))
    # Halo copies only complete the frames of the next chunk; each tick is
    # reported from its home chunk.
    return out.filter(c("_home") == c("_chunk")).select("state", "tick", *METRICS)


def release_ticks(metrics: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Each metric value, the tick it arrives at, and the one at which its turn comes.

    Values of a region and metric are released in ``seq`` order, one per tick, none before it
    arrives.  ``before`` (state, metric, release_tick) has the last release of earlier rows.
    ``_i`` is a value's position.  Position and running maximum are distributed prefix scans
    (:mod:`pulseboard.operators.ordering`), so a hot region never lands in one task.
    """
    c = F.col
    keys = ["state", "metric"]
    long = metrics.select(
        "state", "seq", tick_of(c("arrival_time")).alias("arrival_tick"),
        F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), c(m).alias("value"))
                            for m in METRICS))).alias("_m"))
    long = long.select("state", "_m.metric", "seq", "_m.value", "arrival_tick") \
        .filter(c("value").isNotNull())
    numbered = number_rows(long, [c("seq").asc()], "_i", within=keys)
    lead = prefix_aggregate(numbered, c("arrival_tick") - c("_i"), "max", "_lead",
                            [c("seq").asc()], within=keys)
    if before is not None:
        lead = lead.join(before.withColumnRenamed("release_tick", "_before"), keys, "left") \
            .withColumn("_lead", F.greatest("_lead", "_before")).drop("_before")
    return lead.withColumn("release_tick", c("_i") + c("_lead")).drop("_lead")


def paced_series(metrics: DataFrame) -> DataFrame:
    """Release queued values one per tick per state and metric; report the backlog.

    Value ``i`` (in seq order) arriving at tick ``a_i`` is released at
    ``r_i = max(a_i, r_(i-1) + 1)``, i.e. ``r_i = i + max_(j<=i)(a_j - j)``.  Every
    earlier value is released by then, so the backlog after releasing ``i`` is
    the number of values arrived by tick ``r_i`` minus ``i``.  Position, running
    maximum and the arrivals count are distributed prefix scans
    (:mod:`pulseboard.operators.ordering`), so a hot region never lands in one task.
    """
    c = F.col
    keys = ["state", "metric"]
    released = release_ticks(metrics)
    arrivals = released.select(*keys, c("arrival_tick").alias("_t"), F.lit(0).alias("_kind"),
                           "seq", F.lit(1).alias("_one"))
    releases = released.select(*keys, c("release_tick").alias("_t"), F.lit(1).alias("_kind"),
                               "seq", F.lit(0).alias("_one"), "_i", "value", "arrival_tick",
                               "release_tick")
    events = arrivals.unionByName(releases, allowMissingColumns=True)
    counted = prefix_aggregate(events, c("_one"), "sum", "_arrived",
                               [c("_t").asc(), c("_kind").asc(), c("seq").asc()], within=keys)
    return counted.filter(c("_kind") == 1).select(
        "state", "metric", "seq", "value", "arrival_tick", "release_tick",
        (c("_arrived") - c("_i")).cast("long").alias("backlog"))


WAITING = ["temperature_waiting", "dew_point_waiting", "humidity_waiting"]


def playback(released: DataFrame) -> DataFrame:
    """Per region and tick from its first release to its last: the value shown and how many wait, by metric.

    ``released`` has the columns of :func:`release_ticks`.  A tick without a release shows the
    value before it, initially 0.
    """
    c = F.col
    keys = ["state", "metric"]
    checkpoint_root(released.sparkSession)
    changes = released.select(*keys, F.explode(F.array(
        F.struct(c("arrival_tick").alias("tick"), F.lit(1).alias("change")),
        F.struct(c("release_tick").alias("tick"), F.lit(-1).alias("change")))).alias("_e")).groupBy(*keys, "_e.tick").agg(
        F.sum("_e.change").alias("change"))
    waiting = prefix_aggregate(changes, c("change"), "sum", "value", [c("tick").asc()], within=keys)
    shown = released.select(*keys, c("release_tick").alias("tick"), "value", F.lit(0).alias("_waits")).unionByName(
        waiting.select(*keys, "tick", c("value").cast("double").alias("value"), F.lit(1).alias("_waits")))
    names = [*METRICS, *WAITING]
    points = shown.groupBy("state", "tick").agg(*(
        F.max(F.when((c("metric") == METRICS[i % 3]) & (c("_waits") == i // 3), c("value"))).alias(name)
        for i, name in enumerate(names))).checkpoint(eager=True)
    spans = points.groupBy("state").agg(F.min("tick").alias("_first"), F.max("tick").alias("_last"))
    held = hold_forward(points, spans.select("state"), *tick_range(points), names)
    return held.join(spans, "state").filter(c("tick").between(c("_first"), c("_last"))).select(
        "state", "tick", tick_time(c("tick")).alias("tick_time"), *METRICS, *(c(w).cast("long").alias(w) for w in WAITING))


def detail_series(metrics: DataFrame, order_col: str = "seq",
                  n: int = SERIES_POINTS) -> DataFrame:
    """Per state the last ``n`` ticks up to the latest arrival, held values and labels."""
    points = ticked_points(metrics, order_col)
    _, hi = tick_range(points)
    lo = hi - n + 1
    states = points.select("state").distinct()
    held = hold_forward(points, states, lo, hi, chunk=n)
    return held.select(
        "state", (F.col("tick") - F.lit(lo)).cast("int").alias("position"),
        tick_time(F.col("tick")).alias("tick_time"), *METRICS,
        label(F.col("temperature_f"), " F").alias("temperature_label"),
        label(F.col("dew_point_f")).alias("dew_point_label"),
        label(F.col("humidity"), " %").alias("humidity_label"))
