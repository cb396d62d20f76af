"""The published per-region aggregate feed: decoding, rejects and thinning.

An aggregate message is a JSON object ``state, county, count, pressure,
temperature`` where pressure and temperature are **sums** over ``count``
readings, or the single-reading shape ``time, state, pressure, temperature,
count = 1`` without ``county``.  Both shapes decode to the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions import json_fields as J
from pulseboard.operators.ingest import MALFORMED, MISSING_FIELD, one_per_seq
from pulseboard.operators.ordering import number_rows

AGGREGATE_COLUMNS = ["seq", "arrival_time", "state", "county", "count", "pressure",
                     "temperature"]

#: The relay forwards one message, then skips this many.
DEFAULT_STEP = 2


def decode_aggregates(messages: DataFrame) -> DataFrame:
    """Every message with ``reason`` (NULL when accepted) and the typed fields.

    The text is parsed once into a variant; each field's JSON type name is
    derived once and the checks compare those names.
    """
    c = F.col
    keys = ("state", "county", "count", "pressure", "temperature")
    rows = messages.select("seq", "arrival_time", "value",
                           J.parse_once(c("value")).alias("_v"))
    rows = rows.select("seq", "arrival_time", "value",
                       J.object_or_null(c("_v"), c("value")).alias("_t"),
                       *(J.field(c("_v"), k).alias(f"_{k}") for k in keys))
    rows = rows.select("*", *(J.json_type(c(f"_{k}")).alias(f"_t_{k}") for k in keys))
    st, co, n, pr, te = (c(f"_{k}") for k in keys)
    missing = (J.name_absent_or_null(c("_t_state")) | J.name_absent_or_null(c("_t_count"))
               | J.name_absent_or_null(c("_t_pressure"))
               | J.name_absent_or_null(c("_t_temperature")))
    county_bad = ~J.name_absent_or_null(c("_t_county")) & (
        ~J.name_is_integer(c("_t_county")) | J.as_int(co).isNull())
    badtype = (~J.name_is_string(c("_t_state")) | ~J.name_is_integer(c("_t_count"))
               | J.as_long(n).isNull() | (J.as_long(n) < 0)
               | ~J.name_is_number(c("_t_pressure")) | ~J.name_is_number(c("_t_temperature"))
               | county_bad)
    reason = (F.when(c("_t").isNull() | ~J.name_is_object(c("_t")), F.lit(MALFORMED))
              .when(missing, F.lit(MISSING_FIELD))
              .when(badtype, F.lit(MALFORMED)))
    rows = rows.select("*", reason.alias("reason"))
    ok = c("reason").isNull()
    return rows.select(F.inline(F.array(F.struct(
        "seq", "arrival_time", "value", "reason",
        F.when(ok, J.as_string(st)).alias("state"),
        F.when(ok & ~J.name_absent_or_null(c("_t_county")), J.as_int(co)).alias("county"),
        F.when(ok, J.as_long(n)).alias("count"),
        F.when(ok, J.as_double(pr)).alias("pressure"),
        F.when(ok, J.as_double(te)).alias("temperature"),
    ))))


def aggregate_source(messages: DataFrame) -> DataFrame:
    """Accepted aggregates, one per message."""
    return one_per_seq(decode_aggregates(messages).filter(F.col("reason").isNull())
                       .select(*AGGREGATE_COLUMNS))


def aggregate_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with ``malformed`` or ``missing_field``."""
    return one_per_seq(decode_aggregates(messages).filter(F.col("reason").isNotNull())
                       .select("seq", "arrival_time", "value", "reason"))


def filter_state(aggregates: DataFrame, state: str | None = None) -> DataFrame:
    """Rows of one region (exact text), or all rows when ``state`` is None."""
    return aggregates if state is None else aggregates.filter(F.col("state") == F.lit(state))


def latest_per_state(aggregates: DataFrame, as_of=None, order_col: str = "seq") -> DataFrame:
    """Per state, the aggregate with the greatest ``order_col`` at or before ``as_of``.

    A ``max_by`` aggregate: each task keeps one candidate per state before the
    shuffle, so a hot region costs one row per task.
    """
    rows = aggregates if as_of is None else aggregates.filter(
        F.col("arrival_time") <= F.lit(as_of).cast("timestamp"))
    cols = [c for c in rows.columns]
    best = rows.groupBy("state").agg(F.max_by(F.struct(*cols), order_col).alias("_r"))
    return best.select("_r.*")


def decimate(rows: DataFrame, step: int = DEFAULT_STEP, order_col: str = "seq") -> DataFrame:
    """Keep message n (1-based in ``order_col``) when ``(n - 1) % (step + 1) == 0``.

    One counter spans the whole feed; see :func:`number_rows` for how it is
    computed without a single-task window.
    """
    if step < 0:
        raise ValueError("step must be >= 0")
    if step == 0:
        return rows
    numbered = number_rows(rows, [F.col(order_col).asc()], "_n")
    return numbered.filter(F.pmod(F.col("_n") - 1, F.lit(step + 1)) == 0).drop("_n")


def decimate_feed(messages: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    """Raw feed messages thinned with one counter over all regions."""
    return decimate(one_per_seq(messages.select("seq", "arrival_time", "value")), step)


def feed_fanout(messages: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    """The raw feed twice: ``full`` and ``partial`` (one in ``step + 1``)."""
    msgs = one_per_seq(messages.select("seq", "arrival_time", "value"))
    full = msgs.select(F.lit("full").alias("feed"), "*")
    partial = decimate(msgs, step).select(F.lit("partial").alias("feed"), "*")
    return full.unionByName(partial)


def decimate_per_state(aggregates: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    """Within each state, number aggregates by seq and keep one in ``step + 1``.

    One counter per region, the form a keyed stream can carry.  Numbering uses
    :func:`number_rows` with the state as key, so a hot region is split over
    several tasks instead of one window partition.
    """
    numbered = number_rows(aggregates.select("seq", "state", "count", "pressure", "temperature"),
                           [F.col("seq").asc()], "n", within=["state"])
    return numbered.filter(F.pmod(F.col("n") - 1, F.lit(step + 1)) == 0) \
        .select("seq", "state", "n", "count", "pressure", "temperature")
