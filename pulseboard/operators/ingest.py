"""Decoding of raw device notification messages into typed readings.

A raw message is an envelope::

    {"deviceGuid": ..., "notification": ..., "timestamp": "yyyy-MM-ddTHH:mm:ss.SSS",
     "parameters": {"jsonString": "<payload JSON text>"}}

whose payload carries ``temp``, ``pressure`` (relative humidity in percent),
``county`` and ``state``.  Every message ends in exactly one outcome:

* ``reading``    -- a typed temperature/pressure reading;
* ``other_type`` -- a valid envelope of another notification type, dropped;
* ``rejected``   -- anything else, with the first failing check as ``reason``
  (``malformed``, ``missing_field`` or ``short_timestamp``).

The envelope and the payload are each parsed once, into a VARIANT, and all checks
read typed fields from it.  Repeated deliveries of a message share its ``seq``;
:func:`one_per_seq` keeps one row per message.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions import json_fields as J

#: Notification type of temperature/pressure readings, compared ignoring ASCII case.
READING_NOTIFICATION = "notificationTemperaturePressure"

#: A message timestamp needs at least this many characters to hold a time of day.
MIN_TIMESTAMP_CHARS = 19

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
SHORT_TIMESTAMP = "short_timestamp"

READING = "reading"
OTHER_TYPE = "other_type"
REJECTED = "rejected"

READING_COLUMNS = ["seq", "arrival_time", "deviceGuid", "timestamp", "state", "county",
                   "pressure", "temperature"]
ENVELOPE_COLUMNS = ["seq", "arrival_time", "deviceGuid", "notification", "timestamp",
                    "parameters"]
REJECT_COLUMNS = ["seq", "arrival_time", "value", "reason"]


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``: repeated deliveries are exact copies.

    Rows sharing a ``seq`` are equal in every column, so a plain ``distinct``
    keeps one of each.  It runs as a hash aggregate with a map-side partial
    step (copies that land near each other never cross the network), and the
    exchange hashes whole rows, so no key can be hot.
    """
    return df.distinct()


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check whose condition holds, else NULL."""
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def decode_messages(messages: DataFrame, notification: str = READING_NOTIFICATION) -> DataFrame:
    """Classify every raw message and type the fields of accepted readings.

    Output columns: ``seq, arrival_time, value, outcome, reason, envelope_ok,
    deviceGuid, notification, timestamp, parameters, state, county, pressure,
    temperature``.  ``envelope_ok`` marks messages whose envelope is valid
    (the rows of :func:`parse_envelopes`).  Rows are not deduplicated.

    Each JSON level is parsed once; each field's JSON type name is derived once
    and every check compares that name.
    """
    c = F.col
    env_keys = ("deviceGuid", "notification", "timestamp", "parameters")
    env = messages.select("seq", "arrival_time", "value", J.parse_once(c("value")).alias("_v"))
    env = env.select("seq", "arrival_time", "value",
                     J.object_or_null(c("_v"), c("value")).alias("_t"),
                     *(J.field(c("_v"), k).alias(f"_{k}") for k in env_keys))
    env = env.select("*", J.field(c("_parameters"), "jsonString").alias("_js"))
    env = env.select("*", *(J.json_type(c(f"_{k}")).alias(f"_t_{k}") for k in env_keys),
                     J.json_type(c("_js")).alias("_t_js"))
    env_missing = reduce(lambda a, b: a | b,
                         (J.name_absent_or_null(c(f"_t_{k}")) for k in env_keys))
    env_badtype = (~J.name_is_string(c("_t_deviceGuid")) | ~J.name_is_string(c("_t_notification"))
                   | ~J.name_is_string(c("_t_timestamp")) | ~J.name_is_object(c("_t_parameters"))
                   | (c("_js").isNotNull() & ~J.name_is_string(c("_t_js"))))
    env_reason = _first_failure(
        (c("_t").isNull() | ~J.name_is_object(c("_t")), MALFORMED),
        (env_missing, MISSING_FIELD),
        (env_badtype, MALFORMED),
    )
    env = env.select(
        "seq", "arrival_time", "value",
        env_reason.alias("_env_reason"),
        J.as_string(c("_deviceGuid")).alias("deviceGuid"),
        J.as_string(c("_notification")).alias("notification"),
        J.as_string(c("_timestamp")).alias("timestamp"),
        F.coalesce(J.as_string(c("_js")), F.lit("{}")).alias("parameters"),
    )
    wanted = J.ascii_lower(F.lit(notification))
    env = env.select("*", (c("_env_reason").isNull()
                           & (J.ascii_lower(c("notification")) == wanted)).alias("_kept"))

    # The payload is parsed only for messages of the wanted type.
    keys = ("state", "county", "pressure", "temp")
    rows = env.select("*", J.parse_once(F.when(c("_kept"), c("parameters"))).alias("_p"))
    rows = rows.select("*", J.object_or_null(c("_p"), c("parameters")).alias("_t_p"),
                       *(J.field(c("_p"), k).alias(f"_{k}") for k in keys))
    rows = rows.select("*", *(J.json_type(c(f"_{k}")).alias(f"_t_{k}") for k in keys))
    st, co, pr, te = (c(f"_{k}") for k in keys)
    payload_missing = reduce(lambda a, b: a | b,
                             (J.name_absent_or_null(c(f"_t_{k}")) for k in keys))
    payload_badtype = (~(J.name_is_string(c("_t_state")) | J.name_is_number(c("_t_state")))
                       | ~J.name_is_integer(c("_t_county")) | J.as_int(co).isNull()
                       | ~J.name_is_number(c("_t_pressure")) | ~J.name_is_number(c("_t_temp")))
    payload_reason = _first_failure(
        (c("_t_p").isNull() | ~J.name_is_object(c("_t_p")), MALFORMED),
        (F.length("timestamp") < MIN_TIMESTAMP_CHARS, SHORT_TIMESTAMP),
        (payload_missing, MISSING_FIELD),
        (payload_badtype, MALFORMED),
    )
    rows = rows.select("*", F.when(c("_env_reason").isNotNull(), c("_env_reason"))
                       .when(c("_kept"), payload_reason).alias("reason"))
    rows = rows.select("*", F.when(c("reason").isNotNull(), F.lit(REJECTED))
                       .when(c("_kept"), F.lit(READING)).otherwise(F.lit(OTHER_TYPE))
                       .alias("outcome"))
    good = c("outcome") == F.lit(READING)
    # ``inline`` is a second generator barrier: filters on ``outcome`` run after
    # the checks instead of being copied in front of them.
    return rows.select(F.inline(F.array(F.struct(
        "seq", "arrival_time", "value", "outcome", "reason",
        c("_env_reason").isNull().alias("envelope_ok"),
        "deviceGuid", "notification", "timestamp", "parameters",
        F.when(good, F.when(J.name_is_number(c("_t_state")), J.number_text(c("parameters"), "state"))
               .otherwise(J.as_string(st))).alias("state"),
        F.when(good, J.as_int(co)).alias("county"),
        F.when(good, J.as_double(pr)).alias("pressure"),
        F.when(good, J.as_double(te)).alias("temperature"),
    ))))


#: Layout of the device timestamp text when read as event time (UTC).
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"


def event_time(timestamp: Column) -> Column:
    """The first 23 characters of the timestamp text as a UTC instant, else NULL.

    Anything after the milliseconds (a ``Z``, an offset) is ignored.  The text
    is read with an explicit ``+0000`` offset, so the session time zone plays
    no part.
    """
    stamp = F.substring(timestamp, 1, 23)
    return F.when(stamp.rlike(EVENT_TIME_PATTERN),
                  F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit(EVENT_TIME_FORMAT)))


def time_of_day(timestamp: Column) -> Column:
    """Characters 12-19 (``HH:mm:ss``) of the timestamp text, unparsed."""
    return F.substring(timestamp, 12, 8)


def readings_from_decoded(decoded: DataFrame) -> DataFrame:
    """Accepted readings, one per message, with the time of day as ``timestamp``."""
    r = decoded.filter(F.col("outcome") == READING).select(
        "seq", "arrival_time", "deviceGuid", time_of_day(F.col("timestamp")).alias("timestamp"),
        "state", "county", "pressure", "temperature")
    return one_per_seq(r)


def rejects_from_decoded(decoded: DataFrame) -> DataFrame:
    """Rejected messages with the first failing check, one per message."""
    return one_per_seq(decoded.filter(F.col("outcome") == REJECTED).select(*REJECT_COLUMNS))


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Valid envelopes with the payload text (``{}`` when ``jsonString`` is absent)."""
    d = decode_messages(messages)
    return one_per_seq(d.filter("envelope_ok").select(*ENVELOPE_COLUMNS))


def filter_notification_type(envelopes: DataFrame,
                             name: str = READING_NOTIFICATION) -> DataFrame:
    """Envelopes whose type equals ``name`` with ASCII letters compared without case."""
    return envelopes.filter(J.ascii_lower(F.col("notification")) == J.ascii_lower(F.lit(name)))


class RejectedInput(ValueError):
    """Raised in strict mode when an input cannot be decoded."""


def raise_if_any(rejects: DataFrame, what: str) -> None:
    """Fail with the first reject (reads at most one row)."""
    first = rejects.limit(1).collect()
    if first:
        raise RejectedInput(f"{what}: {first[0].asDict()}")


def parse_readings(messages: DataFrame, notification: str = READING_NOTIFICATION,
                   strict: bool = False) -> DataFrame:
    """Typed readings of all accepted messages.

    With ``strict`` the job fails on the first rejected message instead of
    leaving it to :func:`message_rejects`.
    """
    decoded = decode_messages(messages, notification)
    if strict:
        raise_if_any(decoded.filter(F.col("outcome") == REJECTED)
                     .select("seq", "reason", "value"), "rejected device message")
    return readings_from_decoded(decoded)


def message_rejects(messages: DataFrame, notification: str = READING_NOTIFICATION) -> DataFrame:
    """Messages that cannot become readings, with the reason."""
    return rejects_from_decoded(decode_messages(messages, notification))


def reading_time_of_day(envelopes: DataFrame) -> DataFrame:
    """``seq`` and the ``HH:mm:ss`` text of envelopes with a long enough timestamp."""
    return envelopes.filter(F.length("timestamp") >= MIN_TIMESTAMP_CHARS) \
        .select("seq", time_of_day(F.col("timestamp")).alias("time_of_day"))
