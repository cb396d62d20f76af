"""Fixed schemas of the landed tables and a reader that never infers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Raw device messages and the published aggregate feed share one shape: a
#: delivery position, the arrival time at the topic and the message text.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

VISIT_LINE_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

LOG_OBJECT_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
])

REGION_NAME_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("state_name", T.StringType()),
])

SCHEMAS = {
    "device_messages": MESSAGE_SCHEMA,
    "agg_messages": MESSAGE_SCHEMA,
    "visit_lines": VISIT_LINE_SCHEMA,
    "log_objects": LOG_OBJECT_SCHEMA,
    "region_names": REGION_NAME_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


#: Tables whose rows carry heavy per-row work (JSON or text parsing).
SPREAD_TABLES = {"device_messages", "agg_messages", "visit_lines"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer splits than cores.

    A landed table written as one file with one row group is scanned by a
    single task, which would then parse every message alone.  On a cluster
    reading many files the scan already has more splits than cores and the
    frame is returned untouched, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed parquet table with its fixed schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return spread(df) if name in SPREAD_TABLES else df


def device_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "device_messages")


def agg_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "agg_messages")


def visit_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "visit_lines")


def log_objects(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_objects")


def region_names(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "region_names")
