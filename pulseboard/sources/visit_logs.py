"""The visit-log store: object listings, object selection and line scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.operators.lookup import bounded_broadcast

#: Marker text of folder placeholder objects in a bucket listing.
FOLDER_MARKER = "$folder$"

#: Number of log objects a top-pages run loads by default.
DEFAULT_MAX_FILES = 10


def data_objects(listing: DataFrame) -> DataFrame:
    """Listed objects that are not folder markers (empty objects stay)."""
    return listing.filter(~F.col("object_key").contains(FOLDER_MARKER))


def input_manifest(listing: DataFrame, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """The first ``max_files`` data objects in key (byte) order, with a 1-based rank."""
    head = data_objects(listing).select("object_key").orderBy("object_key").limit(max_files)
    return head.select(F.row_number().over(Window.orderBy("object_key")).cast("int").alias("rank"),
                       "object_key")


def lines_of(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the given objects; empty, blank and repeated lines are kept."""
    keys = bounded_broadcast(objects.select("object_key").distinct())
    return lines.join(keys, on="object_key", how="left_semi") \
        .select("object_key", "line_no", "value")


def visit_log_scan(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the objects picked by :func:`input_manifest`."""
    return lines_of(manifest, lines)


def union_visit_logs(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of every listed data object, duplicates kept."""
    return lines_of(data_objects(listing), lines)


def list_objects(spark: SparkSession, prefix: str) -> DataFrame:
    """List a store prefix as ``object_key, size_bytes, last_modified``.

    Uses the ``binaryFile`` source with only metadata columns selected, so the
    object bodies are not read.  Spark's file listing skips names that start
    with ``_`` or ``.``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(prefix))
    return files.select(F.col("path").alias("object_key"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("last_modified"))


def read_text_objects(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text objects as ``object_key, line_no, value`` (no CSV quoting).

    Line numbers are 1-based within each object.  A large object is read as
    several splits in parallel; each split numbers its own lines and adds the
    line count of the object's earlier splits, taken from a table with one
    row per split.  The tagged lines are checkpointed so counting and
    numbering see the same rows.
    """
    from pulseboard.session import checkpoint_root
    checkpoint_root(spark)
    lines = (spark.read.format("text").load(paths)
             .select(F.col("_metadata.file_path").alias("object_key"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_mid"), "value")
             .checkpoint(eager=True))
    blocks = lines.groupBy("object_key", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                       F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("object_key").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("object_key", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    numbered = lines.join(bounded_broadcast(offsets), on=["object_key", "_block"])
    return numbered.select("object_key",
                           (F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(1))
                           .alias("line_no"), "value")
