"""Reading document tables and naming their rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.session import checkpoint_root

#: Bits of a row's number that hold its place in its file.
PLACE_BITS = 33


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _numbered(df: DataFrame, columns: list, name: str) -> DataFrame:
    try:
        placed = df.select(*columns, _same_root(F.col("_metadata.file_path")).alias("_path"),
                           F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:  # not read from Parquet files
        return df.select(*columns, F.monotonically_increasing_id().alias(name))
    paths = F.split(F.lit("\n".join(sorted(df.inputFiles()))), "\n")
    files = df.sparkSession.range(0, 1, 1, 1).select(F.posexplode(paths).alias("_file", "_of")).select(
        "_file", _same_root(F.col("_of")).alias("_of"))
    file = F.coalesce("_file", F.raise_error(F.concat(F.lit("not among the table's files: "), "_path")).cast("int"))
    return (placed.join(F.broadcast(files), F.col("_path") == F.col("_of"), "left")
            .withColumn(name, F.shiftleft(file.cast("long"), PLACE_BITS) + F.col("_place"))
            .drop("_path", "_place", "_file", "_of"))


def _same_root(path: Column) -> Column:
    """``path`` with ``file:///`` written as ``file:/``; Spark uses both."""
    return F.replace(path, F.lit(":///"), F.lit(":/"))


def with_row(df: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` plus ``row``, a number that tells even repeated rows apart.

    In a table read from Parquet the number follows from a row's file and its place there,
    so it stays the same however the files are split into tasks.  A ``df`` that is derived
    or comes from elsewhere must be checkpointed or written before its rows are numbered.
    """
    return _numbered(df, list(columns), "row")


def persisted(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later reads survive lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def attach(df: DataFrame, by_row: DataFrame) -> DataFrame:
    """The rows of ``df`` that ``by_row`` names by ``row``, with its other columns appended.

    Columns of ``df`` that have the name of an appended one are left out.
    """
    numbered = _numbered(df, ["*"], "_row_number").drop(*(c for c in by_row.columns if c != "row"))
    return numbered.join(by_row.withColumnRenamed("row", "_row_named"),
                         F.col("_row_number") == F.col("_row_named")).drop("_row_number", "_row_named")
