"""Consecutive row numbers over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task,
and over ``partitionBy(key)`` moves every row of a hot key into one task.
:func:`number_rows` instead range-partitions the rows on ``(within..., order...)``
(sampled boundaries, as a distributed sort does), so a hot key spreads over
several partitions; it numbers rows inside each partition and adds the count
of the same key in all earlier partitions.  The per-partition counts are tiny
(one row per partition and key present in it).  The tagged rows are
checkpointed to the shared checkpoint folder so that counting and numbering see
the same partitioning, and a lost executor recomputes from the checkpoint
rather than re-sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.operators.lookup import bounded_broadcast
from pulseboard.session import checkpoint_root


def _attach(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join a per-partition summary back on ``_pid`` and ``keys`` (NULL keys match NULL)."""
    renamed = summary.select(F.col("_pid").alias("_s_pid"),
                             *(F.col(k).alias(f"_s_{k}") for k in keys),
                             *(c for c in summary.columns if c != "_pid" and c not in keys))
    cond = [F.col("_pid") == F.col("_s_pid")] + [F.col(k).eqNullSafe(F.col(f"_s_{k}"))
                                                 for k in keys]
    side = F.broadcast(renamed) if not keys else bounded_broadcast(renamed)
    return rows.join(side, on=cond).drop("_s_pid", *(f"_s_{k}" for k in keys))


def number_rows(df: DataFrame, order: list[Column], name: str = "n",
                within: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` within ``within`` keys.

    ``order`` must be total within each key (end it with a unique column).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(within or [])
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc() for k in keys] + list(order)
    tagged = (df.repartitionByRange(parts, *sort)
              .sortWithinPartitions(*sort)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_cnt"),
                                               F.min("_mid").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *keys, "_first",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (_attach(tagged, offsets, keys)
            .withColumn(name, F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(1))
            .drop("_pid", "_mid", "_first", "_off"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge
    of ``k`` rows per partition, never a full sort.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def prefix_aggregate(df: DataFrame, value: Column, how: str, name: str, order: list[Column],
                     within: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = running ``how`` (``"sum"`` or ``"max"``) of ``value`` up to each row.

    Rows are taken in ``order`` within ``within`` keys.  Like
    :func:`number_rows`, rows are range-partitioned on ``(within..., order...)``
    so a hot key spans several partitions; each partition computes local
    running values per key, and the totals of earlier partitions are carried
    in from a summary with one row per partition and key.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(within or [])
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc() for k in keys] + list(order)
    tagged = (df.withColumn("_v", value)
              .repartitionByRange(parts, *sort)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    summary = tagged.groupBy("_pid", *keys).agg(agg("_v").alias("_part"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select("_pid", *keys, agg("_part").over(before).alias("_prior"))
    upto = Window.partitionBy("_pid", *keys).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_local", agg("_v").over(upto))
    joined = _attach(local, prior, keys)
    combined = (F.col("_local") + F.coalesce(F.col("_prior"), F.lit(0)) if how == "sum"
                else F.coalesce(F.greatest(F.col("_local"), F.col("_prior")), F.col("_local")))
    return joined.withColumn(name, combined).drop("_v", "_pid", "_part", "_prior", "_local")
