"""Approximate page statistics for very large logs.

* :func:`approx_page_count` -- HyperLogLog++ distinct count; its registers
  merge by maximum, so the estimate does not depend on partitioning or order.
* :func:`approx_top_pages` -- a Misra-Gries frequent-items summary.  Each task
  keeps at most ``capacity`` counters over its Arrow batches; the per-task
  summaries are summed per page in one small shuffle and reduced once more
  (Agarwal et al., "Mergeable Summaries", PODS 2012).  Every estimate is at
  most the exact count and at least ``exact - N / (capacity + 1)``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Relative standard deviation of the distinct-page estimate.
PAGE_COUNT_RSD = 0.01


def approx_page_count(visits: DataFrame, rsd: float = PAGE_COUNT_RSD) -> DataFrame:
    return visits.agg(F.approx_count_distinct("destURL", rsd).cast("long").alias("approx_pages"))


def _reduce(counts: pd.Series, capacity: int, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity + 1)-th largest counter.

    Up to ``k`` pages whose counters reach 0 stay with that estimate, so that a log
    without frequent pages still has ``k`` pages to report.
    """
    used = counts[counts > 0]
    cut = used.nlargest(capacity + 1).iloc[-1] if len(used) > capacity else 0
    spent = counts[counts <= cut].sort_index().iloc[:k]
    return pd.concat([counts[counts > cut] - cut, spent * 0])


def _summarise(capacity: int, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = _reduce(counts.add(batch["destURL"].value_counts(), fill_value=0), capacity, k)
        yield pd.DataFrame({"destURL": counts.index.astype(object),
                            "approx_visits": counts.to_numpy(dtype="int64")})
    return run


def approx_top_pages(visits: DataFrame, k: int = 20, error: float = 0.001) -> DataFrame:
    """The ``k`` pages with the largest Misra-Gries estimates; each is within ``error * N``."""
    capacity = max(int(1.0 / error) + 1, k)
    partial = visits.select("destURL").mapInPandas(
        _summarise(capacity, k), "destURL string, approx_visits long")
    merged = partial.groupBy("destURL").agg(F.sum("approx_visits").alias("approx_visits"))
    # The (capacity + 1)-th largest merged counter is subtracted from all counters.
    order = [F.col("approx_visits").desc(), F.col("destURL").asc()]
    head = merged.orderBy(*order).limit(capacity + 1)
    cut = head.select(F.when(F.count(F.lit(1)) > capacity, F.min("approx_visits"))
                      .otherwise(F.lit(0)).alias("cut")).scalar()
    kept = head.select("destURL", (F.col("approx_visits") - cut).alias("approx_visits"))
    return kept.orderBy(*order).limit(k).select("destURL", "approx_visits")
