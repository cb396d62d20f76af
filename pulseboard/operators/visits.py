"""Web-visit log lines: splitting, validation, per-page popularity and rankings.

A visit line has nine comma-separated fields, with no header and no quoting::

    sourceIP, destURL, visitDate, adRevenue, userAgent, countryCode,
    languageCode, searchWord, duration

Lines are split at every comma and empty fields at the end are dropped, so an
empty ``duration`` leaves eight fields (rejected) while extra trailing commas
are harmless.  A line is accepted with exactly nine fields and a decimal
``adRevenue``; every other line is kept in a rejects table with its field count
and reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.ingest import raise_if_any
from pulseboard.operators.ordering import number_rows, top_k
from pulseboard.session import checkpoint_root

VISIT_FIELDS = ["sourceIP", "destURL", "visitDate", "adRevenue", "userAgent", "countryCode",
                "languageCode", "searchWord", "duration"]

#: Optional sign, digits with an optional fraction, optional exponent; blanks around.
DECIMAL_TEXT = r"^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"

FIELD_COUNT = "field_count"
BAD_REVENUE = "bad_revenue"

#: Revenue is compared after rounding to this many decimals when ranking.
REVENUE_DECIMALS = 6


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` (array), ``n_fields``, ``adRevenue`` and ``reason`` to raw lines."""
    text = F.col("value")
    stripped = F.regexp_replace(text, r",+\z", "")
    fields = F.split(stripped, ",", -1)
    n_fields = (F.when(F.instr(text, ",") == 0, F.lit(1))
                .when(stripped == "", F.lit(0))
                .otherwise(F.size(fields))).cast("int")
    out = lines.select("*", fields.alias("_fields"), n_fields.alias("n_fields"))
    rev_text = F.get(F.col("_fields"), 3)
    rev_ok = rev_text.rlike(DECIMAL_TEXT)
    revenue = F.when(rev_ok, F.regexp_replace(rev_text, r"^\s+|\s+$", "").try_cast("double"))
    reason = (F.when(F.col("n_fields") != 9, F.lit(FIELD_COUNT))
              .when(revenue.isNull(), F.lit(BAD_REVENUE)))
    return out.select("*", revenue.alias("adRevenue"), reason.alias("reason"))


def parse_visits(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted lines as the nine visit fields; ``adRevenue`` is a double.

    With ``strict`` the job fails on the first line that is not accepted.
    """
    if strict:
        raise_if_any(rejected_visits(lines), "rejected visit line")
    s = split_lines(lines).filter(F.col("reason").isNull())
    cols: list[Column] = []
    for i, name in enumerate(VISIT_FIELDS):
        cols.append(F.col("adRevenue") if name == "adRevenue"
                    else F.get(F.col("_fields"), i).alias(name))
    return s.select("object_key", "line_no", *cols)


def rejected_visits(lines: DataFrame) -> DataFrame:
    """Lines that are not accepted, with their field count and reason."""
    return (split_lines(lines).filter(F.col("reason").isNotNull())
            .select("object_key", "line_no", "value", "n_fields", "reason"))


def page_popularity(visits: DataFrame) -> DataFrame:
    """Per destURL: number of accepted visits and summed ad revenue."""
    return visits.groupBy("destURL").agg(F.count(F.lit(1)).alias("visits"),
                                         F.sum("adRevenue").alias("revenue"))


def page_count(popularity: DataFrame) -> DataFrame:
    """Exact number of distinct pages (one row)."""
    return popularity.agg(F.count(F.lit(1)).alias("total_pages"))


def revenue_order() -> list[Column]:
    return [F.round("revenue", REVENUE_DECIMALS).desc(), F.col("destURL").asc()]


def visits_order() -> list[Column]:
    return [F.col("visits").desc(), F.col("destURL").asc()]


def top_pages_by_revenue(popularity: DataFrame, k: int = 20) -> DataFrame:
    return top_k(popularity, revenue_order(), k).select("rank", "destURL", "visits", "revenue")


def top_pages_by_visits(popularity: DataFrame, k: int = 20) -> DataFrame:
    return top_k(popularity, visits_order(), k).select("rank", "destURL", "visits", "revenue")


def top_pages_report(popularity: DataFrame, k: int = 20) -> DataFrame:
    """Both rankings in one table, each row carrying the exact page count.

    The per-page totals feed three results (two top-k lists and the count), so
    they are computed once and checkpointed to the shared checkpoint folder
    rather than recomputed from the logs for each.
    """
    checkpoint_root(popularity.sparkSession)
    popularity = popularity.checkpoint(eager=True)
    total = page_count(popularity).scalar()
    by_rev = top_pages_by_revenue(popularity, k).select(F.lit("revenue").alias("ranking"), "*")
    by_vis = top_pages_by_visits(popularity, k).select(F.lit("visits").alias("ranking"), "*")
    return by_rev.unionByName(by_vis).select("ranking", "rank", "destURL", "visits", "revenue",
                                             total.alias("total_pages"))


def page_ranking(popularity: DataFrame) -> DataFrame:
    """Every page with its position by revenue and by visits (1..n, no gaps)."""
    by_rev = number_rows(popularity, revenue_order(), "revenue_rank")
    both = number_rows(by_rev, visits_order(), "visits_rank")
    return both.select("destURL", "visits", "revenue", "revenue_rank", "visits_rank")
