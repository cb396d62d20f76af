"""Batch jobs over the visit-log store: parsing, popularity and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import sketches, visits
from pulseboard.sources import tables, visit_logs


def all_visits(spark: SparkSession, base: str) -> DataFrame:
    return visits.parse_visits(tables.visit_lines(spark, base))


def popularity(spark: SparkSession, base: str) -> DataFrame:
    return visits.page_popularity(all_visits(spark, base))


def parse_visits(spark: SparkSession, base: str) -> DataFrame:
    return all_visits(spark, base)


def rejected_visits(spark: SparkSession, base: str) -> DataFrame:
    return visits.rejected_visits(tables.visit_lines(spark, base))


def input_manifest(spark: SparkSession, base: str,
                   max_files: int = visit_logs.DEFAULT_MAX_FILES) -> DataFrame:
    return visit_logs.input_manifest(tables.log_objects(spark, base), max_files)


def visit_log_scan(spark: SparkSession, base: str) -> DataFrame:
    return visit_logs.visit_log_scan(input_manifest(spark, base), tables.visit_lines(spark, base))


def union_visit_logs(spark: SparkSession, base: str) -> DataFrame:
    return visit_logs.union_visit_logs(tables.log_objects(spark, base),
                                       tables.visit_lines(spark, base))


def page_popularity(spark: SparkSession, base: str) -> DataFrame:
    return popularity(spark, base)


def page_count(spark: SparkSession, base: str) -> DataFrame:
    return visits.page_count(popularity(spark, base))


def top_pages_by_revenue(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return visits.top_pages_by_revenue(popularity(spark, base), k)


def top_pages_by_visits(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return visits.top_pages_by_visits(popularity(spark, base), k)


def top_pages_report(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return visits.top_pages_report(popularity(spark, base), k)


def top_pages(spark: SparkSession, base: str, max_files: int = visit_logs.DEFAULT_MAX_FILES,
              k: int = 20) -> DataFrame:
    """The report over the first ``max_files`` listed objects only."""
    lines = visit_log_scan(spark, base) if max_files == visit_logs.DEFAULT_MAX_FILES else \
        visit_logs.visit_log_scan(input_manifest(spark, base, max_files),
                                  tables.visit_lines(spark, base))
    return visits.top_pages_report(visits.page_popularity(visits.parse_visits(lines)), k)


def page_ranking(spark: SparkSession, base: str) -> DataFrame:
    return visits.page_ranking(popularity(spark, base))


def approx_page_count(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_page_count(all_visits(spark, base))


def approx_top_pages_by_visits(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return sketches.approx_top_pages(all_visits(spark, base), k)


def top_pages_from_store(spark: SparkSession, prefix: str,
                         max_files: int = visit_logs.DEFAULT_MAX_FILES, k: int = 20) -> DataFrame:
    """The top-pages report straight from a store prefix of text log objects.

    Lists the prefix (object bodies are not read), keeps the first
    ``max_files`` data objects in key order, reads only those as text lines
    and reports the page count and both top-``k`` rankings.
    """
    manifest = visit_logs.input_manifest(visit_logs.list_objects(spark, prefix), max_files)
    keys = [r.object_key for r in manifest.collect()]
    if not keys:
        return spark.createDataFrame([], "ranking string, rank int, destURL string, "
                                         "visits long, revenue double, total_pages long")
    lines = visit_logs.read_text_objects(spark, keys)
    return visits.top_pages_report(visits.page_popularity(visits.parse_visits(lines)), k)
