"""Prepare a training corpus: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.llm.decontamination import decontaminated
from pulseboard.llm.mixing import training_mix
from pulseboard.llm.near_copies import first_of_each
from pulseboard.llm.privacy import PSEUDONYM_KEY, pseudonymised
from pulseboard.llm.quality import clean_documents
from pulseboard.llm.tables import read_table
from pulseboard.session import work_path


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like trusted text of their language."""
    return clean_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return first_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every benchmark passage from the texts."""
    return decontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put personal values under pseudonyms that stay linked across documents."""
    return pseudonymised(docs, spark.conf.get(*PSEUDONYM_KEY))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words, and say where in training each document comes first."""
    return training_mix(docs)


STAGES = [
    ("quality", reject_junk),
    ("near_copies", drop_near_copies),
    ("decontamination", remove_benchmarks),
    ("privacy", hide_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name, fresh=True)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
