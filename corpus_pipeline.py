"""Corpus pipeline: from raw documents to packed training batches.

``run(spark, root)`` applies the stages in order to ``documents``. Each stage is written to
the shared folder and read back, so a later failure doesn't repeat earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urnestat.llm import mixing, packing, quality, secrets, simhash
from urnestat.session import fresh_dir
from urnestat.sources.tables import Tables


def quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that probably deserve the top grade."""
    return quality.select_documents(docs, Tables(spark, root).read("labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secrets.redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source to its target weight; documents may occur twice."""
    return mixing.mix(docs)


def batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into batches of similar length."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("near-duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("batches", batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed corpus of the ``documents`` under ``root``."""
    docs, path = Tables(spark, root).read("documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, start=1):
        out = f"{path}/{number}"
        stage(spark, docs, root).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
