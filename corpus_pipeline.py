"""Prepare a text corpus for training: five stages, each written before the next one reads it.

A stage takes the session, the documents that its predecessor kept and the folder of tables,
and returns documents with the columns of ``documents``; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm import decontamination, near_duplicates, personal_data, quality_rules, sentence_pieces
from pricelake.session import materialize


def reject_bad_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from ``labels``."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without passages of ``benchmark``; documents that are mostly such passages go."""
    return decontamination.remove_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts with the kind of each piece of personal data in its place."""
    return personal_data.mask_personal_data(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    model = sentence_pieces.read_model()
    return sentence_pieces.decode(sentence_pieces.encode(docs, model).drop("text"), model, name="text")


STAGES = [
    ("quality rules", reject_bad_quality),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
