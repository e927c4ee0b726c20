"""Prepares a corpus for language-model training: from raw documents to token ids.

Each stage takes all documents that the one before it kept. Its result is written as
Parquet to the cluster's shared folder and read again, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm import importance, line_rules, mixture, near_duplicates, pieces
from faultline.llm.components import saved
from faultline.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the rules, and their hosts' frequent lines from the others."""
    return line_rules.without_rejected(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that do not look drawn from the text labelled as good."""
    return importance.selected_documents(docs, importance.good_documents(spark, sf_dir))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 percent of its five-word shingles."""
    return near_duplicates.first_of_each_group(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the mixture of sources needs it."""
    return mixture.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes each document as SentencePiece ids, with the text that they decode to."""
    return pieces.encode_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicate_removal),
    ("source mixture", source_mixture),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
