"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, as written to Parquet, and returns the
columns of ``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from omniwh.llm.line_dedup import drop_repeated_lines
from omniwh.llm.ngram_join import ngram_groups
from omniwh.llm.packing import pack_documents
from omniwh.llm.quality_classifier import score_quality
from omniwh.llm.suffix_dedup import cut_repeated_passages
from omniwh.llm.tables import with_new_text
from omniwh.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return with_new_text(score_quality(docs, labels).where("predicted = 1"), docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines that others repeat."""
    return with_new_text(drop_repeated_lines(docs), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, with the smallest id, of each group of near copies."""
    copies = ngram_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages that an earlier one holds."""
    return with_new_text(cut_repeated_passages(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces with their places in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


def _bounded(stage):
    """``stage`` with a few megabytes of text at a time between Spark and Python, whatever a document's length."""
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
        return stage(spark, docs, sf_dir)
    return run


STAGES = [
    ("quality_classifier", _bounded(keep_good)),
    ("line_dedup", _bounded(drop_lines)),
    ("ngram_join", _bounded(keep_one_of_each)),
    ("suffix_dedup", _bounded(cut_passages)),
    ("packing", _bounded(pack)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared checkpoint folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
