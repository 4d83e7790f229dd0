"""From raw documents to packed training windows, as a chain of stages.

Each stage gets the documents that the one before it kept, and writes its result
as Parquet, so that a stage can be run again without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirebase.config import workspace
from hirebase.llm import packing, quality
from hirebase.llm.common import labels, tokenizer_file, whole_text
from hirebase.llm.exact_dedup import without_exact_duplicates
from hirebase.llm.near_dedup import without_near_duplicates
from hirebase.llm.queries import fold
from hirebase.llm.secret_scan import without_secrets


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier, taught by the labels, finds good."""
    model = quality.fit_quality(docs, labels(spark, sf_dir).where(fold(3) != 1))
    return docs.where(quality.quality_score(whole_text(), model) >= 0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return without_secrets(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training windows."""
    return packing.pack(packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = workspace(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
