"""Shared steps of the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebase.config import workspace


def whole_text(column: str = "text") -> Column:
    """The text of a row; NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def documents(spark, tables: str) -> DataFrame:
    """The documents table in a folder of tables."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def labels(spark, tables: str) -> DataFrame:
    """The labels table in a folder of tables."""
    return spark.read.parquet(f"{tables}/labels.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the cluster's shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs no work done before this point, and
    later uses of the rows don't compute them again.
    """
    path = workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
