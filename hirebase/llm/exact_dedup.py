"""Exact duplicates of texts, safe against texts that a large part of all rows repeat.

Rows are combined in three steps, each comparing the whole text beside its
digest: within every input partition before anything moves, then within salted
groups (a text's rows are dealt over many tasks), then over the one row that
each salted group left.  No task ever holds the rows of a frequent text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebase.llm.common import stored, whole_text
from hirebase.operators.joins import join_small

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 64


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space."""
    return F.regexp_replace(text, WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (columns ``doc_id, text``).

    Texts are equal when their normalised forms are.  The row with the smallest
    ``doc_id`` stays; NULL ids come last, and rows that repeat both id and text
    are all marked as kept.  A NULL text is empty; further columns are ignored.
    """
    rows = (docs.select("doc_id", normalised(whole_text()).alias("text"))
            .withColumn("text_sha256", digest(F.col("text"))))
    salted = (rows.groupBy("text_sha256", "text", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups = (salted.groupBy("text_sha256", "text")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    found = stored(groups.drop("text"), "exact-duplicates")
    if found.groupBy("text_sha256").count().where("count > 1").isEmpty():
        joined = rows.drop("text").join(found, "text_sha256")
    else:  # different texts share a digest, so rows find their group by the text itself
        joined = rows.join(groups, ["text_sha256", "text"])
    return joined.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    Where rows repeat an id together with its text, one of them stays.
    """
    found = stored(exact_duplicates(docs).select("doc_id", "kept", "text_sha256"), "exact-duplicates")
    dropped = found.where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest")).distinct()
    digest = sha256(normalised(whole_text()))
    single = join_small(docs, dropped, docs["doc_id"].eqNullSafe(dropped["_id"]) & (digest == dropped["_digest"]), "left_anti")
    repeated = found.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
    if repeated.isEmpty():
        return single
    return single.withColumn("_digest", digest).dropDuplicates(["doc_id", "_digest"]).drop("_digest")
