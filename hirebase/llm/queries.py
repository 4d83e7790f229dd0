"""The corpus operators applied to whole tables, with production settings, as functions of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirebase.llm import byte_bpe, exact_dedup, language_model, near_dedup, packing, quality, secret_scan, toxicity
from hirebase.llm.common import documents, labels, tokenizer_file
from hirebase.llm.token_counts import count_tokens


def fold(parts: int):
    """The part of a fixed split that a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(documents(spark, tables), tokenizer_file("byte_bpe_50k.json", tokenizers))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from fitting."""
    docs, held_out = documents(spark, tables), fold(3) == 1
    model = quality.fit_quality(docs, labels(spark, tables).where(~held_out))
    return quality.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def byte_bpe_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes they decode to, each as a digest."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, tables), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(documents(spark, tables))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Number and place of secrets in every document."""
    def joined(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def kind(name: str):
        return F.filter("secrets", lambda s: s["kind"] == name)

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    found = secret_scan.scan(documents(spark, tables).select("doc_id", "text"))
    return found.select("doc_id", *(F.size(kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in training windows of 2048 tokens, with a checksum of the ids in each piece."""
    pieces = packing.cut_documents(documents(spark, tables), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from fitting."""
    docs, held_out = documents(spark, tables), fold(4) == 2
    model = toxicity.fit_toxicity(docs, labels(spark, tables).where(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near duplicates, on shingles of four words."""
    return near_dedup.near_duplicates(documents(spark, tables), near_dedup.Similarity(words=4))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a language model; a fifth of the ids is held out from training."""
    docs, held_out = documents(spark, tables), fold(5) == 1
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
