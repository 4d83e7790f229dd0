"""Token counts of whole texts by a two-tier lookup, without moving any piece of text between tasks.

The first tier is a table of the lengths of frequent pre-tokens: every word of
the tokenizer's own vocabulary, which lists the most frequent strings of the
text it was made from.  It is as large as the vocabulary whatever the corpus,
and is broadcast.  What it lacks goes to the second tier, a bounded cache in
each worker process that asks the tokenizer once per distinct pre-token.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebase.llm.common import whole_text
from hirebase.llm.pieces import PieceCache, cuts_at_spaces, encoder, load_tokenizer, space_led_pieces


def frequent_lengths(tokenizer_json: str) -> dict[str, int]:
    """Number of tokens of each vocabulary word that follows a space, by the word."""
    tokenizer = load_tokenizer(tokenizer_json)
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())])
    words = sorted({t[1:] for t in texts if t[:1] == " " and not t[1:2].isspace() and "�" not in t})
    encoded = tokenizer.encode_batch([f" {word}" for word in words], add_special_tokens=False)
    return {word: len(e.ids) for word, e in zip(words, encoded, strict=True)}


class Lengths(dict):
    """The broadcast table; pre-tokens that it lacks are looked up in the worker's cache."""

    def __init__(self, frequent: dict[str, int], rest: PieceCache):
        super().__init__(frequent)
        self.rest = rest

    def __missing__(self, piece: str) -> int:
        return self.rest[piece]


@functools.lru_cache(maxsize=1)
def counter(tokenizer_json: str, frequent) -> tuple[PieceCache, Lengths]:
    """Lookups for the first piece of a text and for the others; kept between the tasks of a worker."""
    encode = encoder(tokenizer_json)
    return (PieceCache(lambda piece: len(encode(piece)), 50_000),
            Lengths(dict(frequent), PieceCache(lambda piece: len(encode(f" {piece}")))))


def token_count(spark, text: Column, tokenizer_json: str) -> Column:
    """Number of tokens of ``text`` as the tokenizers library gives it, without added special tokens.

    Special strings inside a text count as that library's default has it.
    """
    separable = cuts_at_spaces(tokenizer_json)
    shared = spark.sparkContext.broadcast(
        (tokenizer_json, tuple(frequent_lengths(tokenizer_json).items()) if separable else ()))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first, others = counter(*shared.value)
        for batch in batches:
            counts = []
            for value in batch:
                head, *rest = space_led_pieces(value.as_py()) if separable else [value.as_py()]
                counts.append(first[head] + sum(map(others.__getitem__, rest)))
            yield pa.array(counts, pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (columns ``doc_id, text``).

    A NULL text is empty and has no tokens; a repeated row gets a row each time;
    further columns are ignored.  ``over_limit`` tells whether the text has more
    than ``limit`` tokens.
    """
    counted = docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, F.col("text"), tokenizer_json).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
