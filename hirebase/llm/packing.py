"""Packing of tokenized documents into training windows of a fixed length.

Documents become token ids followed by an end id; those longer than a window
are first cut into full windows and a rest.  The rests are packed whole by
best-fit decreasing: from the longest to the shortest, each goes to the open
window with the least room that still takes it, found in a segment tree indexed
by remaining room.

Packing needs lengths only, and a few thousand pieces fill windows almost
without a gap, so the pieces are dealt evenly into groups of a bounded size
that are packed independently, however many there are.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebase.llm.common import stored, whole_text
from hirebase.llm.pieces import PieceCache, cuts_at_spaces, encoder, space_led_pieces

WINDOW = 2048
END_ID = 1
GROUP_PIECES = 8192


@functools.lru_cache(maxsize=1)
def piece_ids(tokenizer_json: str) -> tuple[PieceCache, PieceCache]:
    """Ids of the first piece of a text and of the others, as little-endian 32-bit numbers."""
    encode = encoder(tokenizer_json)
    return (PieceCache(lambda piece: array("I", encode(piece)).tobytes(), 50_000),
            PieceCache(lambda piece: array("I", encode(f" {piece}")).tobytes()))


def token_ids(spark, text: Column, tokenizer_json: str, end_id: int = END_ID) -> Column:
    """Token ids of ``text`` and then ``end_id``, as little-endian unsigned 32-bit numbers."""
    separable = cuts_at_spaces(tokenizer_json)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    end = array("I", [end_id]).tobytes()

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first, others = piece_ids(shared.value)
        for batch in batches:
            rows = []
            for value in batch:
                head, *rest = space_led_pieces(value.as_py()) if separable else [value.as_py()]
                rows.append(b"".join([first[head], *map(others.__getitem__, rest), end]))
            yield pa.array(rows, pa.binary())

    return encoded(text)


def cut_documents(docs: DataFrame, tokenizer_json: str, window: int = WINDOW) -> DataFrame:
    """``doc_id, doc_tokens, start, length, ids``: each document's ids in pieces of at most ``window``.

    A NULL or empty text consists of the end id alone; repeated rows are
    documents of their own; further columns are ignored.
    """
    encoded = docs.select("doc_id", token_ids(docs.sparkSession, whole_text(), tokenizer_json).alias("ids"))
    counted = encoded.withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(window).cast("long"))
    pieces = F.transform(starts, lambda start: F.struct(
        start.alias("start"),
        F.least(F.lit(window).cast("long"), F.col("doc_tokens") - start).alias("length"),
        F.substr("ids", (start * 4 + 1).cast("int"), F.lit(4 * window)).alias("ids")))
    # The outer form adds no filter on the pieces, for which texts would be encoded a second time.
    return counted.select("doc_id", "doc_tokens", pieces.alias("pieces")).select(
        "doc_id", "doc_tokens", F.inline_outer("pieces"))


class OpenWindows:
    """Windows with room left, by their room, under a segment tree that counts them."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """A window with the least room of at least ``need``, and that room."""
        node = self.leaves + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """Sequence number and offset of every piece, in the order of ``lengths``."""
    open_windows, sequences = OpenWindows(window), 0
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take_tightest(lengths[i]) if lengths[i] < window else None
        if found is None:
            found = sequences, window
            sequences += 1
        sequence[i], offset[i] = found[0], window - found[1]
        if found[1] > lengths[i]:
            open_windows.add(found[0], found[1] - lengths[i])
    return sequence, offset


def pack(pieces: DataFrame, window: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` of the window that holds each and its ``offset`` there.

    ``pieces`` has ``doc_id, start, length`` with lengths from 1 to ``window``;
    other columns are carried along, those named like the two new ones are
    replaced and one named ``_piece`` is dropped.  Every piece keeps one row,
    repeated ones too.  Only lengths and places pass through Python; the rest stays
    in the stored table and is joined to them.
    """
    pieces = stored(pieces.drop("sequence_id", "offset", "_piece").withColumn("_piece", F.monotonically_increasing_id()), "packing")
    groups = max(1, -(-pieces.count() // group_pieces))

    def packed(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"], kind="stable")
        sequence, offset = best_fit_decreasing(rows["length"].tolist(), window)
        return pd.DataFrame({"_piece": rows["_piece"], "sequence_id": np.array(sequence, "int64") * groups + int(group[0]),
                             "offset": np.array(offset, "int64")})

    # Dealt by position in the stored table: even groups, whatever keys repeat.
    places = (pieces.select("_piece", "doc_id", "start", "length").groupBy((F.col("_piece") % groups).alias("_group"))
              .applyInPandas(packed, "_piece long, sequence_id long, offset long"))
    return pieces.join(places, "_piece").drop("_piece")
