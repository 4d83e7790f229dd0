"""Byte-level byte-pair encoding by ranks, and decoding.

A piece of text starts as single bytes; the adjacent pair with the lowest rank
is merged, the leftmost first, until no pair has a rank.  A segment tree over
the byte positions holds the rank of the pair that starts at each position, so
the next merge is read at the root and a merge updates only the paths of the
merged part and its live left neighbour: n bytes take O(n log n) steps, however
long a piece without spaces is.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebase.llm.common import whole_text
from hirebase.llm.pieces import SPLIT_PATTERN, space_led_pieces

NO_PAIR = 1 << 62
ROWS_AT_ONCE = 500  # results that a worker holds before it hands them on
LONGEST_SHORT = 64  # bytes of the words that are merged together
WORDS_AT_ONCE = 10_000
MOST_KNOWN = 500_000


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token ids by token bytes, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, rank_file.splitlines()) if token}


def merge_keys(ranks: dict[bytes, int]) -> dict[bytes, int]:
    """Ranks in the upper half of a number, whose lower half has room for a position."""
    return {token: rank << 32 for token, rank in ranks.items()}


def merge(piece: bytes, keys: dict[bytes, int]) -> list[int]:
    """Token ids of one piece; ``keys`` come from ``merge_keys``."""
    if piece in keys:
        return [keys[piece] >> 32]
    n, key_of = len(piece), keys.get
    leaves = n - 1  # one for each pair of bytes
    if leaves < 1:
        return []
    # Rank and start of a pair are one number, so that the minimum is the leftmost lowest rank.
    tree = [NO_PAIR] * leaves + [key_of(piece[start:start + 2], NO_PAIR) + start for start in range(leaves)]
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    end = list(range(1, n + 1))  # of the part that starts at a position
    before = list(range(-1, leaves))  # start of the part to the left
    while tree[1] < NO_PAIR:
        left = tree[1] & 0xFFFFFFFF
        right = end[left]
        after = end[left] = end[right]
        changed = [(left, NO_PAIR)]  # the two pairs that the merged part is in, and the one that is gone
        if after < n:
            before[after] = left
            changed = [(right, NO_PAIR), (left, key_of(piece[left:end[after]], NO_PAIR) + left)]
        if left:
            start = before[left]
            changed.append((start, key_of(piece[start:after], NO_PAIR) + start))
        for start, value in changed:
            node = leaves + start
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                sibling = tree[node ^ 1]
                if sibling < value:
                    value = sibling
                node >>= 1
    ids, start = [], 0
    while start < n:
        ids.append(keys[piece[start:end[start]]] >> 32)
        start = end[start]
    return ids


class WordMerger:
    """Merges many short words at once, each in a segment tree of its own; the trees are rows of one array."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = ((ranks.get(token[:cut]), ranks.get(token[cut:]), rank)
                  for token, rank in ranks.items() for cut in range(1, len(token)))
        pairs = np.array([(left << 32 | right, rank) for left, right, rank in splits
                          if left is not None and right is not None] or [(-1, 0)])
        self.pairs, self.merged = pairs[np.argsort(pairs[:, 0])].T.copy()

    def keys(self, left: np.ndarray, right: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Rank and start, as one number, of pairs of tokens."""
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, self.merged[found] << 32 | start, NO_PAIR)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Token ids of each word; ``width`` is a power of two and no word is longer."""
        length, position = np.fromiter(map(len, words), "i8", len(words)), np.arange(width)
        text = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), "u1").reshape(-1, width)
        ids = np.where(position < length[:, None], self.bytes[text], -1)
        tree = np.full((len(words), 2 * width), NO_PAIR)
        tree[:, width:-1] = self.keys(ids[:, :-1], ids[:, 1:], position[:-1])
        for level in (width >> i for i in range(width.bit_length() - 1)):
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        end = np.tile(position + 1, (len(words), 1))
        before = np.tile(np.arange(-1, width), (len(words), 1))

        def update(rows: np.ndarray, start: np.ndarray, value: np.ndarray | int) -> None:
            node = start + width
            tree[rows, node] = value
            for _ in range(width.bit_length() - 1):
                value = np.minimum(value, tree[rows, node ^ 1])
                node = node >> 1
                tree[rows, node] = value

        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            token, left = tree[rows, 1] >> 32, tree[rows, 1] & 0xFFFFFFFF
            right = end[rows, left]
            after = end[rows, left] = end[rows, right]
            before[rows, after] = left
            ids[rows, left], ids[rows, right] = token, -1
            update(rows, right, NO_PAIR)
            more = after < length[rows]
            update(rows, left, np.where(more, self.keys(token, ids[rows, after * more], left), NO_PAIR))
            inner = left > 0
            led, start = rows[inner], before[rows, left][inner]
            update(led, start, self.keys(ids[led, start], token[inner], start))
            rows = rows[tree[rows, 1] < NO_PAIR]
        merged, ends = ids[ids >= 0].astype("<i4").tobytes(), 4 * np.cumsum((ids >= 0).sum(1))
        return [merged[start:stop] for start, stop in zip([0, *ends.tolist()], ends.tolist())]


def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of ``batches``, few at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


class ByteBpe:
    """Encoder and decoder of one vocabulary; ids travel as little-endian 32-bit numbers."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(rank_file)
        self.keys, self.short = merge_keys(ranks), WordMerger(ranks)
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}  # ids of pieces that follow a space

    def _words(self, words: set[str]) -> dict[str, bytes]:
        """Token ids of each word."""
        found, short = {}, defaultdict(list)
        for word in words:
            text = word.encode()
            if text in self.keys or len(text) > LONGEST_SHORT:
                found[word] = array("i", merge(text, self.keys)).tobytes()
            else:
                short[1 << (len(text) - 1).bit_length()].append((word, text))
        for width, pairs in short.items():
            for start in range(0, len(pairs), WORDS_AT_ONCE):
                names, texts = zip(*pairs[start:start + WORDS_AT_ONCE])
                found.update(zip(names, self.short.merge(texts, width)))
        return found

    def _pieces(self, pieces: set[str], lead: str = "") -> dict[str, bytes]:
        """Token ids of each piece with ``lead``, nothing or a space, before it."""
        # The pattern keeps letters and the space before them together.
        split = {piece: [lead + piece] if piece.isalpha() else self.split(lead + piece) for piece in pieces}
        words = self._words(set(chain.from_iterable(split.values())))
        return {piece: b"".join(map(words.__getitem__, parts)) for piece, parts in split.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text.

        Pieces met before are looked up; the others are encoded together.  Pieces
        stay known until there are ``MOST_KNOWN``, long ones only for these texts.
        """
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        pieces = [space_led_pieces(text) for text in texts]
        first = self._pieces({head for head, *_ in pieces})
        new = self._pieces(set().union(*(rest for _, *rest in pieces)) - self.known.keys(), " ")
        self.known.update(new)
        ids = [first[head] + b"".join(map(self.known.__getitem__, rest)) for head, *rest in pieces]
        for piece in new:
            if len(piece) > LONGEST_SHORT:
                del self.known[piece]
        return ids

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of every list of ids: those of all tokens in a row, cut where the lists end."""
        tokens = self.tokens.take(ids.flatten())
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ends = np.frombuffer(tokens.buffers()[1], "<i4")[np.cumsum([0, *lengths])]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), tokens.buffers()[2]])


@functools.lru_cache(maxsize=1)
def coder(rank_file: str) -> ByteBpe:
    """One coder per worker process, kept between tasks with its caches."""
    return ByteBpe(rank_file)


def encode(spark, text: Column, rank_file: str) -> Column:
    """Token ids of ``text`` as an array, special strings being ordinary text."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = coder(shared.value)
        for batch in parts(batches):
            ids = bpe.encode(batch.to_pylist())
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encoded(text)


def decode(spark, ids: Column, rank_file: str) -> Column:
    """The bytes that an array of token ids stands for."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = coder(shared.value)
        for batch in parts(batches):
            yield bpe.decode(batch)

    return decoded(ids)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (columns ``doc_id, text``).

    A NULL or empty text has no ids; a repeated row gets a row each time; further
    columns are ignored.
    """
    return docs.select("doc_id", encode(docs.sparkSession, whole_text(), rank_file).alias("ids"))


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (columns ``doc_id, ids``) with the decoded bytes as column ``decoded``."""
    return encoded.select("doc_id", "ids", decode(encoded.sparkSession, F.col("ids"), rank_file).alias("decoded"))
