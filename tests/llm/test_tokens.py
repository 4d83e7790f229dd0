"""Token counts, ids and packing against the libraries that define them."""

import struct
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirebase.llm import byte_bpe, packing
from hirebase.llm.pieces import SPLIT_PATTERN, encoder, load_tokenizer, space_led_pieces
from hirebase.llm.token_counts import count_tokens
from tests.conftest import rows_of


def test_counts_are_the_librarys(spark, odd_docs, tokenizer_json):
    tokenizer = load_tokenizer(tokenizer_json)
    expected = []
    for row in odd_docs.collect():
        n = len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        expected.append((row.doc_id, len((row.text or "").encode()), n, n > 512))
    assert rows_of(count_tokens(odd_docs, tokenizer_json)) == sorted(expected, key=repr)
    assert count_tokens(odd_docs.limit(0), tokenizer_json).count() == 0


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab Z1.,'\n\t é漢 <|>"), max_size=30))
def test_pieces_encode_like_the_whole_text(text, tokenizer_json):
    encode = encoder(tokenizer_json)
    head, *rest = space_led_pieces(text)
    assert " ".join([head, *rest]) == text
    assert sum([encode(head), *(encode(f" {piece}") for piece in rest)], []) == load_tokenizer(tokenizer_json).encode(
        text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=40), st.text(st.sampled_from("aab c\n"), max_size=200)))
def test_segment_tree_merges_like_the_library(text, rank_file):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(rank_file), special_tokens={})
    coder = byte_bpe.coder(rank_file)
    texts = [text, "", text * 9]  # the last has words too long to be merged with others
    ids = [np.frombuffer(found, "<i4").tolist() for found in coder.encode(texts)]
    assert ids == [library.encode_ordinary(text) for text in texts]
    assert coder.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [text.encode() for text in texts]


def test_documents_survive_encoding_and_decoding(spark, odd_docs, rank_file):
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(odd_docs, rank_file), rank_file)
    got = rows_of(decoded.select("doc_id", F.decode("decoded", "utf-8")))
    assert got == rows_of(odd_docs.select("doc_id", F.coalesce("text", F.lit(""))))


def test_every_id_is_packed_once(spark, odd_docs, tokenizer_json):
    packed = packing.pack(packing.cut_documents(odd_docs, tokenizer_json), group_pieces=7).toPandas()
    tokenizer, expected = load_tokenizer(tokenizer_json), []
    for row in odd_docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 2048):
            piece = ids[start:start + 2048]
            expected.append((str(row.doc_id), start, zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))))
    got = [("None" if np.isnan(r.doc_id) else str(int(r.doc_id)), r.start, zlib.crc32(r.ids)) for r in packed.itertuples()]
    assert sorted(got) == sorted(expected)
    for _, window in packed.sort_values("offset").groupby("sequence_id"):
        ends = window["length"].cumsum()
        assert (ends - window["length"] == window["offset"]).all() and ends.max() <= 2048


@settings(max_examples=200, deadline=None)
@given(lengths=st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_matches_a_plain_search(lengths):
    rooms, expected = [], 0
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(16 - length)
    sequence, _ = packing.best_fit_decreasing(lengths, 16)
    filled = {}
    for s, length in zip(sequence, lengths, strict=True):
        filled[s] = filled.get(s, 0) + length
    assert sorted(16 - n for n in filled.values()) == sorted(rooms)
