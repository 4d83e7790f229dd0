"""Texts cut into pieces that a byte-level tokenizer encodes independently of each other.

Byte-level BPE splits a text before it merges: a single space joins the word
after it, and no token reaches across the start of such a space.  A text may
therefore be cut before every space that stands between two other characters,
and each distinct piece needs encoding only once.  Most pieces of a corpus are
repeats, so a worker keeps the pieces it has met in a bounded cache.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

# A space that follows other white space belongs to a run, which is encoded in one go.
SPACE_AFTER_WHITE_SPACE = tuple(f"{c} " for c in map(chr, range(0x3001)) if c.isspace())
BEFORE_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")
# How byte-level vocabularies split texts before merging: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def space_led_pieces(text: str) -> list[str]:
    """The first piece as it stands, then every piece that begins with a space, without that space."""
    if any(run in text for run in SPACE_AFTER_WHITE_SPACE):
        head, *rest = BEFORE_LONE_SPACE.split(text)
        return [head, *(piece[1:] for piece in rest)]
    return text.split(" ")


class PieceCache(dict):
    """Results of ``encode`` by piece, computed when first asked for.

    Holds at most ``max_entries``; a full cache is emptied and refills with the
    pieces in current use.  Pieces over ``max_chars`` are computed each time, so
    that no long text stays in memory.
    """

    def __init__(self, encode: Callable, max_entries: int = 500_000, max_chars: int = 64):
        super().__init__()
        self.encode, self.max_entries, self.max_chars = encode, max_entries, max_chars

    def __missing__(self, piece: str):
        value = self.encode(piece)
        if len(piece) <= self.max_chars:
            if len(self) >= self.max_entries:
                self.clear()
            self[piece] = value
        return value


def cuts_at_spaces(tokenizer_json: str) -> bool:
    """True if the tokenizer of this file encodes space-led pieces independently."""
    model = json.loads(tokenizer_json)
    splitter = model.get("pre_tokenizer") or {}
    return (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space") and not model.get("normalizer")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in model.get("added_tokens", [])))


@functools.lru_cache(maxsize=2)
def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer without truncation or padding; one per worker process."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Token ids of a text as the tokenizers library gives them, without added special tokens.

    tiktoken merges several times faster and gives the same ids if merges are
    ranked by the ids they make.  It encodes texts of such a vocabulary, but for
    those beyond the Latin letters, where the libraries' Unicode tables may differ.
    """
    tokenizer, model = load_tokenizer(tokenizer_json), json.loads(tokenizer_json)

    def reference(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not cuts_at_spaces(tokenizer_json) or model["model"].get("ignore_merges"):
        return reference
    vocabulary, special = model["model"]["vocab"], {t["content"]: t["id"] for t in model["added_tokens"]}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        return reference
    letters = byte_of_letter()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    ordinary = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def ids(text: str) -> list[int]:
        if text and max(text) > "\u024f" or any(token in text for token in special):
            return reference(text)
        return ordinary(text)

    return ids
